"""A versioned Parquet store of price histories, rewritten bucket by bucket.

Tickers are hashed to a fixed number of buckets.  A version is a small manifest
that names the folder with each bucket's rows; a new version takes over the
folders of the buckets that it doesn't change.  So a write costs what it
touches, and reading one ticker opens one bucket.

Manifests appear in a single rename.  Readers open the newest one, so a write
never disturbs a running reader and a half-written version is never seen.
Nothing is ever deleted.  A store has one writer at a time.

Besides the bars a bucket may hold where each row came from, which the
streaming refresh needs to rank later deliveries.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import materialize
from tickerlake.sources.hadoop_files import filesystem, read_text, write_new_text
from tickerlake.sources.history import BAR_COLUMNS, VALUE_COLUMNS

BARS_SCHEMA = "ticker string, date date, " + ", ".join(f"{c} double" for c in VALUE_COLUMNS)
#: A new store gets a bucket for every so many tickers, and at least ``LEAST_BUCKETS``.
TICKERS_PER_BUCKET, LEAST_BUCKETS = 200, 16


@dataclass(frozen=True)
class Version:
    """What a manifest says.  ``folders`` holds no empty bucket."""

    number: int
    buckets: int
    folders: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


def version_numbers(spark: SparkSession, store: str) -> list[int]:
    """Numbers of all complete versions, oldest first."""
    fs, folder = filesystem(spark, f"{store}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def manifest_path(store: str, number: int) -> str:
    """Where a version's manifest lies."""
    return f"{store}/versions/{number:012d}.json"


def latest_version(spark: SparkSession, store: str) -> Version | None:
    """The newest complete version, if there is one."""
    numbers = version_numbers(spark, store)
    return Version(**json.loads(read_text(spark, manifest_path(store, numbers[-1])))) if numbers else None


def _bucket(buckets: int, ticker: str | Column = "ticker") -> Column:
    return F.pmod(F.xxhash64(ticker), F.lit(buckets)).cast("int")


def _write_rows(rows: DataFrame, store: str, buckets: int) -> dict[str, str]:
    """Write ``rows`` to a new folder, sorted within their buckets; return the folder of each bucket."""
    data = f"data/{uuid.uuid4().hex}"
    placed = rows.withColumn("bucket", _bucket(buckets)).repartition("bucket").sortWithinPartitions("bucket", "ticker", "date")
    placed.write.partitionBy("bucket").parquet(f"{store}/{data}")
    fs, folder = filesystem(rows.sparkSession, f"{store}/{data}")
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return {n.removeprefix("bucket="): f"{data}/{n}" for n in names if n.startswith("bucket=")}


def _commit(spark: SparkSession, store: str, version: Version) -> Version:
    write_new_text(spark, manifest_path(store, version.number), json.dumps(asdict(version)))
    return version


def write_version(bars: DataFrame, store: str, buckets: int | None = None) -> Version:
    """Replace the whole content by ``bars``, as the next version.

    ``buckets`` (default: by the number of tickers) counts only in a new store.
    """
    spark, before = bars.sparkSession, latest_version(bars.sparkSession, store)
    if before:
        buckets = before.buckets
    elif not buckets:
        bars = materialize(bars, "store/bars")
        tickers = bars.agg(F.approx_count_distinct("ticker")).first()[0]
        buckets = max(LEAST_BUCKETS, -(-tickers // TICKERS_PER_BUCKET))
    number, applied = (before.number + 1, before.applied) if before else (0, {})
    return _commit(spark, store, Version(number, buckets, _write_rows(bars, store, buckets), applied))


def update_buckets(
    changes: DataFrame, store: str, merge: Callable[[DataFrame, DataFrame], DataFrame], schema: str, batch: tuple[str, int]
) -> Version:
    """Merge ``changes`` into the buckets of their tickers and leave all others as they are.

    ``merge`` gets the present rows of those buckets, read with ``schema``, and
    the changes.  ``batch`` is the number of this batch in a named stream; a
    batch that the store has seen, or an earlier one, changes nothing.
    """
    spark = changes.sparkSession
    before, (stream, number) = latest_version(spark, store), batch
    if before.applied.get(stream, -1) >= number:
        return before
    changes = materialize(changes, "store/changes")
    # At most one row per bucket comes back here.
    touched = [str(r[0]) for r in changes.select(_bucket(before.buckets)).distinct().collect()]
    merged = merge(read_version(spark, store, before, schema, touched), changes)
    folders = before.folders | (_write_rows(merged, store, before.buckets) if touched else {})
    return _commit(spark, store, Version(before.number + 1, before.buckets, folders, before.applied | {stream: number}))


def read_version(spark: SparkSession, store: str, version: Version, schema: str = BARS_SCHEMA, buckets: list[str] | None = None) -> DataFrame:
    """Rows of a version, or of some of its buckets; columns that were not written are null."""
    chosen = version.folders if buckets is None else [b for b in buckets if b in version.folders]
    folders = [f"{store}/{version.folders[b]}" for b in chosen]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, store: str, ticker: str | None = None) -> DataFrame:
    """Bars of the newest version, or those of one ticker, whose bucket alone is opened."""
    version = latest_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no complete version in store {store}")
    if ticker is None:
        return read_version(spark, store, version).select(*BAR_COLUMNS)
    bucket = spark.range(1).select(_bucket(version.buckets, F.lit(ticker))).first()[0]
    return read_version(spark, store, version, buckets=[str(bucket)]).select(*BAR_COLUMNS).where(F.col("ticker") == F.lit(ticker))
