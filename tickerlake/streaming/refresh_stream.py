"""Fold landed quote responses into the history store as they arrive.

A file stream over the landing folder feeds ``foreachBatch``.  Each batch merges
its rows into the store buckets of their tickers and so makes the next version:

* a batch costs what its tickers' buckets hold, whatever the size of the store;
* the checkpoint records which files were consumed, and a restart resumes
  after the last committed batch;
* a version names the last batch of each stream that it holds, so a batch
  replayed after a failure is skipped;
* the merge keeps, per ticker and day, the row of highest priority
  (delivered over stored, then later response, then later row), which is
  order-independent: any batching, and any number of checkpoints over one
  store, gives the same final store.

Unlike the batch refresh, every delivered row counts whatever its day, so a
late correction replaces the stored bar of that day.  Bars of a version that the
batch refresh wrote rank as stored lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.history import _priority
from tickerlake.sources import store
from tickerlake.sources.history import VALUE_COLUMNS, landed_bars, stored_lines

PRIORITY_COLUMNS = ["origin", "line_no", "batch_seq", "row_seq"]
RANKED_SCHEMA = f"{store.BARS_SCHEMA}, origin string, line_no long, batch_seq long, row_seq long"

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("batch_seq", T.LongType()),
        T.StructField("row_seq", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("ts", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in VALUE_COLUMNS],
    ]
)


def merge_rows(rows: DataFrame) -> DataFrame:
    """Per ticker and day, the row of highest priority with its priority kept."""
    best = rows.groupBy("ticker", "date").agg(
        F.max_by(F.struct(*VALUE_COLUMNS, *PRIORITY_COLUMNS), _priority()).alias("v")
    )
    return best.select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in [*VALUE_COLUMNS, *PRIORITY_COLUMNS]])


def _delivered(batch: DataFrame) -> DataFrame:
    return landed_bars(batch).withColumn("origin", F.lit("delivered")).withColumn(
        "line_no", F.lit(None).cast("bigint")
    )


def initial_store(stored_bars: DataFrame | None, spark: SparkSession, store_path: str) -> None:
    """Write the stored lines, if any, as first version unless the store has one."""
    if store.latest_version(spark, store_path) is not None:
        return
    if stored_bars is None:
        stored_bars = spark.createDataFrame([], "ticker string, line_no long, date string, " + ", ".join(f"{c} double" for c in VALUE_COLUMNS))
    rows = stored_lines(stored_bars).where(F.col("date").isNotNull()).withColumns(
        {"origin": F.lit("stored"), "batch_seq": F.lit(None).cast("long"), "row_seq": F.lit(None).cast("long")}
    )
    store.write_version(merge_rows(rows), store_path)


def _merged(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Rows that a batch refresh wrote have no origin; they count as stored."""
    return merge_rows(current.withColumn("origin", F.coalesce("origin", F.lit("stored"))).unionByName(delivered))


def fold_batch(batch: DataFrame, batch_id: int, store_path: str, stream_id: str = "") -> None:
    """Merge one micro-batch into the buckets of its tickers, unless an earlier try has done so."""
    store.update_buckets(_delivered(batch), store_path, _merged, RANKED_SCHEMA, (stream_id, batch_id))


def stream_refresh_history(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    stored_bars: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every unconsumed landed response, then stop; return the final store.

    ``stored_bars`` seeds the store the first time.  Rerunning with the same
    ``checkpoint`` continues where the previous run stopped.
    """
    initial_store(stored_bars, spark, store_path)
    reader = spark.readStream.schema(QUOTE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def fold(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        fold_batch(batch, batch_id, store_path, stream_id)

    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read_latest(spark, store_path)
