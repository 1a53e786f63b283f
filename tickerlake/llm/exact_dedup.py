"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by digest.  A new batch is reduced to its distinct digests, joined to
the index bucket by bucket, and what the index lacks is appended, so the work
follows the batch and no earlier text is read again.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of a text with A-Z lower-cased; a null text counts as empty."""
    return F.sha2(F.encode(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), "UTF-8"), 256)


class DigestIndex:
    """Digests seen so far, kept at ``path``; opened again by any later session.

    ``buckets`` (default: the session's shuffle partitions) counts only when
    the index is first made.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path = spark, path
        self.name = f"digest_index_{zlib.crc32(path.encode()):08x}"
        layout = f"{path}-layout"
        wanted = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(wanted).alias("buckets")).write.mode("ignore").parquet(layout)
        self.buckets = spark.read.parquet(layout).first()["buckets"]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (text_sha256 STRING, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {self.buckets} BUCKETS"
            f" LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        """The index: text_sha256 and keep_id, the document that stays."""
        return self.spark.table(self.name)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` (``doc_id``, ``text``) against the index and within themselves.

        Returns a row per row of ``docs``: doc_id, keep_id, group_size (rows of
        this batch with that text), kept and text_sha256.  A text the index
        holds keeps its earlier document; of new equal texts the largest doc_id
        stays, and of rows with that same doc_id all count as it.  Null texts
        equal empty ones, other columns are ignored, and an empty table adds
        nothing.
        """
        digests = materialize(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256")),
            "exact_dedup/digests",
        )
        groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size"))
        known = self.rows()
        fresh = groups.hint("merge").join(known.hint("merge"), "text_sha256", "left_anti")
        # Written before it is appended: a table can't be read and extended at once.
        fresh = materialize(fresh.select("text_sha256", F.col("newest").alias("keep_id")), "exact_dedup/fresh")
        fresh.repartition(self.buckets, "text_sha256").write.insertInto(self.name)
        kept = groups.hint("merge").join(self.rows().hint("merge"), "text_sha256")
        kept = materialize(kept.select("text_sha256", "keep_id", "group_size"), "exact_dedup/kept")
        return digests.join(kept, "text_sha256").select(
            "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
        )
