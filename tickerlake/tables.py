"""Readers for the input tables, one Parquet dataset per table name.

``root`` is the folder that holds ``<name>.parquet`` for every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKET_TABLES = (
    "watchlist",
    "stored_bars",
    "quote_deliveries",
    "news_requests",
    "news_articles",
    "lexicon",
    "summary_docs",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
