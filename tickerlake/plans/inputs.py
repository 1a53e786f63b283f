"""Input tables and the derived tables most jobs start from."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import history
from tickerlake.operators.features import model_features
from tickerlake.operators.sentiment import dedupe_articles
from tickerlake.sources.news import landed_articles, read_articles
from tickerlake.tables import MARKET_TABLES, table


def tables(spark: SparkSession, root: str) -> SimpleNamespace:
    """Every market input table of ``root`` by name."""
    return SimpleNamespace(**{name: table(spark, root, name) for name in MARKET_TABLES})


def bars(spark: SparkSession, root: str, today: dt.date = history.DEFAULT_TODAY) -> DataFrame:
    """Refreshed histories of the watchlist (no files written)."""
    t = tables(spark, root)
    return history.refresh_history(t.watchlist, t.stored_bars, t.quote_deliveries, today)


def features(spark: SparkSession, root: str, today: dt.date = history.DEFAULT_TODAY) -> DataFrame:
    """Model feature rows of the refreshed histories."""
    return model_features(bars(spark, root, today))


def articles(spark: SparkSession, root: str) -> DataFrame:
    """Typed article rows of every landed news response."""
    t = tables(spark, root)
    return read_articles(t.news_requests, t.news_articles)


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct article URL, with the key of the copy it comes from."""
    t = tables(spark, root)
    return dedupe_articles(landed_articles(t.news_requests, t.news_articles))
