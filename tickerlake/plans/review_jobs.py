"""Jobs that look back on news, forecasts and kept histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import history, review
from tickerlake.operators import sentiment as sen
from tickerlake.plans.inputs import articles, bars, tables
from tickerlake.sources.summary_files import read_summary_docs


def sentiment_track_record(spark: SparkSession, root: str, language: str = sen.DEFAULT_LANGUAGE) -> DataFrame:
    """How prices moved after positive, neutral and negative news about each company."""
    t = tables(spark, root)
    searches = sen.mean_sentiment(t.news_requests, articles(spark, root), t.lexicon)
    return review.sentiment_track_record(searches.where(F.col("language") == language), bars(spark, root))


def forecast_track_record(spark: SparkSession, root: str) -> DataFrame:
    """How the forecasts of published summaries compare with the closes that followed."""
    return review.forecast_track_record(read_summary_docs(tables(spark, root).summary_docs), bars(spark, root))


def history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, incomplete bars and outdated bars in the refreshed histories."""
    return review.history_audit(bars(spark, root), history.rebuild_history(tables(spark, root).quote_deliveries))
