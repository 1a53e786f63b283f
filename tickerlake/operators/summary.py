"""Per-company summary records, run status and dashboard figures."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import fixed_text, format_run_ts, money_text, round_half_even, whole_volume
from tickerlake.functions.dates import BANNER_TEXT, DATE_TEXT, RUN_TS_TEXT
from tickerlake.operators.sentiment import sentiment_label
from tickerlake.session import materialize

log = logging.getLogger(__name__)

DEFAULT_RUN_TS = "2026-12-31 19:00:00"
DEFAULT_COMPANY = "Petrolífera Xavante"
DEFAULT_TICKER = "QXAV4.SA"


def run_ts_literal(run_ts: str | dt.datetime = DEFAULT_RUN_TS):
    """A local, zone-free run stamp as a ``TIMESTAMP_NTZ`` literal."""
    if isinstance(run_ts, dt.datetime):
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(run_ts))


def assemble_summary(watchlist: DataFrame, latest: DataFrame, forecasts: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Line up results by ticker: quote and forecast required, sentiment optional (0.0)."""
    return (
        watchlist.select("ticker", "position", "name")
        .join(latest, "ticker")
        .join(forecasts.select("ticker", "next_day", "next_week"), "ticker")
        .join(sentiment.select("ticker", "sentiment"), "ticker", "left")
        .select(
            "ticker", "position", "name", "date", "open", "high", "low", "close", "volume",
            F.coalesce("sentiment", F.lit(0.0)).alias("sentiment"),
            "next_day", "next_week",
        )
    )


def summary_record(assembled: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The nested record: quote rounded half-even to 2 places, volume whole,
    sentiment to 4 places, and the two forecasts."""
    return assembled.select(
        "ticker",
        "position",
        "name",
        run_ts_literal(run_ts).alias("run_ts"),
        F.struct(
            "date",
            *[round_half_even(c, 2).alias(c) for c in ("open", "high", "low", "close")],
            whole_volume("volume").alias("volume"),
        ).alias("last_quote"),
        round_half_even("sentiment", 4).alias("sentiment"),
        F.struct("next_day", "next_week").alias("forecast"),
    )


def run_status(watchlist: DataFrame, bars: DataFrame, features: DataFrame, min_rows: int = 50) -> DataFrame:
    """Why each watchlist ticker was kept or skipped: ok, no_history, insufficient_history."""
    n_bars = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars"))
    n_feat = features.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_feature_rows"))
    out = (
        watchlist.select("ticker")
        .join(n_bars, "ticker", "left")
        .join(n_feat, "ticker", "left")
        .select(
            "ticker",
            F.coalesce("n_bars", F.lit(0)).cast("bigint").alias("n_bars"),
            F.coalesce("n_feature_rows", F.lit(0)).cast("bigint").alias("n_feature_rows"),
        )
    )
    status = (
        F.when(F.col("n_bars") == 0, F.lit("no_history"))
        .when(F.col("n_feature_rows") < min_rows, F.lit("insufficient_history"))
        .otherwise(F.lit("ok"))
    )
    return out.select("ticker", status.alias("status"), "n_bars", "n_feature_rows")


def format_dates(latest: DataFrame, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Quote dates and run times in the text forms the summary and dashboard use."""
    ts = run_ts_literal(run_ts)
    return latest.select(
        "ticker",
        format_run_ts("date", DATE_TEXT).alias("date_text"),
        format_run_ts(ts, RUN_TS_TEXT).alias("run_ts_text"),
        format_run_ts(ts, BANNER_TEXT).alias("banner_text"),
    )


def _delta(a: str, b: str = "close"):
    return round_half_even(F.col(a) - F.col(b), 2)


def forecast_deltas(current: DataFrame) -> DataFrame:
    """Distance of each published forecast from the published latest close."""
    return current.select(
        "ticker", "close", "next_day", "next_week",
        _delta("next_day").alias("delta_day"), _delta("next_week").alias("delta_week"),
    )


def format_metrics(current: DataFrame) -> DataFrame:
    """Display text: ``R$`` prices with 2 decimals and the score with 4."""
    return current.select(
        "ticker",
        money_text("close").alias("close_text"),
        money_text("next_day").alias("next_day_text"),
        money_text("next_week").alias("next_week_text"),
        fixed_text("sentiment", 4).alias("sentiment_text"),
    )


def company_kpis(current: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Dashboard figures per company, as numbers and as display text."""
    df = current.select(
        "ticker", "name", "quote_date", "close", "sentiment", "next_day", "next_week",
        _delta("next_day").alias("delta_day"), _delta("next_week").alias("delta_week"),
    )
    return df.select(
        "ticker", "name", "quote_date", "close",
        money_text("close").alias("close_text"),
        "sentiment",
        sentiment_label(F.col("sentiment"), threshold).alias("sentiment_label"),
        fixed_text("sentiment", 4).alias("sentiment_text"),
        "next_day",
        money_text("next_day").alias("next_day_text"),
        "delta_day",
        fixed_text("delta_day", 2).alias("delta_day_text"),
        "next_week",
        money_text("next_week").alias("next_week_text"),
        "delta_week",
        fixed_text("delta_week", 2).alias("delta_week_text"),
    )


def company_list(current: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Companies of the current summary in watchlist order, numbered by ``seq``.

    The current summary is one published file, so its rows are few; the
    global numbering runs over that small set only.
    """
    df = current.select("ticker", "name").join(watchlist.select("ticker", "position"), "ticker", "left")
    w = Window.orderBy(F.col("position").asc_nulls_last(), "ticker")
    return df.select(F.row_number().over(w).alias("seq"), "ticker", "name", "position")


def ticker_by_name(current: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One ticker per distinct name: lowest watchlist position wins.

    Tickers missing from the watchlist come last; remaining ties go to the
    smaller ticker.
    """
    df = current.select("ticker", "name").join(watchlist.select("ticker", "position"), "ticker", "left")
    order = F.struct(F.col("position").isNull(), F.col("position"), F.col("ticker"))
    return df.groupBy("name").agg(F.min_by("ticker", order).alias("ticker"))


def ordered_watchlist(watchlist: DataFrame) -> DataFrame:
    """The watchlist with ``seq``, the 1-based rank of its position.

    Rows are sorted in ranges; each is numbered within its range, after all
    rows of the ranges before it.
    """
    ranges = watchlist.select("ticker", "name", "position").repartitionByRange("position")
    ranges = materialize(ranges.withColumn("_range", F.spark_partition_id()), "ordered_watchlist")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy("position"))
    seq = (F.col("_before") + within).cast("int")
    return ranges.join(before, "_range").select(seq.alias("seq"), "ticker", "name", "position")


def summary_changes(current: DataFrame, earlier: DataFrame) -> DataFrame:
    """What changed since the last summary, one row per ticker that is or was in one.

    ``current`` and ``earlier`` are records of published files; a ticker's earlier
    record is the one written last, however old.  ``status`` is ``new`` without
    one, ``missing`` without a current record, else ``kept``.
    """
    figures = ["close", "label", "next_day", "next_week"]
    label = sentiment_label(F.col("sentiment")).alias("label")
    now = current.select("ticker", F.lit(True).alias("listed"), "name", "close", label, "next_day", "next_week")
    before = earlier.select("*", label).groupBy("ticker").agg(
        F.max_by(F.struct("name", "written_at", *figures), F.struct("written_at", "doc_id")).alias("e")
    )
    status = F.when(F.col("e").isNull(), "new").when(F.col("listed").isNull(), "missing").otherwise("kept")
    return now.join(before, "ticker", "full").select(
        "ticker",
        status.alias("status"),
        F.when(F.col("listed"), F.col("name")).otherwise(F.col("e.name")).alias("name"),
        F.col("e.written_at").alias("earlier_written_at"),
        *[c for f in figures for c in (F.col(f), F.col(f"e.{f}").alias(f"earlier_{f}"))],
    )
