"""Jobs deriving indicators, chart tables and model features from histories."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import round_half_even, whole_volume
from tickerlake.operators import features as feat
from tickerlake.operators import indicators as ind
from tickerlake.plans.history_jobs import REFRESHED_BARS_SQL
from tickerlake.plans.inputs import bars, features
from tickerlake.session import run_dir
from tickerlake.sources import store
from tickerlake.sources.history import BAR_COLUMNS
from tickerlake.sources.indicator_store import extend_indicators

log = logging.getLogger(__name__)

CHART_COLUMNS = [*BAR_COLUMNS, "sma_20", "sma_21", "sma_50", "std_20", "bb_upper", "bb_lower"]


def sma(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages of close over 7, 14, 20, 21 and 50 rows."""
    return ind.with_smas(bars(spark, root).select("ticker", "date", "close"))


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row sample deviation of close."""
    return bars(spark, root).select("ticker", "date", "close", ind.rolling_std(20).alias("std_20"))


def price_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change of close from the previous bar."""
    return bars(spark, root).select("ticker", "date", "close", ind.price_delta().alias("delta"))


def avg_gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row mean rise and fall of close."""
    df = ind.with_avg_gain_loss(ind.with_delta(bars(spark, root)), 14)
    return df.select("ticker", "date", "avg_gain", "avg_loss")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row relative strength index."""
    return ind.with_rsi(bars(spark, root), 14).select("ticker", "date", "rsi")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row Bollinger bands over whole histories."""
    df = ind.with_bollinger(bars(spark, root).select("ticker", "date", "close"), 20, 2.0)
    return df.select("ticker", "date", "sma_20", "std_20", "bb_upper", "bb_lower")


def extended_indicators(spark: SparkSession, root: str, first_day: dt.date = dt.date(2026, 12, 1), path: str | None = None) -> DataFrame:
    """Every indicator of every bar, from one run over the bars before ``first_day`` and one that adds the rest."""
    path = path or f"{run_dir(spark, 'extended_indicators')}/indicators"
    everything = bars(spark, root)
    extend_indicators(everything.where(F.col("date") < F.lit(first_day)), path)
    return extend_indicators(everything, path)


def chart_indicators(spark: SparkSession, root: str, n: int = ind.CHART_ROWS) -> DataFrame:
    """Last ``n`` bars per ticker with indicators computed after the cut."""
    return ind.chart_indicators(bars(spark, root), n).select(*CHART_COLUMNS)


def chart_indicators_by_ticker(
    spark: SparkSession, root: str, ticker: str | None = None, store_path: str | None = None
) -> DataFrame:
    """Chart table of one ticker, or of all, from the newest version of a history store.

    Without ``store_path`` a new store is written from the refreshed histories.
    """
    if store_path is None:
        store_path = f"{run_dir(spark, 'chart_indicators_by_ticker')}/history_store"
        store.write_version(bars(spark, root), store_path)
    stored = store.read_latest(spark, store_path, ticker)
    if stored.isEmpty():
        log.warning("%s has no stored history to chart", ticker or "the store")
    return ind.chart_indicators(stored).select(*CHART_COLUMNS)


def chart_indicators_warm(spark: SparkSession, root: str, n: int = ind.CHART_ROWS) -> DataFrame:
    """Last ``n`` bars per ticker with indicators computed on whole histories."""
    return ind.chart_indicators(bars(spark, root), n, warmup=True).select(*CHART_COLUMNS)


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Close, bands and SMA 50 in long format."""
    return ind.chart_series(chart_indicators(spark, root))


def round_values(spark: SparkSession, root: str) -> DataFrame:
    """Prices rounded half-even to two places, as published."""
    return bars(spark, root).select(
        "ticker", "date", *[round_half_even(c, 2).alias(f"{c}_r") for c in ("open", "high", "low", "close")]
    )


def volume_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Volume truncated to whole shares."""
    return bars(spark, root).select("ticker", "date", "volume", whole_volume("volume").alias("volume_long"))


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """SMA 7, SMA 14 and RSI on complete rows."""
    return features(spark, root)


def min_history_gate(spark: SparkSession, root: str, min_rows: int = feat.MIN_FEATURE_ROWS) -> DataFrame:
    """Feature rows of tickers with enough history to train."""
    return feat.min_history_gate(features(spark, root), min_rows)


def next_close_label(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row with the close of the next surviving row."""
    return feat.next_close_label(features(spark, root)).select("ticker", "date", "close", "target")


def training_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training rows in fixed feature order."""
    return feat.training_matrix(min_history_gate(spark, root))


def scoring_row(spark: SparkSession, root: str, as_of: str = "latest") -> DataFrame:
    """The feature row each eligible ticker's model scores."""
    return feat.scoring_row(min_history_gate(spark, root), as_of)


def weekly_projection(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """The deterministic stand-in forecast."""
    return feat.weekly_projection(min_history_gate(spark, root), horizon)


# Reference SQL (DuckDB) over the input tables, used by the tests.


def _sma_sql(n: int, src: str = "close") -> str:
    frame = f"(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({src}) OVER {frame} = {n} THEN avg({src}) OVER {frame} END"


def _std_sql(n: int) -> str:
    frame = f"(PARTITION BY ticker ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(close) OVER {frame} = {n} THEN stddev_samp(close) OVER {frame} END"


SMA_SQL = f"""
SELECT ticker, date, close, {_sma_sql(7)} AS sma_7, {_sma_sql(14)} AS sma_14, {_sma_sql(20)} AS sma_20,
       {_sma_sql(21)} AS sma_21, {_sma_sql(50)} AS sma_50
FROM ({REFRESHED_BARS_SQL})
"""

ROLLING_STD_SQL = f"SELECT ticker, date, close, {_std_sql(20)} AS std_20 FROM ({REFRESHED_BARS_SQL})"

_W14 = "(PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"

AVG_GAIN_LOSS_SQL = f"""
SELECT ticker, date,
  CASE WHEN count(*) OVER {_W14} = 14 THEN avg(greatest(coalesce(delta, 0), 0)) OVER {_W14} END AS avg_gain,
  CASE WHEN count(*) OVER {_W14} = 14 THEN avg(greatest(-coalesce(delta, 0), 0)) OVER {_W14} END AS avg_loss
FROM (SELECT *, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS delta
      FROM ({REFRESHED_BARS_SQL}))
"""

RSI_SQL = f"""
SELECT ticker, date,
  CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss)
       WHEN avg_loss = 0 AND avg_gain > 0 THEN 100.0 END AS rsi
FROM ({AVG_GAIN_LOSS_SQL})
"""

MODEL_FEATURES_SQL = f"""
WITH b AS (SELECT *, {_sma_sql(7)} AS sma_7, {_sma_sql(14)} AS sma_14,
                  close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS delta
           FROM ({REFRESHED_BARS_SQL})),
g AS (SELECT *,
  CASE WHEN count(*) OVER {_W14} = 14 THEN avg(greatest(coalesce(delta, 0), 0)) OVER {_W14} END AS avg_gain,
  CASE WHEN count(*) OVER {_W14} = 14 THEN avg(greatest(-coalesce(delta, 0), 0)) OVER {_W14} END AS avg_loss
  FROM b),
r AS (SELECT *, CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss)
                     WHEN avg_loss = 0 AND avg_gain > 0 THEN 100.0 END AS rsi FROM g)
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, sma_7, sma_14, rsi FROM r
WHERE ticker IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL AND dividends IS NOT NULL AND stock_splits IS NOT NULL
  AND sma_7 IS NOT NULL AND sma_14 IS NOT NULL AND rsi IS NOT NULL
"""

CHART_INDICATORS_SQL = f"""
WITH t AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM ({REFRESHED_BARS_SQL}))
  WHERE rn <= 365),
i AS (SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits,
             {_sma_sql(20)} AS sma_20, {_sma_sql(21)} AS sma_21, {_sma_sql(50)} AS sma_50, {_std_sql(20)} AS std_20
      FROM t)
SELECT *, sma_20 + 2 * std_20 AS bb_upper, sma_20 - 2 * std_20 AS bb_lower FROM i
"""

MIN_HISTORY_GATE_SQL = f"""
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, sma_7, sma_14, rsi FROM (
  SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM ({MODEL_FEATURES_SQL})) WHERE n >= 50
"""

TRAINING_MATRIX_SQL = f"""
SELECT * FROM (
  SELECT ticker, date, open, high, low, close, volume, sma_7, sma_14, rsi,
         lead(close) OVER (PARTITION BY ticker ORDER BY date) AS target
  FROM ({MIN_HISTORY_GATE_SQL})) WHERE target IS NOT NULL
"""

WEEKLY_PROJECTION_SQL = f"""
SELECT ticker, close AS base, sma_7 AS prediction,
       round_even(sma_7 * 100, 0) / 100 AS next_day,
       round_even((close + 7 * (sma_7 - close)) * 100, 0) / 100 AS next_week
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
      FROM ({MIN_HISTORY_GATE_SQL})) WHERE rn = 1
"""

PRICE_DELTA_SQL = f"""
SELECT ticker, date, close, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS delta
FROM ({REFRESHED_BARS_SQL})
"""

BOLLINGER_BANDS_SQL = f"""
SELECT ticker, date, sma_20, std_20, sma_20 + 2 * std_20 AS bb_upper, sma_20 - 2 * std_20 AS bb_lower
FROM (SELECT ticker, date, {_sma_sql(20)} AS sma_20, {_std_sql(20)} AS std_20 FROM ({REFRESHED_BARS_SQL}))
"""
