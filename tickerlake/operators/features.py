"""Model features, the training matrix and the rows a forecast scores.

Features follow the daily job's recipe: SMA 7, SMA 14 and a 14-row RSI on
each ticker's history, then every row with a gap in any column is dropped.
The label of a row is the close of the ticker's next surviving row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import round_half_even
from tickerlake.operators.indicators import by_ticker, rsi_from, sma, with_avg_gain_loss, with_delta
from tickerlake.sources.history import BAR_COLUMNS

FEATURES = ["open", "high", "low", "close", "volume", "sma_7", "sma_14", "rsi"]
FEATURE_ROW_COLUMNS = [*BAR_COLUMNS, "sma_7", "sma_14", "rsi"]
MIN_FEATURE_ROWS = 50


def model_features(bars: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Bars plus ``sma_7``, ``sma_14`` and ``rsi``, complete rows only.

    A gap in any column, even one the model does not use, drops the row
    unless ``subset`` narrows the check.  A clean series loses its first 13
    rows.
    """
    df = bars.select(*BAR_COLUMNS, sma(7).alias("sma_7"), sma(14).alias("sma_14"))
    df = with_avg_gain_loss(with_delta(df), 14)
    return complete_features(df.withColumn("rsi", rsi_from(F.col("avg_gain"), F.col("avg_loss"))), subset)


def complete_features(indicators: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """The model's columns of bars that have their indicators, complete rows only."""
    return indicators.select(*FEATURE_ROW_COLUMNS).na.drop("any", subset=subset)


def min_history_gate(features: DataFrame, min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """Feature rows of tickers with at least ``min_rows`` of them."""
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return features.withColumn("_n", n).where(F.col("_n") >= min_rows).drop("_n")


def next_close_label(features: DataFrame) -> DataFrame:
    """Add ``target``, the close of the ticker's next feature row (null on the last)."""
    return features.withColumn("target", F.lead("close").over(by_ticker()))


def training_matrix(gated: DataFrame) -> DataFrame:
    """Labelled rows: ticker, date, the eight features in order, target."""
    return (
        next_close_label(gated)
        .where(F.col("target").isNotNull())
        .select("ticker", "date", *FEATURES, "target")
    )


def scoring_row(gated: DataFrame, as_of: str = "latest") -> DataFrame:
    """The feature row each eligible ticker's model scores.

    ``latest`` takes the newest feature row; ``last_labelled`` the newest row
    that has a next row, i.e. the newest training row.  Per-ticker
    ``max_by`` reuses the ticker partitioning of the windows before it.
    """
    if as_of == "latest":
        rows = gated
    elif as_of == "last_labelled":
        rows = next_close_label(gated).where(F.col("target").isNotNull())
    else:
        raise ValueError(f"as_of must be 'latest' or 'last_labelled', not {as_of!r}")
    best = rows.groupBy("ticker").agg(F.max_by(F.struct("date", *FEATURES), "date").alias("r"))
    return best.select("ticker", *[F.col(f"r.{c}").alias(c) for c in ["date", *FEATURES]])


def project_week(base, prediction, horizon: int = 7) -> tuple:
    """``next_day`` and ``next_week`` as published: rounded after extrapolating.

    The week is ``horizon`` one-day moves from the unrounded prediction, so
    it may be negative.
    """
    base = F.col(base) if isinstance(base, str) else base
    prediction = F.col(prediction) if isinstance(prediction, str) else prediction
    return (
        round_half_even(prediction, 2).alias("next_day"),
        round_half_even(base + F.lit(float(horizon)) * (prediction - base), 2).alias("next_week"),
    )


def weekly_projection(gated: DataFrame, horizon: int = 7) -> DataFrame:
    """Deterministic stand-in forecast: the latest SMA 7 as the next close."""
    latest = scoring_row_full(gated)
    return latest.select(
        "ticker",
        F.col("close").alias("base"),
        F.col("sma_7").alias("prediction"),
        *project_week("close", "sma_7", horizon),
    )


def scoring_row_full(gated: DataFrame) -> DataFrame:
    """The newest feature row of each ticker with all its columns."""
    cols = [c for c in gated.columns if c != "ticker"]
    best = gated.groupBy("ticker").agg(F.max_by(F.struct(*cols), "date").alias("r"))
    return best.select("ticker", *[F.col(f"r.{c}").alias(c) for c in cols])
