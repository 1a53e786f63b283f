"""Trailing row-window indicators of close, per ticker in date order.

Windows count rows, not calendar days, and gaps are never filled.  A value
is null until its frame holds ``n`` non-null closes, so a partial frame at
the start of a history never yields a number.  All windows share one
``partitionBy(ticker).orderBy(date)`` spec: one shuffle and one sort serve
every indicator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.history import tail_history
from tickerlake.sources.history import BAR_COLUMNS

CHART_ROWS = 365
#: Rows before a new one that its longest window needs.
STATE_ROWS = 49
CHART_SERIES = ["close", "bb_upper", "bb_lower", "sma_50"]


def by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("date")


def trailing(n: int) -> Window:
    """The row and the ``n - 1`` rows before it."""
    return by_ticker().rowsBetween(-(n - 1), 0)


def _guarded(agg: Column, n: int, value: str = "close") -> Column:
    w = trailing(n)
    return F.when(F.count(value).over(w) == n, agg.over(w))


def sma(n: int, value: str = "close") -> Column:
    """Mean of the last ``n`` values, null unless all ``n`` are present."""
    return _guarded(F.avg(value), n, value)


def rolling_std(n: int = 20, value: str = "close") -> Column:
    """Sample standard deviation (divisor ``n - 1``) of the last ``n`` values."""
    return _guarded(F.stddev_samp(value), n, value)


def price_delta(value: str = "close") -> Column:
    """Value minus the previous row's value; null on the first row."""
    return F.col(value) - F.lag(value).over(by_ticker())


def with_smas(bars: DataFrame, windows=(7, 14, 20, 21, 50)) -> DataFrame:
    return bars.select("*", *[sma(n).alias(f"sma_{n}") for n in windows])


def with_delta(bars: DataFrame) -> DataFrame:
    return bars.withColumn("delta", price_delta())


def with_avg_gain_loss(df: DataFrame, n: int = 14) -> DataFrame:
    """Mean rise and mean fall over ``n`` rows; a missing delta counts as 0.

    Both are null on a ticker's first ``n - 1`` rows and never negative.
    ``df`` must hold ``delta``.
    """
    w = trailing(n)
    d = F.coalesce(F.col("delta"), F.lit(0.0))
    full = F.count(F.lit(1)).over(w) == n
    return df.select(
        "*",
        F.when(full, F.avg(F.greatest(d, F.lit(0.0))).over(w)).alias("avg_gain"),
        F.when(full, F.avg(F.greatest(-d, F.lit(0.0))).over(w)).alias("avg_loss"),
    )


def rsi_from(gain: Column, loss: Column) -> Column:
    """Relative strength index on simple means, within [0, 100].

    100 when there are only gains, null when there is neither gain nor
    loss; the zero loss is branched out before dividing.
    """
    return (
        F.when(loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
        .when((loss == 0) & (gain > 0), F.lit(100.0))
    )


def with_rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    g = with_avg_gain_loss(with_delta(bars), n)
    return g.withColumn("rsi", rsi_from(F.col("avg_gain"), F.col("avg_loss")))


def with_bollinger(df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bands ``sma_n +/- k * std_n``; the lower band may be negative."""
    out = df
    if f"sma_{n}" not in out.columns:
        out = out.withColumn(f"sma_{n}", sma(n))
    out = out.withColumn(f"std_{n}", rolling_std(n))
    mid, dev = F.col(f"sma_{n}"), F.col(f"std_{n}")
    return out.withColumn("bb_upper", mid + F.lit(k) * dev).withColumn(
        "bb_lower", mid - F.lit(k) * dev
    )


def with_chart_indicators(bars: DataFrame) -> DataFrame:
    """SMA 20, 21 and 50, the 20-row deviation and Bollinger bands."""
    df = bars.select(
        "*",
        sma(20).alias("sma_20"),
        sma(21).alias("sma_21"),
        sma(50).alias("sma_50"),
        rolling_std(20).alias("std_20"),
    )
    return df.withColumn("bb_upper", F.col("sma_20") + 2 * F.col("std_20")).withColumn(
        "bb_lower", F.col("sma_20") - 2 * F.col("std_20")
    )


def with_indicators(bars: DataFrame) -> DataFrame:
    """Every indicator of each bar, over the ticker's whole history."""
    return with_bollinger(with_rsi(with_smas(bars)))


def new_indicator_rows(bars: DataFrame, state: DataFrame | None) -> DataFrame:
    """Indicators of the bars that come after those of ``state``.

    ``state`` holds each ticker's last ``STATE_ROWS`` bars so far, which is all
    that the windows of later bars see; a ticker that it lacks starts anew.
    """
    if state is None:
        return with_indicators(bars.select(*BAR_COLUMNS))
    last = state.groupBy("ticker").agg(F.max("date").alias("last_date"))
    fresh = bars.select(*BAR_COLUMNS).join(last, "ticker", "left").where(F.col("last_date").isNull() | (F.col("date") > F.col("last_date")))
    fresh = fresh.drop("last_date").withColumn("is_new", F.lit(True))
    # Only tickers with new bars need their state.
    needed = state.select(*BAR_COLUMNS).join(fresh.select("ticker").distinct(), "ticker", "left_semi")
    return with_indicators(fresh.unionByName(needed.withColumn("is_new", F.lit(False)))).where("is_new").drop("is_new")


def chart_indicators(bars: DataFrame, n: int = CHART_ROWS, warmup: bool = False) -> DataFrame:
    """The chart table: each ticker's last ``n`` bars with chart indicators.

    By default the cut comes first and the windows see only the kept rows,
    so early chart rows lack bands.  With ``warmup`` the windows run over the
    whole history and the cut comes afterwards.
    """
    if warmup:
        return tail_history(with_chart_indicators(bars), n)
    return with_chart_indicators(tail_history(bars, n))


def chart_series(indicators: DataFrame, series=CHART_SERIES) -> DataFrame:
    """Long format: one row per ticker, date and series, nulls kept."""
    return indicators.select("ticker", "date", *series).unpivot(
        ["ticker", "date"], list(series), "series", "value"
    )
