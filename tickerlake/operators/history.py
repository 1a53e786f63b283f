"""Keeping price histories up to date from stored lines and landed bars.

A history is the ``bars`` table: one row per ``(ticker, date)``.  Refreshing
combines the stored lines with landed provider bars; per day the most recent
delivery wins whole, and a delivered bar beats a stored one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import leading_day, next_fetch_date
from tickerlake.session import materialize
from tickerlake.sources.history import BAR_COLUMNS, VALUE_COLUMNS, landed_bars, stored_lines

DEFAULT_TODAY = dt.date(2026, 12, 30)


def _tickers(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("ticker")


def high_water_mark(stored_bars: DataFrame) -> DataFrame:
    """Last stored trading day per stored ticker (null if no valid day)."""
    return stored_bars.groupBy("ticker").agg(F.max(leading_day("date")).alias("last_date"))


def with_fetch_from(marks: DataFrame) -> DataFrame:
    """Add the first day to request, one calendar day after ``last_date``."""
    return marks.withColumn("fetch_from", next_fetch_date("last_date"))


def refresh_plan(watchlist: DataFrame, stored_bars: DataFrame, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Per watchlist ticker: bootstrap, incremental from ``fetch_from``, or current."""
    last = F.col("last_date")
    action = (
        F.when(last.isNull(), F.lit("bootstrap"))
        .when(last < F.lit(today), F.lit("incremental"))
        .otherwise(F.lit("current"))
    )
    return (
        _tickers(watchlist)
        .join(high_water_mark(stored_bars), "ticker", "left")
        .select(
            "ticker",
            "last_date",
            action.alias("action"),
            F.when(action == "incremental", next_fetch_date(last)).alias("fetch_from"),
        )
    )


def union_history(stored_bars: DataFrame, quote_deliveries: DataFrame) -> DataFrame:
    """Stored lines with a valid day and landed bars with a valid day, stacked by name.

    ``origin`` tells where a row came from; the columns of the other side
    are null.  Nothing is deduplicated.
    """
    stored = stored_lines(stored_bars).where(F.col("date").isNotNull()).withColumn(
        "origin", F.lit("stored")
    )
    delivered = landed_bars(quote_deliveries).withColumn("origin", F.lit("delivered"))
    cols = [*BAR_COLUMNS, "origin", "line_no", "batch_seq", "row_seq"]
    return stored.unionByName(delivered, allowMissingColumns=True).select(*cols)


def _priority() -> Column:
    # Delivered beats stored; then the later response and row; then the later line.
    return F.struct(
        (F.col("origin") == "delivered").alias("delivered"),
        F.col("batch_seq"),
        F.col("row_seq"),
        F.col("line_no"),
    )


def latest_per_day(candidates: DataFrame) -> DataFrame:
    """One bar per ``(ticker, date)``: the candidate of highest priority, whole.

    ``max_by`` is a partial aggregate, so repeated copies of a response are
    collapsed before the shuffle and a hot key cannot flood one task.
    """
    if "origin" not in candidates.columns:
        candidates = candidates.withColumn("origin", F.lit("delivered"))
    for c in ("batch_seq", "row_seq", "line_no"):
        if c not in candidates.columns:
            candidates = candidates.withColumn(c, F.lit(None).cast("bigint"))
    best = candidates.groupBy("ticker", "date").agg(
        F.max_by(F.struct(*VALUE_COLUMNS), _priority()).alias("v")
    )
    return best.select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS])


def dedupe_bars(stored_bars: DataFrame, quote_deliveries: DataFrame) -> DataFrame:
    """All stored and delivered rows folded to one bar per ticker and day."""
    return latest_per_day(union_history(stored_bars, quote_deliveries))


def rebuild_history(quote_deliveries: DataFrame) -> DataFrame:
    """Histories from landed bars alone: latest response and row per day."""
    return latest_per_day(landed_bars(quote_deliveries))


def bootstrap_quotes(watchlist: DataFrame, stored_bars: DataFrame, quote_deliveries: DataFrame) -> DataFrame:
    """Full-history load for watchlist tickers with nothing stored."""
    fresh = _tickers(watchlist).join(stored_bars.select("ticker").distinct(), "ticker", "left_anti")
    return latest_per_day(landed_bars(quote_deliveries).join(fresh, "ticker", "left_semi"))


def incremental_quotes(
    watchlist: DataFrame,
    stored_bars: DataFrame,
    quote_deliveries: DataFrame,
    today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Landed bars after each stored ticker's last day, when that day is before today."""
    marks = (
        high_water_mark(stored_bars.join(_tickers(watchlist), "ticker", "left_semi"))
        .where(F.col("last_date") < F.lit(today))
    )
    taken = landed_bars(quote_deliveries).join(marks, "ticker").where(
        F.col("date") > F.col("last_date")
    )
    return latest_per_day(taken.drop("last_date"))


def refresh_history(
    watchlist: DataFrame,
    stored_bars: DataFrame,
    quote_deliveries: DataFrame,
    today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Bootstrap or extend each watchlist ticker's history; one bar per day.

    With no stored day every landed bar is taken; with a last day before
    ``today`` only bars after it; otherwise none.  Corrections of days up to
    the last stored one are not taken (see ``stream_refresh_history`` for
    the variant that accepts them).  Rerunning on the output as the stored
    history returns the same rows.

    Plan: one partial aggregate per ``(ticker, date)`` keeps the best stored
    and the best delivered candidate of each day (copies collapse before the
    shuffle); a per-ticker window then finds the last stored day.  The result
    stays hash-partitioned by ticker, so indicator windows on it add no
    further shuffle.
    """
    tickers = _tickers(watchlist)
    candidates = union_history(stored_bars, quote_deliveries).join(tickers, "ticker", "left_semi")
    stored = F.col("origin") == "stored"
    delivered = F.col("origin") == "delivered"
    values = F.struct(*VALUE_COLUMNS)
    days = candidates.groupBy("ticker", "date").agg(
        F.max_by(F.when(stored, values), F.when(stored, F.col("line_no"))).alias("s"),
        F.max_by(F.when(delivered, values), F.when(delivered, F.struct("batch_seq", "row_seq"))).alias("d"),
        F.max(stored).alias("has_stored"),
    )
    last = F.max(F.when(F.col("has_stored"), F.col("date"))).over(Window.partitionBy("ticker"))
    taken = F.col("d").isNotNull() & (
        F.col("last_date").isNull() | ((F.col("last_date") < F.lit(today)) & (F.col("date") > F.col("last_date")))
    )
    picked = (
        days.withColumn("last_date", last)
        .withColumn("v", F.when(taken, F.col("d")).when(F.col("has_stored"), F.col("s")))
        .where(F.col("v").isNotNull())
    )
    return picked.select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS])


def unused_deliveries(watchlist: DataFrame, quote_deliveries: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Landed rows that histories may not hold yet.

    ``ledger`` (``ticker``, ``used_to``) says when the last response landed that
    each ticker's history has seen; a ticker that it lacks needs all of its
    responses.  Those of that very moment are read again, which changes nothing.
    The earliest of these times is a filter that reaches the scan, so files that
    every ticker has used are skipped by their statistics.
    """
    if ledger is None:
        return quote_deliveries
    used = materialize(_tickers(watchlist).distinct().join(ledger, "ticker", "left"), "used_responses")
    oldest = used.agg(F.unix_micros(F.min("used_to")).alias("least"), F.count_if(F.col("used_to").isNull()).alias("new")).first()
    rows = quote_deliveries if oldest.new or oldest.least is None else quote_deliveries.where(F.col("landed_at") >= F.timestamp_micros(F.lit(oldest.least)))
    kept = rows.join(used, "ticker").where(F.col("used_to").isNull() | (F.col("landed_at") >= F.col("used_to")))
    return kept.select(quote_deliveries.columns)


def used_after_refresh(plan: DataFrame, ledger: DataFrame | None, last_landed: int | None) -> DataFrame:
    """The ledger after a refresh that saw all responses up to ``last_landed`` (microseconds since 1970).

    ``plan`` is the refresh's plan.  Histories that were current took nothing, so
    their responses still count as unused.
    """
    before = plan.join(ledger, "ticker", "left") if ledger is not None else plan.withColumn("used_to", F.lit(None).cast("timestamp"))
    seen = F.when(F.col("action") != "current", F.timestamp_micros(F.lit(last_landed).cast("long")))
    return before.select("ticker", F.greatest("used_to", seen).alias("used_to")).where(F.col("used_to").isNotNull())


def count_undated_deliveries(quote_deliveries: DataFrame) -> DataFrame:
    """Number of landed rows without a valid day, which a refresh ignores."""
    return quote_deliveries.where(leading_day("ts").isNull()).agg(
        F.count(F.lit(1)).alias("undated_rows")
    )


def quarantine_quotes(watchlist: DataFrame, quote_deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into ``(rejected, accepted)``.

    A row is rejected with reason ``bad_ts`` when it has no valid day, else
    ``unknown_ticker`` when no watchlist ticker matches exactly.  A response
    landed twice counts once.
    """
    rows = quote_deliveries.dropDuplicates(["batch_seq", "row_seq"])
    known = _tickers(watchlist).withColumn("_known", F.lit(True))
    tagged = rows.join(known, "ticker", "left").withColumn(
        "reason",
        F.when(leading_day("ts").isNull(), F.lit("bad_ts")).when(
            F.col("_known").isNull(), F.lit("unknown_ticker")
        ),
    ).drop("_known")
    tagged = materialize(tagged, "tagged_quotes")
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        "batch_seq", "row_seq", "ticker", "ts", "reason"
    )
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    return rejected, accepted


def sort_history(bars: DataFrame) -> DataFrame:
    """Each ticker's rows with ``seq``, the 1-based position by ascending date."""
    w = Window.partitionBy("ticker").orderBy("date")
    return bars.withColumn("seq", F.row_number().over(w).cast("bigint"))


def tail_history(bars: DataFrame, n: int = 365) -> DataFrame:
    """Each ticker's last ``n`` rows by date (rows, not calendar days).

    The ``row_number <= n`` filter lets Spark apply a partial group limit
    before the shuffle, so at most ``n`` rows per ticker and task move.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_quote(bars: DataFrame) -> DataFrame:
    """The row with the latest date of each ticker, taken whole with its nulls."""
    best = bars.groupBy("ticker").agg(F.max_by(F.struct(*BAR_COLUMNS[1:]), "date").alias("v"))
    return best.select("ticker", *[F.col(f"v.{c}").alias(c) for c in BAR_COLUMNS[1:]])


def complete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows without a missing value in any column (or in ``subset``)."""
    return df.na.drop("any", subset=subset)
