"""Looking back: what news and forecasts were followed by, and what histories lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import round_half_even
from tickerlake.operators.sentiment import sentiment_label
from tickerlake.session import materialize


def with_closes_around(events: DataFrame, bars: DataFrame) -> DataFrame:
    """Add to each event (``ticker``, ``day``) the closes on either side of its day.

    ``close_before`` is the close of the ticker's latest bar up to that day,
    ``close_after`` that of its first bar after it.  Both sides come from running
    windows over bars and events together, so no pairs are formed.
    """
    known = bars.where(F.col("close").isNotNull()).select("ticker", F.col("date").alias("day"), F.col("close").alias("_close"))
    both = events.withColumn("_event", F.lit(True)).unionByName(known.withColumn("_event", F.lit(False)), allowMissingColumns=True)
    by_ticker = Window.partitionBy("ticker").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.last("_close", ignorenulls=True)
    return (
        both.withColumn("close_before", newest.over(by_ticker.orderBy("day", "_event")))
        .withColumn("close_after", newest.over(by_ticker.orderBy(F.desc("day"), F.desc("_event"))))
        .where("_event")
        .drop("_event", "_close")
    )


def sentiment_track_record(searches: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker and sentiment label, how the next close moved after news.

    ``searches`` has ticker, request_id, requested_at, sentiment and n_headlines;
    the latest one of each ticker and UTC day counts, if it had headlines.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / 86_400_000_000).cast("int"))
    latest = (
        searches.where("n_headlines > 0")
        .withColumn("day", day)
        .groupBy("ticker", "day")
        .agg(F.max_by("sentiment", F.struct("requested_at", "request_id")).alias("sentiment"))
    )
    labelled = latest.select("ticker", "day", sentiment_label(round_half_even("sentiment", 4)).alias("label"))
    move = F.col("close_after") / F.col("close_before") - 1
    moves = with_closes_around(labelled, bars.where("close > 0")).withColumn("move", move).where(F.col("move").isNotNull())
    return moves.groupBy("ticker", "label").agg(
        F.count("*").alias("n_days"),
        F.avg("move").alias("mean_move"),
        F.count_if(F.col("move") > 0).alias("n_up"),
        F.count_if(F.col("move") < 0).alias("n_down"),
    )


def forecast_track_record(published: DataFrame, bars: DataFrame) -> DataFrame:
    """Per ticker and horizon, how published forecasts compare with the closes that followed.

    A ``day`` forecast is due at the first bar after the quote's day, a ``week``
    forecast at the first bar seven days after it or later.
    """
    horizons = F.explode(
        F.array(
            F.struct(F.lit("day").alias("horizon"), F.col("next_day").alias("forecast"), F.col("quote_date").alias("day")),
            F.struct(F.lit("week").alias("horizon"), F.col("next_week").alias("forecast"), F.date_add("quote_date", 6).alias("day")),
        )
    )
    forecasts = published.select("ticker", F.col("close").alias("base"), horizons.alias("f")).select("ticker", "base", "f.*").na.drop()
    due = with_closes_around(forecasts, bars).where(F.col("close_after").isNotNull())
    said, came = F.col("forecast") - F.col("base"), F.col("close_after") - F.col("base")
    return due.groupBy("ticker", "horizon").agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs(F.col("forecast") - F.col("close_after"))).alias("mae"),
        F.avg(F.abs(came)).alias("naive_mae"),
        F.count_if(F.signum(said) == F.signum(came)).alias("n_hits"),
    )


COMPARED = ("open", "high", "low", "close", "volume")


def _open_days(bars: DataFrame, spans: DataFrame) -> DataFrame:
    """Days on which more than half of the tickers that had begun and not ended have a bar."""
    opened = spans.select(F.col("first").alias("date"), F.lit(1).alias("change"), F.lit(0).alias("have"))
    closed = spans.select(F.date_add("last", 1).alias("date"), F.lit(-1).alias("change"), F.lit(0).alias("have"))
    traded = bars.select("date", F.lit(0).alias("change"), F.lit(1).alias("have"))
    days = traded.union(opened).union(closed).groupBy("date").agg(F.sum("change").alias("change"), F.sum("have").alias("have"))
    running = F.sum("change").over(Window.orderBy("date"))  # one row per calendar day
    return days.withColumn("active", running).where("2 * have > active").select("date")


def history_audit(bars: DataFrame, delivered: DataFrame) -> DataFrame:
    """Days of kept histories that a refresh never mends, with the problem of each.

    ``missing``: no bar on a day when most tickers have one; ``incomplete``: a bar
    with a null; ``outdated``: a bar that differs from the newest ``delivered`` one.
    """
    bars = materialize(bars, "audited_bars")
    spans = bars.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    years = F.explode(F.sequence(F.year("first"), F.year("last")))
    open_days = _open_days(bars, spans).withColumn("year", F.year("date"))
    expected = spans.withColumn("year", years).join(open_days, "year").where("date between first and last")
    missing = expected.select("ticker", "date").join(bars, ["ticker", "date"], "left_anti")

    newest = delivered.select("ticker", "date", F.struct(*COMPARED).alias("new"))
    kept = bars.join(newest, ["ticker", "date"], "left")
    incomplete = F.greatest(*(F.col(c).isNull() for c in bars.columns))
    changed = F.greatest(*(~F.col(c).eqNullSafe(F.col(f"new.{c}")) for c in COMPARED)) & F.col("new").isNotNull()
    problems = F.array_compact(F.array(F.when(incomplete, "incomplete"), F.when(changed, "outdated")))
    found = kept.select("ticker", "date", F.explode(problems).alias("problem"), "close", F.col("new.close").alias("delivered_close"))
    gaps = missing.join(newest, ["ticker", "date"], "left").select(
        "ticker", "date", F.lit("missing").alias("problem"), F.lit(None).cast("double").alias("close"), F.col("new.close").alias("delivered_close")
    )
    return found.union(gaps)
