"""The whole daily batch run, and several of them in a row.

Refresh every history, publish it as CSV and as a store version, score the news,
forecast prices, record why each ticker was kept or skipped, and publish the
summary as JSON and XML when at least one ticker has a forecast.  Each stage
reads the previous stage's written output, so a lost executor recomputes one
stage, not the whole run.

Runs share one folder: a run starts from the histories that the run before it
saved, reads only quotes that landed since, and adds to the indicators only those
of new bars.  ``history_store``, ``history_csv``, ``indicators``,
``headline_scores`` and ``published`` stay in place, as do ``models``, which serve
until a history changes; each run's own tables have a folder under ``runs``.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, replace
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import round_half_even
from tickerlake.operators import features as feat
from tickerlake.operators import history
from tickerlake.operators import sentiment as sen
from tickerlake.operators import summary as sm
from tickerlake.plans.history_jobs import publish_history
from tickerlake.plans.inputs import tables
from tickerlake.plans.summary_jobs import build_daily_summary
from tickerlake.session import materialize, run_dir
from tickerlake.sources import store
from tickerlake.sources import summary_files as sf
from tickerlake.sources.hadoop_files import path_exists
from tickerlake.sources.indicator_store import extend_indicators
from tickerlake.sources.news import read_articles

log = logging.getLogger(__name__)
DEFAULT_RUN_DAYS = (dt.date(2026, 12, 15), dt.date(2027, 1, 8))


@dataclass(frozen=True)
class RunSettings:
    """What one run is for, and where it writes."""

    out: str
    today: dt.date = history.DEFAULT_TODAY
    run_ts: str | dt.datetime = sm.DEFAULT_RUN_TS
    language: str = sen.DEFAULT_LANGUAGE
    news_until: dt.datetime = sen.DEFAULT_AS_OF


def starting_history(spark: SparkSession, out: str, stored_bars: DataFrame) -> DataFrame:
    """Stored lines to extend: those of the newest store version, or ``stored_bars`` before the first run."""
    path = f"{out}/history_store"
    if store.latest_version(spark, path) is None:
        return stored_bars
    saved = store.read_latest(spark, path)
    return saved.withColumn("date", F.col("date").cast("string")).withColumn("line_no", F.lit(1).cast("long"))


def refresh_saved(t: SimpleNamespace, settings: RunSettings) -> tuple[DataFrame, DataFrame]:
    """Extend the saved histories by the responses they haven't seen; return what they were and are.

    ``history_ledger`` says for every store version which responses its histories
    hold.  If a run stops before it writes that, the next one reads them again.
    """
    spark, path = t.watchlist.sparkSession, f"{settings.out}/history_store"
    version, start = store.latest_version(spark, path), starting_history(spark, settings.out, t.stored_bars)
    ledger_path = f"{settings.out}/history_ledger"
    ledger = None
    if version and path_exists(spark, f"{ledger_path}/{version.number}/_SUCCESS"):
        ledger = spark.read.parquet(f"{ledger_path}/{version.number}")
    fresh = materialize(history.unused_deliveries(t.watchlist, t.quote_deliveries, ledger), "unused_deliveries")
    last_landed = fresh.agg(F.unix_micros(F.max("landed_at"))).first()[0]
    plan = materialize(history.refresh_plan(t.watchlist, start, settings.today), "refresh_plan")
    bars = publish_history(history.refresh_history(t.watchlist, start, fresh, settings.today), settings.out)
    number = store.latest_version(spark, path).number
    history.used_after_refresh(plan.select("ticker", "action"), ledger, last_landed).write.parquet(f"{ledger_path}/{number}")
    return start, bars


def _publish(summary: DataFrame, folder: str) -> None:
    """Write the summary in each format; one that fails does not stop the other, but both failing is an error."""
    failed = []
    for write, name in ((sf.write_summary_json, "daily_summary.json"), (sf.write_summary_xml, "daily_summary.xml")):
        try:
            write(summary, f"{folder}/{name}")
        except Exception as error:
            log.exception("could not publish %s", name)
            failed.append(error)
    if len(failed) == 2:
        raise ExceptionGroup("the summary was published in no format", failed)


def run_day(t: SimpleNamespace, settings: RunSettings, **forest_params) -> SimpleNamespace:
    """One run over tables ``t``: what it started from, and its bars, sentiment and summary."""
    spark, out = t.watchlist.sparkSession, settings.out
    own = f"{out}/runs/{settings.today}-{uuid.uuid4().hex}"
    start, bars = refresh_saved(t, settings)
    # Windows run over new bars only; companies that left the watchlist stay in the table.
    indicators = extend_indicators(bars, f"{out}/indicators").join(t.watchlist.select("ticker"), "ticker", "left_semi")
    features = materialize(feat.complete_features(indicators), "model_features")
    sm.run_status(t.watchlist, bars, features).write.parquet(f"{own}/run_status")

    articles = read_articles(t.news_requests, t.news_articles)
    sentiment = sen.company_sentiment(
        t.watchlist, t.news_requests, articles, t.lexicon, settings.language, settings.news_until,
        kept=f"{out}/headline_scores",
    )
    sentiment = materialize(sentiment, "company_sentiment")
    build_daily_summary(t.watchlist, bars, features, sentiment, settings.run_ts, models=f"{out}/models", **forest_params).write.parquet(f"{own}/summary")
    summary = spark.read.parquet(f"{own}/summary")
    if summary.isEmpty():
        log.warning("no ticker has a forecast; nothing published")
    else:
        _publish(summary, f"{out}/published")
    return SimpleNamespace(start=start, bars=bars, sentiment=sentiment, summary=summary)


def daily_analysis_run(
    spark: SparkSession,
    root: str,
    today: dt.date = history.DEFAULT_TODAY,
    run_ts: str = sm.DEFAULT_RUN_TS,
    language: str = sen.DEFAULT_LANGUAGE,
    out: str | None = None,
    **forest_params,
) -> DataFrame:
    """Run the daily job over ``root``'s tables and return the summary rows.

    With the ``out`` of an earlier run, this one continues from its histories.
    """
    settings = RunSettings(out or run_dir(spark, "daily_analysis_run"), today, run_ts, language)
    return run_day(tables(spark, root), settings, **forest_params).summary


def _day_report(t: SimpleNamespace, done: SimpleNamespace, day: dt.date) -> DataFrame:
    """One row per watchlist ticker: what the run did to its history, and what it published."""
    plan = history.refresh_plan(t.watchlist, done.start, day).select("ticker", "action")
    held = history.stored_lines(done.start).where("date is not null").groupBy("ticker").agg(F.count_distinct("date").alias("held"))
    now = done.bars.groupBy("ticker").agg(
        F.count("*").alias("n_bars"), F.max("date").alias("last_date"), F.max_by("close", "date").alias("close")
    )
    forecasts = done.summary.select("ticker", "forecast.next_day", "forecast.next_week")
    n_bars = F.coalesce("n_bars", F.lit(0))
    return (
        plan.join(held, "ticker", "left")
        .join(now, "ticker", "left")
        .join(done.sentiment, "ticker", "left")
        .join(forecasts, "ticker", "left")
        .select(
            F.lit(day).alias("run_day"),
            "ticker",
            "action",
            (n_bars - F.coalesce("held", F.lit(0))).alias("n_new"),
            n_bars.alias("n_bars"),
            "last_date",
            round_half_even("close", 2).alias("close"),
            round_half_even("sentiment", 4).alias("sentiment"),
            "next_day",
            "next_week",
        )
    )


def continued_daily_runs(
    spark: SparkSession,
    root: str,
    run_days: tuple[dt.date, ...] = DEFAULT_RUN_DAYS,
    out: str | None = None,
    **forest_params,
) -> DataFrame:
    """Run the daily job on each of ``run_days``, every run continuing from the one before.

    A run sees the quotes and news that had arrived by the midnight (UTC) that
    ends its day.  Returns a row per run day and watchlist ticker.
    """
    out, reports = out or run_dir(spark, "continued_daily_runs"), f"{run_dir(spark, 'continued_daily_runs')}/reports"
    everything, settings = tables(spark, root), RunSettings(out)
    for day in run_days:
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        t = SimpleNamespace(**vars(everything))
        t.quote_deliveries = t.quote_deliveries.where(F.col("landed_at") <= F.lit(midnight))
        t.news_requests = t.news_requests.where(F.col("requested_at") <= F.lit(midnight))
        stamp = dt.datetime.combine(day, dt.time(19))
        done = run_day(t, replace(settings, today=day, run_ts=stamp, news_until=midnight), **forest_params)
        _day_report(t, done, day).write.mode("append").parquet(reports)
    return spark.read.parquet(reports)
