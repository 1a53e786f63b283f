"""Runs of the whole daily job into one folder."""

import datetime as dt
import json
from dataclasses import replace
from types import SimpleNamespace

import factories as fx
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match
from tickerlake.operators import history as h
from tickerlake.plans import daily_run, indicator_jobs
from tickerlake.plans.inputs import tables
from tickerlake.sources import store
from tickerlake.sources.history import read_history_csv


def _folder(spark, tmp_path, bars):
    """A made-up folder of input tables: two companies, of which only A has landed quotes."""
    # Quotes for 2026-09-01 on, so that a run in December finds them new.
    closes = [10.0 + i % 7 for i in range(bars)]
    quotes = fx.quotes(spark, "A", closes, start=dt.date(2026, 9, 1)).withColumn(
        "landed_at", F.to_timestamp(F.concat(F.substring("ts", 1, 10), F.lit(" 20:00:00")))
    )
    tables = {
        "watchlist": fx.watchlist(spark, [("A", "Alfa", 1), ("B", "Beta", 2)]),
        "stored_bars": fx.empty_stored(spark),
        "quote_deliveries": quotes,
        "news_requests": spark.createDataFrame(
            [(1, "A", "Alfa", "pt", dt.datetime(2026, 11, 1), "ok", 200, 1)],
            "request_id long, ticker string, query string, language string, requested_at timestamp, status string, http_status int, total_results int",
        ),
        "news_articles": spark.createDataFrame(
            [(1, "A", 0, ("x", "y"), "lucro", None, None, "u", None)],
            "request_id long, ticker string, rank int, source struct<id string, name string>, title string, description string, content string, url string, publishedAt string",
        ).withColumn("author", F.lit("x")),
        "lexicon": spark.createDataFrame([("lucro", "pt", "valence", 1.0)], "token string, lang string, kind string, weight double"),
        "summary_docs": spark.createDataFrame([], "doc_id long, path string, written_at timestamp, body string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    return str(tmp_path / "in")


def test_later_runs_continue_from_saved_histories(spark, tmp_path):
    root, out = _folder(spark, tmp_path, 110), str(tmp_path / "out")
    days = (dt.date(2026, 12, 1), dt.date(2026, 12, 10), dt.date(2026, 12, 10))
    found = daily_run.continued_daily_runs(spark, root, days[:2], out=out, num_trees=5).orderBy("run_day", "ticker").collect()
    assert [(r.run_day, r.ticker, r.action, r.n_new, r.n_bars) for r in found] == [
        (days[0], "A", "bootstrap", 92, 92),
        (days[0], "B", "bootstrap", 0, 0),
        (days[1], "A", "incremental", 9, 101),
        (days[1], "B", "bootstrap", 0, 0),
    ]
    assert found[2].last_date == days[1] and found[2].close == 10.0 + 100 % 7 and found[2].sentiment == 0.25
    assert found[2].next_day is not None and found[3].next_day is None
    assert len(store.version_numbers(spark, f"{out}/history_store")) == 2
    assert [p.name for p in (tmp_path / "out/history_csv").glob("*.csv")] == ["A.csv"]
    assert read_history_csv(spark, f"{out}/history_csv").count() == 101
    published = (tmp_path / "out/published/daily_summary.json").read_text()
    assert list(json.loads(published)) == ["A"]
    again = daily_run.continued_daily_runs(spark, root, days[2:], out=out, num_trees=5)
    assert again.agg(F.sum("n_new")).first()[0] == 0

    chart = indicator_jobs.chart_indicators_by_ticker(spark, root, "A", f"{out}/history_store")
    assert chart.count() == 101
    assert indicator_jobs.chart_indicators_by_ticker(spark, root, "B", f"{out}/history_store").count() == 0


def test_failing_in_both_formats_is_an_error(spark, tmp_path, monkeypatch):
    def broken(*_):
        raise OSError("no space")

    monkeypatch.setattr(daily_run.sf, "write_summary_json", broken)
    monkeypatch.setattr(daily_run.sf, "write_summary_xml", broken)
    with pytest.raises(ExceptionGroup):
        daily_run.daily_analysis_run(spark, _folder(spark, tmp_path, 100), out=str(tmp_path / "out"), num_trees=5)


def test_runs_read_only_responses_they_have_not_used(spark, sf0001, tmp_path):
    everything, today = tables(spark, sf0001), dt.date(2026, 12, 30)
    cut = everything.quote_deliveries.agg(F.percentile_approx("batch_seq", 0.5)).first()[0]
    # A company joins the watchlist on the second day, and its older responses are still needed.
    late = everything.watchlist.agg(F.max("ticker")).first()[0]
    one = SimpleNamespace(**vars(everything))
    one.quote_deliveries = everything.quote_deliveries.where(F.col("batch_seq") <= cut)
    one.watchlist = everything.watchlist.where(F.col("ticker") != late)
    settings = daily_run.RunSettings(str(tmp_path), today)
    full = h.refresh_history(one.watchlist, everything.stored_bars, one.quote_deliveries, today)
    assert_frames_match(daily_run.refresh_saved(one, settings)[1].toPandas(), full.toPandas(), ["ticker", "date"], rel=0)

    tomorrow = replace(settings, today=today + dt.timedelta(days=1))
    start = daily_run.starting_history(spark, str(tmp_path), everything.stored_bars)
    full = h.refresh_history(everything.watchlist, start, everything.quote_deliveries, tomorrow.today).toPandas()
    assert_frames_match(daily_run.refresh_saved(everything, tomorrow)[1].toPandas(), full, ["ticker", "date"], rel=0)
    ledger = spark.read.parquet(str(tmp_path / "history_ledger/1"))
    unused = h.unused_deliveries(everything.watchlist.join(ledger, "ticker", "left_semi"), everything.quote_deliveries, ledger)
    assert "GreaterThanOrEqual(landed_at," in unused._jdf.queryExecution().executedPlan().toString()
    assert unused.join(ledger, "ticker").where("landed_at < used_to").isEmpty()


def test_nothing_is_published_without_a_forecast(spark, tmp_path):
    root, published = _folder(spark, tmp_path, 30), tmp_path / "out/published"
    published.mkdir(parents=True)
    (published / "daily_summary.json").write_text("earlier")
    for _ in range(2):
        assert daily_run.daily_analysis_run(spark, root, out=str(tmp_path / "out")).count() == 0
    assert [(p.name, p.read_text()) for p in published.iterdir()] == [("daily_summary.json", "earlier")]


def test_one_format_is_published_when_the_other_fails(spark, tmp_path, monkeypatch):
    def broken(*_):
        raise OSError("no space")

    monkeypatch.setattr(daily_run.sf, "write_summary_json", broken)
    daily_run.daily_analysis_run(spark, _folder(spark, tmp_path, 100), out=str(tmp_path / "out"), num_trees=5)
    assert "daily_summary.xml" in {p.name for p in (tmp_path / "out/published").iterdir()}


def test_chart_of_one_ticker_equals_the_chart_of_all(spark, sf0001):
    every = indicator_jobs.chart_indicators(spark, sf0001)
    ticker = every.first().ticker
    one = indicator_jobs.chart_indicators_by_ticker(spark, sf0001, ticker)
    assert one.exceptAll(every).count() == 0 and one.count() == every.where(F.col("ticker") == ticker).count()
