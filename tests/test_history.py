"""Refresh cases: bootstrap, increments, current histories, corrections and dates."""

import datetime as dt

from pyspark.sql import functions as F

import factories as fx
from helpers import assert_frames_match
from tickerlake.operators import history as h
from tickerlake.plans import history_jobs

TODAY = dt.date(2024, 1, 10)


def closes_by_date(df):
    return {r.date.day: r.close for r in df.orderBy("date").collect()}


def test_bootstrap_takes_all_landed_bars(spark):
    wl = fx.watchlist(spark, [("AAA3.SA", "Alfa", 1)])
    q = fx.quotes(spark, "AAA3.SA", [float(i) for i in range(2, 10)])
    out = h.refresh_history(wl, fx.empty_stored(spark), q, TODAY)
    assert closes_by_date(out) == {d: float(d) for d in range(2, 10)}
    plan = h.refresh_plan(wl, fx.empty_stored(spark), TODAY).first()
    assert plan.action == "bootstrap" and plan.fetch_from is None


def test_nothing_stored_nothing_landed_gives_no_history(spark):
    wl = fx.watchlist(spark, [("AAA3.SA", "Alfa", 1)])
    out = h.refresh_history(wl, fx.empty_stored(spark), fx.empty_quotes(spark), TODAY)
    assert out.count() == 0


def test_increment_keeps_stored_days_and_adds_later_ones(spark):
    wl = fx.watchlist(spark, [("AAA3.SA", "Alfa", 1)])
    stored = fx.stored(spark, "AAA3.SA", [10.0, 10.0, 10.0, 10.0])  # 2 to 5 January
    q = fx.quotes(spark, "AAA3.SA", [20.0] * 8)  # 2 to 9 January
    out = closes_by_date(h.refresh_history(wl, stored, q, TODAY))
    assert out == {2: 10.0, 3: 10.0, 4: 10.0, 5: 10.0, 6: 20.0, 7: 20.0, 8: 20.0, 9: 20.0}
    plan = h.refresh_plan(wl, stored, TODAY).first()
    assert plan.action == "incremental" and plan.fetch_from == dt.date(2024, 1, 6)


def test_current_history_is_unchanged(spark):
    wl = fx.watchlist(spark, [("AAA3.SA", "Alfa", 1)])
    stored = fx.stored(spark, "AAA3.SA", [10.0] * 9)  # 2 to 10 January
    q = fx.quotes(spark, "AAA3.SA", [20.0] * 12)
    out = closes_by_date(h.refresh_history(wl, stored, q, TODAY))
    assert set(out.values()) == {10.0} and len(out) == 9
    assert h.refresh_plan(wl, stored, TODAY).first().action == "current"


def test_delivered_row_beats_stored_row_of_the_same_day(spark):
    stored = fx.stored(spark, "AAA3.SA", [10.0], start=dt.date(2024, 1, 5))
    q = fx.quotes(spark, "AAA3.SA", [11.0], start=dt.date(2024, 1, 5))
    out = h.dedupe_bars(stored, q).collect()
    assert [(r.date, r.close) for r in out] == [(dt.date(2024, 1, 5), 11.0)]


def test_later_response_and_row_win_whole(spark):
    a = fx.quotes(spark, "AAA3.SA", [1.0], start=dt.date(2024, 1, 5), batch=1)
    b = fx.quotes(spark, "AAA3.SA", [2.0], start=dt.date(2024, 1, 5), batch=2)
    repeat = b.withColumn("row_seq", F.lit(9)).withColumn("close", F.lit(3.0)).withColumn("volume", F.lit(None).cast("double"))
    out = h.rebuild_history(a.unionByName(b).unionByName(repeat).unionByName(b)).collect()
    assert [(r.close, r.volume) for r in out] == [(3.0, None)]


def test_local_day_is_kept_whatever_the_offset(spark):
    wl = fx.watchlist(spark, [("AAA3.SA", "Alfa", 1)])
    q = fx.quotes(spark, "AAA3.SA", [5.0], offset="+09:00")
    out = h.refresh_history(wl, fx.empty_stored(spark), q, TODAY).first()
    assert out.date == dt.date(2024, 1, 2)


def test_stored_texts_with_time_and_offset_keep_their_day(spark):
    s = fx.stored(spark, "AAA3.SA", [1.0, 2.0], text="{d} 00:00:00-03:00")
    bad = spark.createDataFrame([("AAA3.SA", 9, "2024-02-30", 1.0, 1.0, 1.0, float("nan"), 1.0, 0.0, 0.0)], fx.STORED)
    marks = h.high_water_mark(s.unionByName(bad)).first()
    assert marks.last_date == dt.date(2024, 1, 3)


def test_refresh_is_idempotent(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("watchlist", "stored_bars", "quote_deliveries")}
    once = h.refresh_history(t["watchlist"], t["stored_bars"], t["quote_deliveries"])
    as_stored = once.select(
        "ticker",
        F.row_number().over(__import__("pyspark.sql").sql.Window.partitionBy("ticker").orderBy("date")).cast("bigint").alias("line_no"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "open", "high", "low", "close", "volume", "dividends", "stock_splits",
    )
    twice = h.refresh_history(t["watchlist"], as_stored, t["quote_deliveries"])
    assert_frames_match(twice.toPandas(), once.toPandas(), ["ticker", "date"])


def test_quarantine_reasons(spark):
    wl = fx.watchlist(spark, [("AAA3.SA", "Alfa", 1)])
    rows = [
        (1, 0, fx.LANDED, "AAA3.SA", "N/A", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (1, 1, fx.LANDED, "ZZZ3.SA", "2024-01-02T00:00:00-03:00", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (1, 2, fx.LANDED, "AAA3.SA", "2024-01-02T00:00:00-03:00", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
        (1, 2, fx.LANDED, "AAA3.SA", "2024-01-02T00:00:00-03:00", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0),
    ]
    rejected, accepted = h.quarantine_quotes(wl, spark.createDataFrame(rows, fx.QUOTES))
    assert sorted((r.row_seq, r.reason) for r in rejected.collect()) == [(0, "bad_ts"), (1, "unknown_ticker")]
    assert accepted.count() == 1


def test_csv_and_store_round_trips_are_exact(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="tl-test-")
    written = history_jobs.write_history_csv(spark, sf001, out=out).toPandas()
    stored = history_jobs.history_store(spark, sf001, out=out).toPandas()
    want = history_jobs.bars(spark, sf001).toPandas()
    assert_frames_match(written, want, ["ticker", "date"], rel=0)
    assert_frames_match(stored, want, ["ticker", "date"], rel=0)
    one = history_jobs.history_store(spark, sf001, ticker="QXAV4.SA", out=out)
    assert {r.ticker for r in one.select("ticker").distinct().collect()} == {"QXAV4.SA"}
    csv_text = open(f"{out}/history_csv/QXAV4.SA.csv").readline()
    assert csv_text.strip() == "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"
