"""Track records and the history audit, worked out by hand and in plain Python."""

import datetime as dt
from collections import defaultdict

import factories as fx

from tickerlake.operators import review
from tickerlake.plans import history_jobs, review_jobs


def day(n):
    return dt.date(2024, 3, n)


def test_moves_after_news(spark):
    bars = fx.bars(spark, "A", [10.0, 11.0, 0.0, 8.8], start=day(4))  # the bar of the 6th counts for nothing
    at = dt.datetime(2024, 3, 4, 10)
    searches = spark.createDataFrame(
        [
            (1, "A", at, -0.9, 3), (2, "A", at.replace(hour=11), 0.5, 1), (3, "A", at.replace(hour=23), 0.9, 0),
            (4, "A", at.replace(day=6), 0.9, 2), (5, "A", at.replace(day=7), 0.9, 2), (6, "A", at.replace(day=1), 0.9, 2),
            (7, "B", at, 0.9, 2),
        ],
        "request_id long, ticker string, requested_at timestamp, sentiment double, n_headlines long",
    )
    rows = review.sentiment_track_record(searches, bars).collect()
    # Up by a tenth after the 4th, down by a fifth after the 6th.
    assert [(r.ticker, r.label, r.n_days, round(r.mean_move, 9), r.n_up, r.n_down) for r in rows] == [("A", "positive", 2, -0.05, 1, 1)]


def test_forecasts_against_later_closes(spark):
    bars = fx.bars(spark, "A", [10.0, 12.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 11.0], start=day(1))
    published = spark.createDataFrame(
        [("A", day(1), 10.0, 11.0, 10.5), ("A", day(1), 10.0, 9.0, None), ("A", day(2), 12.0, 12.0, 13.0), ("A", day(9), 11.0, 1.0, 1.0)],
        "ticker string, quote_date date, close double, next_day double, next_week double",
    )
    found = {r.horizon: r for r in review.forecast_track_record(published, bars).collect()}
    d, w = found["day"], found["week"]
    assert (d.n_forecasts, d.mae, d.naive_mae, d.n_hits) == (3, (1 + 3 + 3) / 3, (2 + 2 + 3) / 3, 1)
    assert (w.n_forecasts, w.mae, w.naive_mae, w.n_hits) == (2, (1.5 + 2) / 2, (1 + 1) / 2, 0)


def test_corrected_bars_are_outdated(spark):
    kept = fx.bars(spark, "A", [10.0, 11.0, 12.0], start=day(1))
    found = review.history_audit(kept, fx.bars(spark, "A", [10.0, 11.5], start=day(1))).collect()
    assert [tuple(r) for r in found] == [("A", day(2), "outdated", 11.0, 11.5)]


def test_audit_equals_plain_python(spark, sf0001):
    kept = {(r.ticker, r.date): r for r in history_jobs.bars(spark, sf0001).collect()}
    delivered = {(r.ticker, r.date): r for r in history_jobs.rebuild_history(spark, sf0001).collect()}
    days, have = defaultdict(list), defaultdict(int)
    for ticker, date in kept:
        days[ticker].append(date)
        have[date] += 1
    spans = {t: (min(d), max(d)) for t, d in days.items()}
    want = set()
    for date, n in have.items():
        active = [t for t, (a, b) in spans.items() if a <= date <= b]
        if 2 * n > len(active):
            want |= {(t, date, "missing") for t in active if (t, date) not in kept}
    for key, bar in kept.items():
        if None in tuple(bar):
            want.add((*key, "incomplete"))
        new = delivered.get(key)
        if new and any(bar[c] != new[c] for c in review.COMPARED):
            want.add((*key, "outdated"))
    rows = review_jobs.history_audit(spark, sf0001).collect()
    assert {(r.ticker, r.date, r.problem) for r in rows} == want and len(rows) == len(want)
    assert {p for *_, p in want} >= {"missing", "incomplete"}
    for r in rows:
        key = (r.ticker, r.date)
        assert r.close == (kept[key].close if key in kept else None)
        assert r.delivered_close == (delivered[key].close if key in delivered else None)


def test_news_counts_on_its_utc_day(spark):
    bars = fx.bars(spark, "A", [10.0, 20.0, 30.0], start=day(4))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        searches = spark.sql("SELECT 1L request_id, 'A' ticker, timestamp'2024-03-05T01:00:00Z' requested_at, 0.5D sentiment, 1L n_headlines")
        assert review.sentiment_track_record(searches, bars).first().mean_move == 0.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
