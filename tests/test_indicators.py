"""Hand-derived indicator values on tiny series."""

import math

import factories as fx
from pyspark.sql import functions as F

from helpers import assert_frames_match
from tickerlake.operators import features as feat
from tickerlake.operators import indicators as ind
from tickerlake.plans import indicator_jobs
from tickerlake.sources.indicator_store import extend_indicators


def rows(df):
    return df.orderBy("date").collect()


def test_rising_series(spark):
    b = fx.bars(spark, "UP", [float(i) for i in range(1, 71)])
    r = rows(ind.with_rsi(ind.with_smas(b), 14))
    assert r[5].sma_7 is None and r[6].sma_7 == 4.0
    assert r[12].rsi is None and r[13].rsi == 100.0 and r[13].sma_14 == 7.5
    assert r[20].sma_21 == 11.0 and r[49].sma_50 == 25.5 and r[48].sma_50 is None
    bb = rows(ind.with_bollinger(b))
    assert math.isclose(bb[19].std_20, 5.9161, abs_tol=1e-4)
    assert math.isclose(bb[19].bb_upper, 22.3322, abs_tol=1e-4) and math.isclose(bb[19].bb_lower, -1.3322, abs_tol=1e-4)
    assert feat.model_features(b).count() == 57


def test_falling_and_flat_series(spark):
    down = rows(ind.with_rsi(fx.bars(spark, "DN", [float(i) for i in range(70, 0, -1)])))
    assert down[13].rsi == 0.0
    flat_b = fx.bars(spark, "FL", [10.0] * 70)
    flat = rows(ind.with_bollinger(ind.with_rsi(flat_b)))
    assert all(r.rsi is None for r in flat)
    assert flat[19].std_20 == 0.0 and flat[19].bb_upper == 10.0 and flat[19].bb_lower == 10.0
    assert feat.model_features(flat_b).count() == 0


def test_zigzag_rsi(spark):
    z = rows(ind.with_rsi(fx.bars(spark, "ZZ", [10.0 + (i % 2) for i in range(70)])))
    assert round(z[13].rsi, 4) == 53.8462 and z[14].rsi == 50.0


def test_history_gate_counts_feature_rows(spark):
    n62 = feat.model_features(fx.bars(spark, "A", [float(i) for i in range(1, 63)]))
    n63 = feat.model_features(fx.bars(spark, "B", [float(i) for i in range(1, 64)]))
    assert n62.count() == 49 and n63.count() == 50
    gated = feat.min_history_gate(n62.unionByName(n63))
    assert {r.ticker for r in gated.select("ticker").distinct().collect()} == {"B"}
    assert feat.training_matrix(gated).count() == 49


def test_gap_drops_rows_and_label_skips_them(spark):
    closes = [float(i) for i in range(1, 71)]
    closes[29] = None
    f = feat.model_features(fx.bars(spark, "GAP", closes))
    assert f.count() == 43
    labelled = {r.close: r.target for r in feat.next_close_label(f).collect()}
    assert labelled[29.0] == 44.0


def test_chart_cut_comes_before_the_windows(spark):
    b = fx.bars(spark, "C", [float(i) for i in range(1, 401)])
    chart = ind.chart_indicators(b)
    assert chart.count() == 365
    assert chart.where("bb_upper is null").count() == 19
    assert chart.where("sma_50 is null").count() == 49
    warm = ind.chart_indicators(b, warmup=True)
    # 35 older bars exist, so only the first 14 kept rows still lack SMA 50.
    assert warm.count() == 365 and warm.where("sma_50 is null").count() == 14


def test_indicators_do_not_depend_on_other_tickers(spark):
    a = fx.bars(spark, "A", [float(i) for i in range(1, 71)])
    c = fx.bars(spark, "C", [float(i * i) for i in range(1, 90)])
    alone = rows(ind.with_rsi(a))
    mixed = rows(ind.with_rsi(a.unionByName(c).repartition(3)).where("ticker = 'A'"))
    assert [r.rsi for r in alone] == [r.rsi for r in mixed]


def test_chart_series_holds_four_lines_per_bar(spark, sf0001):
    chart = indicator_jobs.chart_indicators(spark, sf0001).toPandas().set_index(["ticker", "date"])
    series = indicator_jobs.chart_series(spark, sf0001).toPandas().pivot(index=["ticker", "date"], columns="series", values="value")
    want = chart[["bb_lower", "bb_upper", "close", "sma_50"]].sort_index()
    assert len(series) == len(chart)
    assert ((series.sort_index() == want) | (series.sort_index().isna() & want.isna())).all().all()


def test_extended_indicators_equal_a_full_run(spark, sf0001):
    bars = indicator_jobs.bars(spark, sf0001)
    found = indicator_jobs.extended_indicators(spark, sf0001)
    want = ind.with_indicators(bars).select(found.columns)
    assert_frames_match(found.toPandas(), want.toPandas(), ["ticker", "date"], rel=0)


def test_new_bars_need_only_the_saved_rows(spark, tmp_path):
    closes = [10.0 + (i * 7 % 11) for i in range(130)]
    whole = fx.bars(spark, "A", closes).unionByName(fx.bars(spark, "B", closes[:5]))
    for n in (60, 61, 61, 130):
        # Bars before the saved ones may even be missing.
        bars = whole.where(F.col("date") < F.date_add(F.lit("2000-01-03").cast("date"), n))
        table = extend_indicators(bars if n == 60 else bars.where("date > '2000-01-20'"), str(tmp_path))
    want = ind.with_indicators(whole).select(table.columns)
    assert_frames_match(table.toPandas(), want.toPandas(), ["ticker", "date"], rel=0)
    assert spark.read.parquet(str(tmp_path / "state/*")).where("ticker = 'B'").count() == 4 * 5
