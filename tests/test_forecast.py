"""Forecast invariants: ranges, scored rows, held-out error and the weekly law."""

import factories as fx
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tickerlake.functions import round_half_even
from tickerlake.operators import features as feat
from tickerlake.operators import forecast as fc


def _two_tickers(spark):
    a = fx.bars(spark, "A", [10.0 + (i % 5) * 0.3 + i * 0.01 for i in range(80)])
    b = fx.bars(spark, "B", [50.0 - (i % 7) * 0.9 for i in range(75)])
    return a, b


def test_pooled_prediction_stays_in_training_ratio_range(spark, sf0001):
    from tickerlake.plans.inputs import features

    f = features(spark, sf0001)
    out = fc.price_forecast(f).collect()
    gated = feat.min_history_gate(f)
    assert {r.ticker for r in out} == {r.ticker for r in gated.select("ticker").distinct().collect()}
    ratios = feat.training_matrix(gated).select((F.col("target") / F.col("close")).alias("r"))
    lo, hi = ratios.agg(F.min("r"), F.max("r")).first()
    for r in out:
        assert lo - 1e-9 <= r.prediction / r.base <= hi + 1e-9
        assert r.next_week == round(r.base + 7 * (r.prediction - r.base), 2) or abs(
            r.next_week - (r.base + 7 * (r.prediction - r.base))
        ) <= 0.005 + 1e-9


def test_either_row_can_be_scored(spark):
    a, b = _two_tickers(spark)
    both = feat.model_features(a.unionByName(b))
    gated = feat.min_history_gate(both)
    for as_of in ("latest", "last_labelled"):
        found = {r.ticker: r for r in fc.price_forecast(both, as_of=as_of, num_trees=5).collect()}
        assert {t: r.base for t, r in found.items()} == {r.ticker: r.close for r in feat.scoring_row(gated, as_of).collect()}
        for r in found.values():
            week = F.lit(r.base) + F.lit(7.0) * (F.lit(r.prediction) - F.lit(r.base))
            assert r.next_week == spark.range(1).select(round_half_even(week, 2)).first()[0]


def test_backtest_holds_the_last_rows_out(spark):
    a, b = _two_tickers(spark)
    both = feat.model_features(a.unionByName(b))
    found = {(r.ticker, r.model): r for r in fc.forecast_backtest(both, holdout=15, num_trees=5).collect()}
    for (ticker, _), row in found.items():
        rows = feat.training_matrix(both).where(F.col("ticker") == ticker).orderBy("date").collect()[-15:]
        assert (row.n_rows, row.first_date, row.last_date) == (15, rows[0].date, rows[-1].date)
        assert abs(row.naive_mae - sum(abs(r.close - r.target) for r in rows) / 15) < 1e-9
        assert row.mae < 2 * row.naive_mae
    assert set(found) == {(t, m) for t in "AB" for m in ("pooled", "per_ticker")}
    assert fc.forecast_backtest(both, holdout=500, num_trees=5).count() == 0


def test_fitted_forest_is_described(spark):
    a, _ = _two_tickers(spark)
    row = fc.fit_forest(feat.model_features(a), num_trees=5).first()
    assert (row.mode, row.training_rows, row.num_trees) == ("pooled", 80 - 13 - 1, 5)
    assert abs(sum(v for k, v in row.asDict().items() if k.startswith("importance_")) - 1) < 1e-9


def test_last_labelled_row_is_the_one_before_the_latest(spark):
    a, _ = _two_tickers(spark)
    gated = feat.min_history_gate(feat.model_features(a))
    latest = feat.scoring_row(gated, "latest").first()
    labelled = feat.scoring_row(gated, "last_labelled").first()
    dates = [r.date for r in gated.orderBy("date").collect()]
    assert latest.date == dates[-1] and labelled.date == dates[-2]


def test_no_eligible_ticker_gives_no_forecast(spark):
    short = feat.model_features(fx.bars(spark, "S", [float(i) for i in range(1, 63)]))
    assert fc.price_forecast(short).count() == 0
    assert fc.fit_forest(short).count() == 0


def test_unchanged_history_uses_its_forest_again(spark, tmp_path, monkeypatch):
    a, b = _two_tickers(spark)
    features, models = feat.model_features(a.unionByName(b)), str(tmp_path / "models")
    first = fc.price_forecast(features, models=models, num_trees=5).orderBy("ticker").collect()
    fitted = []
    fit = fc.RandomForestRegressor.fit
    monkeypatch.setattr(fc.RandomForestRegressor, "fit", lambda self, rows: fitted.append(1) or fit(self, rows))
    again = fc.price_forecast(features.repartition(3), models=models, num_trees=5).orderBy("ticker").collect()
    assert again == first and not fitted
    fc.price_forecast(features, models=models, num_trees=6)
    fc.price_forecast(feat.model_features(a), models=models, num_trees=5)
    assert len(fitted) == 2


def test_a_fit_deals_many_rows_to_many_tasks(spark, monkeypatch):
    a, b = _two_tickers(spark)
    training = feat.training_matrix(feat.model_features(a.unionByName(b)))
    rows = fc.training_rows(training.coalesce(1))
    assert fc._dealt(rows).rdd.getNumPartitions() == rows.rdd.getNumPartitions()
    monkeypatch.setattr(fc, "ROWS_PER_TASK", 10)
    sizes = [len(part) for part in fc._dealt(rows).rdd.glom().collect()]
    assert sum(sizes) == training.count() and max(sizes) <= 20


def test_passes_of_a_fit_keep_no_node_ids(spark):
    values = [(float(i % 7), float(i % 5), float(i * i % 11)) for i in range(200)]
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(values, "a double, b double, label double"))
    wanted = fc.forest(num_trees=3, max_depth=4)
    # Kept ids would be read and written for every row in every pass, for the same trees.
    assert not wanted.getCacheNodeIds()
    trees = [wanted.copy({wanted.cacheNodeIds: kept}).fit(rows).toDebugString.split("\n", 1)[1] for kept in (False, True)]
    assert trees[0] == trees[1]
