"""Forests per ticker: ranges, independence of other tickers, and splits against brute force."""

import factories as fx
import numpy as np
from pyspark.sql import functions as F

from tickerlake.operators import features as feat
from tickerlake.operators import forecast as fc
from tickerlake.operators import ticker_forests as tf


def _features(spark):
    a = fx.bars(spark, "A", [10.0 + (i % 5) * 0.3 + i * 0.01 for i in range(120)])
    b = fx.bars(spark, "B", [0.1 + 0.2 * (i % 2) for i in range(90)])
    return feat.model_features(a), feat.model_features(a.unionByName(b))


def test_predictions_stay_in_the_tickers_range_and_repeat(spark):
    alone, both = _features(spark)
    found = {r.ticker: r for r in fc.predict_next_close(both).collect()}
    assert {r.ticker: r for r in fc.predict_next_close(both.repartition(3)).collect()} == found
    assert fc.predict_next_close(alone).collect() == [found["A"]]
    targets = feat.training_matrix(both).groupBy("ticker").agg(F.min("target").alias("lo"), F.max("target").alias("hi"))
    for r in targets.collect():
        assert r.lo <= found[r.ticker].prediction <= r.hi
    assert set(found) == {"A", "B"}


def test_week_is_seven_moves_from_the_last_labelled_close(spark):
    alone, _ = _features(spark)
    row = fc.per_ticker_forecast(alone, num_trees=7).first()
    last = feat.scoring_row(alone, "last_labelled").first()
    assert row.base == last.close
    assert abs(row.next_week - (row.base + 7 * (row.prediction - row.base))) <= 0.005 + 1e-9


def _brute_tree(x, y, depth):
    """Leaf mean of every sample when each split has the least squared error."""
    best = None
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            above = x[:, f] > cut
            error = sum(((part - part.mean()) ** 2).sum() for part in (y[above], y[~above]))
            if best is None or error < best[0] - 1e-12:
                best = error, above
    if not depth or best is None or np.ptp(y) == 0:
        return np.full(len(y), y.mean())
    out = np.empty(len(y))
    for part in (best[1], ~best[1]):
        out[part] = _brute_tree(x[part], y[part], depth - 1)
    return out


def test_splits_have_the_least_error():
    rng = np.random.default_rng(5)
    x, y = rng.integers(0, 12, (60, 3)).astype(float), rng.random(60)
    feature, threshold, _, value = tf.grow_trees(x, y, np.ones((1, 60), int), depth=4, bins=32)
    got = []
    for row in x:
        node = 1
        while node < 16:
            node = 2 * node + int(row[feature[0, node]] > threshold[0, node])
        got.append(value[0, node - 16])
    assert np.allclose(got, _brute_tree(x, y, 4))


def test_equal_targets_give_one_leaf_with_that_value():
    _, threshold, _, value = tf.grow_trees(np.arange(9.0)[:, None], np.full(9, 0.1), np.ones((2, 9), int), depth=3, bins=32)
    assert np.isinf(threshold).all() and (value == 0.1).all()


def test_forests_are_described(spark):
    _, both = _features(spark)
    found = {r.ticker: r for r in fc.fit_forest(both, mode="per_ticker", num_trees=30).collect()}
    assert (found["A"].training_rows, found["A"].num_trees) == (120 - 13 - 1, 30)
    assert found["A"].total_nodes > 300 > found["B"].total_nodes >= 30
    assert abs(sum(v for k, v in found["A"].asDict().items() if k.startswith("importance_")) - 1) < 1e-9


def test_no_training_rows_give_no_forests(spark):
    short = feat.model_features(fx.bars(spark, "S", [float(i) for i in range(1, 63)]))
    assert fc.predict_next_close(short).count() == fc.fit_forest(short, mode="per_ticker").count() == 0


def test_trees_are_not_collected_with_their_values(spark):
    alone, _ = _features(spark)
    rows = feat.training_matrix(alone)
    scored = tf.score_ticker_forests(tf.fit_ticker_forests(rows, tf.ForestSettings(num_trees=3)), rows)
    assert scored.count() == rows.count()
    plan = scored._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # Whatever an aggregate reads is kept for every row and tree until a day is complete.
    by_day = [line for line in plan if "Aggregate [ticker" in line and "date" in line and "tree" in line]
    assert by_day and not any("threshold" in line for line in by_day)
