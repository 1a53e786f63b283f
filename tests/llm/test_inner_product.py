import numpy as np
import pytest

from tickerlake.llm import inner_product


def expected(rows, k):
    whole = [(i, np.floor(1024 * np.array(v, float)).astype(int)) for i, v in rows]
    found = set()
    for q, x in whole:
        if q % 100 == 0:
            scores = sorted((-int(x @ y), i) for i, y in whole if i != q)[:k]
            found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    return found


@pytest.mark.parametrize("stripe", [100_000, 150])
def test_search_equals_all_products(spark, stripe, monkeypatch):
    monkeypatch.setattr(inner_product, "STRIPE_ROWS", stripe)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 20)) @ np.diag(0.8 ** np.arange(20)) * rng.gamma(1, 1, (600, 1))
    vectors[100:130] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None] * 10), (1100, [float("nan")] * 20), (1200, [float("inf")] * 20), (None, [1.0] * 20)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "'x' as path", "'y' as length")
    found = inner_product.top_inner_products(table).collect()
    assert {tuple(r) for r in found} == expected(rows, 10) and len(found) == 60


def test_large_components_count(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "STRIPE_ROWS", 40)
    rng = np.random.default_rng(9)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(220, 6)))]
    rows[30][1][2], rows[100][1][1], rows[7][1][0] = 20000.0, -20000.0, 1e12
    found = inner_product.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {tuple(r) for r in found} == expected(rows, 10)


def test_products_are_exact_and_end_at_a_longs_range():
    a, b = np.array([[2.0**40, 3.0], [2.0**62, 1.0]]), np.array([[2.0**20 + 1, 5.0], [2.0**62, 0.0], [-(2.0**62), 0.0]])
    want = [[int(x[0]) * int(y[0]) + int(x[1]) * int(y[1]) for y in b] for x in a]
    assert inner_product.exact_products(a, b).tolist() == [[min(max(v, -(2**63) + 2), 2**63 - 1) for v in row] for row in want]


def test_short_stripes_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "STRIPE_ROWS", 50)
    searched = []
    keep = inner_product.materialize
    monkeypatch.setattr(inner_product, "materialize", lambda df, name: searched.append((name, keep(df, name))) or searched[-1][1])
    # Lengths fall so fast that no vector after the first fifty can be among the best.
    rows = [(i, [100.0 * 0.9**i + 0.01, 0.01]) for i in range(500)]
    found = inner_product.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in found.collect()} == expected(rows, 10)
    first, rest = [df for name, df in searched if name == "inner_product/found"]
    assert first.count() == 50 and rest.count() == 0


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found = inner_product.top_inner_products(spark.createDataFrame([(0, [1.0]), (5, [-2.0, 9.0]), (6, [0.5])], schema)).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 6, 1024 * 512), (0, 2, 5, -2048 * 1024)]
    assert inner_product.top_inner_products(spark.createDataFrame([], schema)).count() == 0
