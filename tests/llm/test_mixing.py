"""Source mixing: budgets against a step-by-step division, and what each source gives."""

import pytest
from pyspark.sql import functions as F

from tickerlake.llm.mixing import mix_sources, source_targets


def divided(sizes, weights, share, most):
    """Budgets by sharing again and again what full sources can't take."""
    left, targets = share * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    while left > 1e-9:
        room = [s for s in sizes if targets[s] < most * sizes[s] - 1e-9]
        total = sum(weight[s] for s in room)
        for s in room:
            targets[s] += left * weight[s] / total
        left = sum(max(0.0, targets[s] - most * sizes[s]) for s in sizes)
        targets = {s: min(t, most * sizes[s]) for s, t in targets.items()}
    return targets


@pytest.mark.parametrize("sizes", [{"b": 90, "a": 10, None: 50, "c": 1, "d": 300}, {"a": 5}, {"a": 0, "b": 7}, {"é": 40, "z": 41, "Z": 42}])
def test_budgets_equal_repeated_division(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx(divided(sizes, (3, 1, 2), 1.5, 2.0))


def test_each_source_gives_what_its_budget_holds(spark, frame, prose):
    rows = [(i, prose(i, 1 + i * 7 % 90)) for i in range(400)] + [(7, prose(7, 50)), (401, None), (402, " \t")]
    source = F.when(F.col("doc_id") % 3 > 0, "big").when(F.col("doc_id") % 2 > 0, "small")
    docs = frame(rows).withColumn("source", source)
    found = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes = {i: len((t or "").split()) for i, t in rows}
    for r in found:
        assert r["size"] == sizes[r.doc_id] and r.taken in (0, r["size"], 2 * r["size"])
    for source in ("big", "small", None):
        own = [r for r in found if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 5
    assert sorted(found) == sorted(mix_sources(docs.repartition(5)).collect())


def test_better_documents_are_drawn_more_often(spark, frame, prose):
    docs = frame([(i, prose(i, 10)) for i in range(1000)]).withColumn("source", F.lit("a"))
    quality = docs.select("doc_id", F.when(F.col("doc_id") % 2 > 0, 4.0).otherwise(0.5).alias("weight"))
    found = mix_sources(docs, quality, share=0.3).where("taken > 0").collect()
    assert len(found) == 300 and sum(r.doc_id % 2 for r in found) > 220


def test_no_documents(frame):
    assert mix_sources(frame([]).withColumn("source", F.lit("a"))).count() == 0
