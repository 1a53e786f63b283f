"""Regression forests per ticker, all grown in one distributed job.

A ticker has one row per trading day, so its training rows always fit one task.
The trees of a ticker are dealt to several tasks, each of which grows its share
level by level from histograms.  The result is a table with one row per tree,
which can be stored, and scoring it is a join and a column expression.

A ticker's trees depend on nothing but its own rows, the seed and their number.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.features import FEATURES

#: Trees that one task grows for one ticker.
TREES_PER_TASK = 25

TREE_SCHEMA = (
    "ticker string, tree int, training_rows long, feature array<int>, threshold array<double>, "
    "value array<double>, gain array<double>"
)


@dataclass(frozen=True)
class ForestSettings:
    """Size of each ticker's forest; every feature is a candidate at every split."""

    num_trees: int = 100
    seed: int = 42
    max_depth: int = 8
    max_bins: int = 32


def _cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` values between those that occur, evenly filled."""
    distinct = np.unique(values)
    if len(distinct) > bins:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, bins), method="nearest"))
    return (distinct[:-1] + distinct[1:]) / 2


def _best_cuts(counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per node, the bin after which a split gains most, and what it gains (0: no split)."""
    left, left_sum = counts.cumsum(-1), sums.cumsum(-1)
    right, right_sum = left[..., -1:] - left, left_sum[..., -1:] - left_sum
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = left_sum**2 / left + right_sum**2 / right - left_sum[..., -1:] ** 2 / left[..., -1:]
    gains = np.where((left > 0) & (right > 0), gains, 0)
    cut = gains.argmax(-1)
    return cut, np.take_along_axis(gains, cut[..., None], -1)[..., 0]


def grow_trees(x: np.ndarray, y: np.ndarray, draws: np.ndarray, depth: int, bins: int) -> tuple[np.ndarray, ...]:
    """Grow one tree per row of ``draws``, which says how often each sample counts in it.

    Returns each tree's split feature, threshold and gain by node and its leaf
    values.  The children of node ``i`` are ``2 i`` and ``2 i + 1``; a sample goes
    to the second one if it is above the threshold.  A node that is not split
    has an infinite threshold.
    """
    n_trees, n_features = len(draws), x.shape[1]
    cuts = [_cut_points(x[:, f], bins) for f in range(n_features)]
    binned = [np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)]
    # Sums of deviations from the mean lose less precision than sums of prices.
    counts, sums = draws.ravel().astype(float), (draws * (y - y.mean())).ravel()
    nodes = np.zeros(draws.shape, np.int64)
    feature = np.zeros((n_trees, 1 << depth), np.int64)
    threshold, gain = np.full(feature.shape, np.inf), np.zeros(feature.shape)
    for level in range(depth):
        width = 1 << level
        cells, here = (np.arange(n_trees)[:, None] * width + nodes) * bins, slice(width, 2 * width)
        # A gain that rounding alone could give is none.
        gain[:, here] = least = 1e-12 * float((sums**2).sum())
        cut_bins = np.full((n_trees, width), bins)
        for f in range(n_features):
            keys, shape = (cells + binned[f]).ravel(), (n_trees, width, bins)
            size = n_trees * width * bins
            cut, found = _best_cuts(np.bincount(keys, counts, size).reshape(shape), np.bincount(keys, sums, size).reshape(shape))
            better = found > gain[:, here]
            gain[:, here][better], feature[:, here][better], cut_bins[better] = found[better], f, cut[better]
            threshold[:, here][better] = cuts[f][cut[better]]
        gain[:, here][gain[:, here] <= least] = 0
        rows = np.take_along_axis(feature[:, here], nodes, 1)
        above = np.choose(rows, [b[None, :] for b in binned]) > np.take_along_axis(cut_bins, nodes, 1)
        nodes = 2 * nodes + above
    leaves = (np.arange(n_trees)[:, None] * (1 << depth) + nodes).ravel()
    held = np.bincount(leaves, counts, n_trees << depth)
    value = np.bincount(leaves, sums, n_trees << depth) / np.maximum(held, 1) + y.mean()
    return feature, threshold, gain, np.clip(value, y.min(), y.max()).reshape(n_trees, -1)


def fit_ticker_forests(training: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """One row per ticker and tree, grown on that ticker's rows of the training matrix.

    Columns: ticker, tree (from 0), training_rows, and the arrays feature,
    threshold and gain (by node, from node 1) and value (by leaf).
    """
    parts = -(-settings.num_trees // TREES_PER_TASK)

    def grow(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        ticker, part, n = rows.column("ticker")[0].as_py(), rows.column("part")[0].as_py(), rows.num_rows
        trees = range(part, settings.num_trees, parts)
        rngs = [np.random.default_rng([settings.seed, zlib.crc32(ticker.encode()), tree]) for tree in trees]
        draws = np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for rng in rngs])
        x = np.column_stack([rows.column(f).to_numpy() for f in FEATURES])
        feature, threshold, gain, value = grow_trees(x, rows.column("target").to_numpy(), draws, settings.max_depth, settings.max_bins)
        arrays = [pa.array(list(a)) for a in (feature[:, 1:].astype(np.int32), threshold[:, 1:], value, gain[:, 1:])]
        columns = [pa.array([ticker] * len(trees)), pa.array(trees, pa.int32()), pa.array([n] * len(trees)), *arrays]
        return pa.table(columns, names=["ticker", "tree", "training_rows", "feature", "threshold", "value", "gain"])

    dealt = training.select("ticker", "date", *FEATURES, "target", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    # Growing trees takes long for so little data, which Spark would otherwise give to a few tasks.
    tasks = 4 * training.sparkSession.sparkContext.defaultParallelism
    return dealt.repartition(tasks, "ticker", "part").groupBy("ticker", "part").applyInArrow(grow, TREE_SCHEMA)


def _tree_value(x: Column) -> Column:
    """The leaf value that a tree gives features ``x``."""
    depth = F.log2(F.size("value")).cast("int")

    def step(node: Column, _: Column) -> Column:
        above = F.get(x, F.element_at("feature", node)) > F.element_at("threshold", node)
        return 2 * node + above.cast("int")

    leaf = F.when(depth > 0, F.aggregate(F.sequence(F.lit(1), F.greatest(depth, F.lit(1))), F.lit(1), step)).otherwise(1)
    return F.get("value", leaf - F.size("value"))


def score_ticker_forests(trees: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` (one per ``ticker`` and ``date``) with ``prediction``, the mean over the ticker's trees.

    Tickers without trees are left out.
    """
    # A tree is large next to a row, so it meets all rows of its ticker at once and goes no further.
    own = rows.groupBy("ticker").agg(F.collect_list(F.struct("date", F.array(*FEATURES).alias("x"))).alias("rows"))
    scored = F.transform("rows", lambda row: F.struct(row["date"].alias("date"), _tree_value(row["x"]).alias("value")))
    values = trees.join(own, "ticker").select("ticker", "tree", F.explode(scored).alias("s")).select("ticker", "tree", "s.*")
    values = values.groupBy("ticker", "date").agg(F.array_sort(F.collect_list(F.struct("tree", "value"))).alias("by_tree"))
    # Added up in the order of the trees, so that every run gives the same number.
    values = values.withColumn("by_tree", F.col("by_tree.value"))
    mean = F.aggregate("by_tree", F.lit(0.0), lambda total, v: total + v) / F.size("by_tree")
    mean = F.greatest(F.array_min("by_tree"), F.least(F.array_max("by_tree"), mean))
    return rows.join(values.select("ticker", "date", mean.alias("prediction")), ["ticker", "date"])


def describe_ticker_forests(trees: DataFrame) -> DataFrame:
    """Per ticker: training rows, trees, nodes and each feature's share of all gains."""
    splits = F.size(F.filter("threshold", lambda t: t < float("inf")))
    size = trees.groupBy("ticker").agg(
        F.max("training_rows").alias("training_rows"), F.count("*").cast("int").alias("num_trees"), F.sum(2 * splits + 1).cast("int").alias("total_nodes")
    )
    gains = trees.select("ticker", F.explode(F.arrays_zip("feature", "gain")).alias("s")).groupBy("ticker").agg(
        *[F.sum(F.when(F.col("s.feature") == i, F.col("s.gain")).otherwise(0.0)).alias(f) for i, f in enumerate(FEATURES)]
    )
    total = sum((F.col(f) for f in FEATURES), F.lit(0.0))
    shares = [F.coalesce(F.try_divide(F.col(f), total), F.lit(0.0)).alias(f"importance_{f}") for f in FEATURES]
    return size.join(gains.select("ticker", *shares), "ticker")
