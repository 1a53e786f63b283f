"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import materialize


def _minimum_edges(edges: DataFrame) -> DataFrame:
    """Link every node of a neighbourhood to its smallest node instead of to its centre."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of ``edges`` (``a``, ``b``: longs): a row per node with ``node`` and ``root``.

    The root is the component's smallest node.  Nodes are re-linked to smaller
    ones in turns, first from larger neighbours and then from smaller ones,
    until every node points at its root; the turns grow with the logarithm of
    the component sizes.  Each turn is written to the shared folder.  Edges may
    repeat or come in either direction; nulls and loops are ignored.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links, "components/links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upward = _minimum_edges(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        found = _minimum_edges(upward)
        inward = found.select(F.col("b").alias("a"), F.col("m").alias("b")).union(found.select("a", F.col("m").alias("b")))
        links = materialize(inward.where("a <> b").distinct(), "components/links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
