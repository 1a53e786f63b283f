"""Mixing the sources of a corpus to target weights, in words.

Every source gets a word budget.  Whole passes over the source come first; the
rest of the budget is filled by weighted sampling without replacement after
Efraimidis and Spirakis (2006): each document gets an exponential key divided by
its quality weight, and the documents with the smallest keys are taken until
the prefix sum of their sizes reaches the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the key range by which each source is sorted, so that no task gets a whole source.
SLICES = 4096
_EVERYTHING_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """An exponential variate with rate ``weight``, the same on every run.

    A missing weight counts as 1, and documents without positive weight come last.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weight = F.coalesce(weight, F.lit(1.0))
    return F.when(weight > 0, -F.ln(uniform) / weight).otherwise(F.lit(float("inf")))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word budgets of the sources in ``sizes`` (``source``, ``size``), one row each.

    Sources in code-point order, a null one last, take ``weights`` in turn and
    divide ``share`` times all words between them.  None gets more than ``most``
    times its own words; what it can't take goes to the others by weight.
    """
    held = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    held = held.withColumn("number", number).withColumn(
        "weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") - 1) % len(weights))
    )
    held = held.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources fill up in this order as the words per unit of weight rise.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    full_before = F.coalesce(F.sum("cap").over(filling.rowsBetween(*_EVERYTHING_BEFORE)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    held = held.withColumn("rate", (total - full_before) / weight_left)
    final_rate = F.max(F.when(F.col("cap") > F.col("weight") * F.col("rate"), F.col("rate"))).over(Window.partitionBy())
    return held.withColumn("target", F.least("cap", F.col("weight") * final_rate)).select("source", "number", "source_size", "target")


def _in_draw_order(rows: DataFrame) -> DataFrame:
    """``rows`` with ``before``, the words of their source that are drawn ahead of them."""
    earlier = Window.partitionBy("number", "slice").orderBy("key", "doc_id", "size").rowsBetween(*_EVERYTHING_BEFORE)
    slices = rows.groupBy("number", "slice").agg(F.sum("size").alias("held"))
    offset = F.sum("held").over(Window.partitionBy("number").orderBy("slice").rowsBetween(*_EVERYTHING_BEFORE))
    slices = slices.select("number", "slice", F.coalesce(offset, F.lit(0)).alias("offset"))
    rows = rows.withColumn("earlier", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    return rows.join(slices, ["number", "slice"]).withColumn("before", F.col("offset") + F.col("earlier"))


def mix_sources(
    docs: DataFrame,
    quality: DataFrame | None = None,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 2024,
) -> DataFrame:
    """How many words the mix takes from each row of ``docs`` (``doc_id``, ``source``, ``text``).

    ``quality`` (``doc_id`` once each, ``weight``) makes documents more or less
    likely to be drawn; those it lacks have weight 1.  See ``source_targets`` for
    the budgets.  Returns doc_id, source, size, source_size, target (the
    source's), and taken: the document's size times the passes that hold it.

    Documents are taken whole.  The last draw of a source is the remaining
    document whose size comes nearest to what its budget has left, so a source
    misses its target by less than any other document would.  Null and empty
    texts have no words and take none, repeated rows are drawn each by itself,
    other columns are ignored, and an empty table gives no rows.
    """
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    sizes = materialize(sizes, "mixing/sizes")
    targets = materialize(source_targets(sizes, weights, share, most), "mixing/targets")
    if quality is None:
        weighted = sizes.withColumn("weight", F.lit(1.0))
    else:
        weighted = sizes.join(quality.select("doc_id", F.col("weight").cast("double").alias("weight")), "doc_id", "left")
    known = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    keyed = (
        weighted.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "number", "source_size", "target", known.alias("passes"), draw_key(F.col("doc_id"), F.col("weight"), seed).alias("key"))
        .withColumn("slice", F.least(F.floor((1 - F.exp(-F.col("key"))) * SLICES), F.lit(SLICES - 1)))
        .withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    rows = _in_draw_order(keyed).withColumn("drawn", F.col("before") + F.col("size") <= F.col("budget"))
    rows = materialize(rows.select("doc_id", "source", "number", "size", "source_size", "target", "passes", "budget", "before", "drawn"), "mixing/drawn")
    gaps = rows.groupBy("number").agg(
        (F.max("budget") - F.coalesce(F.max(F.when(F.col("drawn"), F.col("before") + F.col("size"))), F.lit(0))).alias("gap")
    )
    # Written tables of a row per source are known to be small, so a large source is not shuffled to join them.
    gaps = materialize(gaps, "mixing/gaps")
    off = F.abs(F.col("size") - F.col("gap"))
    # Among documents with words, ``before`` tells those of a source apart.
    last = rows.join(gaps, "number").where(~F.col("drawn") & (off < F.col("gap"))).groupBy("number")
    last = materialize(last.agg(F.min_by("before", F.struct(off, "before")).alias("last")), "mixing/last")
    drawn = F.col("drawn") | F.coalesce((F.col("before") == F.col("last")) & (F.col("size") > 0), F.lit(False))
    taken = F.col("size") * (F.col("passes") + drawn.cast("long"))
    return rows.join(last, "number", "left").select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
