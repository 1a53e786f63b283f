"""Ranking rows by several whole-number keys with a distributed radix sort.

Least-significant-digit radix sort: one stable counting-sort pass per digit of
the composite key.  A pass counts the digits within each block of neighbouring
rows, turns the counts into offsets by prefix sums, and so gives every row its
next position.  No task holds more than a block or one row per digit value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import materialize

DIGIT_BITS = 12
BLOCK_ROWS = 1 << 18
_EVERYTHING_BEFORE = (Window.unboundedPreceding, -1)


def _running(count: str, window) -> Column:
    return F.coalesce(F.sum(count).over(window.rowsBetween(*_EVERYTHING_BEFORE)), F.lit(0))


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move every row to its ``position`` by ``digit``; rows with equal digits keep their order."""
    rows = rows.withColumn("digit", digit).withColumn("block", F.floor(F.col("position") / BLOCK_ROWS))
    cells = rows.groupBy("digit", "block").count()
    digits = cells.groupBy("digit").agg(F.sum("count").alias("total"))
    digits = digits.select("digit", _running("total", Window.orderBy("digit")).alias("smaller"))
    in_earlier_blocks = _running("count", Window.partitionBy("digit").orderBy("block"))
    offsets = cells.withColumn("earlier", in_earlier_blocks).join(digits, "digit")
    offsets = offsets.select("digit", "block", (F.col("smaller") + F.col("earlier")).alias("offset"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("position")) - 1
    placed = rows.withColumn("within", within).join(offsets, ["digit", "block"])
    return placed.withColumn("position", F.col("offset") + F.col("within")).drop("digit", "block", "offset", "within")


def with_rank(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """``rows`` with their rank from 1 by ``keys`` ascending, the first key counting most.

    ``keys`` name columns of longs without nulls whose range fits a long.  Rows
    that are equal in all keys get ranks next to each other, in no given order.
    """
    # Written once: the first positions must not change between the passes.
    rows = materialize(rows.withColumn("position", F.monotonically_increasing_id()), "radix_sort")
    ranges = rows.agg(*[f(k).alias(f"{side}{i}") for i, k in enumerate(keys) for side, f in (("least", F.min), ("most", F.max))]).first()
    passes = 0
    for i in reversed(range(len(keys))):
        least, most = ranges[f"least{i}"], ranges[f"most{i}"]
        for shift in range(0, ((most or 0) - (least or 0)).bit_length(), DIGIT_BITS):
            digit = F.shiftright(F.col(keys[i]) - F.lit(least), shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            rows = materialize(_counting_pass(rows, digit), "radix_sort")
            passes += 1
    if not passes:  # all rows are equal, or there are none
        rows = _counting_pass(rows, F.lit(0))
    return rows.withColumn(name, (F.col("position") + 1).cast("long")).drop("position")
