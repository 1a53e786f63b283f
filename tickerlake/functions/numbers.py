"""Numeric cleaning, rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Missing values arrive as NaN or null; keep only null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column | str, digits: int) -> Column:
    """``x * 10^d`` rounded to an integer with ties to even, over ``10^d``.

    This is how the published summary rounds (the scaling happens in double
    precision first, so 1.005 becomes 1.0); Spark's ``round`` is half-up.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def whole_volume(c: Column | str) -> Column:
    """Volume truncated toward zero to a 64-bit integer; null if out of range."""
    return _col(c).try_cast("bigint")


def fixed_text(c: Column | str, digits: int, prefix: str = "") -> Column:
    """Fixed-decimal text with a point and no thousands separator.

    The value is rounded half-even first, so the text never depends on the
    formatter's own tie rule.
    """
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.format_string(f"{prefix}%.{digits}f", round_half_even(c, digits)),
    )


def money_text(c: Column | str) -> Column:
    """Price text as the dashboard shows it, e.g. ``R$ 12345.50``."""
    return fixed_text(c, 2, prefix="R$ ")
