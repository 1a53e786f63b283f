"""Column functions shared by the operators (all JVM-side except ``nfc``)."""

from tickerlake.functions.dates import format_run_ts, leading_day, next_fetch_date
from tickerlake.functions.numbers import (
    money_text,
    nan_to_null,
    fixed_text,
    round_half_even,
    whole_volume,
)

__all__ = [
    "fixed_text",
    "format_run_ts",
    "leading_day",
    "money_text",
    "nan_to_null",
    "next_fetch_date",
    "round_half_even",
    "whole_volume",
]
