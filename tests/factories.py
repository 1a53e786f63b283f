"""Small made-up input tables for the tests."""

from __future__ import annotations

import datetime as dt

STORED = (
    "ticker string, line_no bigint, date string, open double, high double, low double, "
    "close double, volume double, dividends double, stock_splits double"
)
QUOTES = (
    "batch_seq bigint, row_seq bigint, landed_at timestamp, ticker string, ts string, open double, "
    "high double, low double, close double, volume double, dividends double, stock_splits double"
)
WATCHLIST = "ticker string, name string, position int"
LANDED = dt.datetime(2024, 1, 10, 12, 0)


def watchlist(spark, rows):
    return spark.createDataFrame(rows, WATCHLIST)


def stored(spark, ticker, closes, start=dt.date(2024, 1, 2), text="{d}"):
    rows = []
    for i, c in enumerate(closes):
        d = (start + dt.timedelta(days=i)).isoformat()
        rows.append((ticker, i + 1, text.format(d=d), c, c, c, c, 1000.0, 0.0, 0.0))
    return spark.createDataFrame(rows, STORED)


def quotes(spark, ticker, closes, start=dt.date(2024, 1, 2), batch=1, offset="-03:00"):
    rows = []
    for i, c in enumerate(closes):
        d = (start + dt.timedelta(days=i)).isoformat()
        rows.append((batch, i, LANDED, ticker, f"{d}T00:00:00{offset}", c, c, c, c, 500.0, 0.0, 0.0))
    return spark.createDataFrame(rows, QUOTES)


def empty_stored(spark):
    return spark.createDataFrame([], STORED)


def empty_quotes(spark):
    return spark.createDataFrame([], QUOTES)


def bars(spark, ticker, closes, start=dt.date(2000, 1, 3)):
    """A clean history with one bar per calendar day."""
    rows = [
        (ticker, start + dt.timedelta(days=i), c, c, c, c, 1000.0, 0.0, 0.0) for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(
        rows,
        "ticker string, date date, open double, high double, low double, close double, "
        "volume double, dividends double, stock_splits double",
    )
