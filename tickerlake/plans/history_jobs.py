"""Jobs that read, refresh, store and publish price histories."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import leading_day
from tickerlake.operators import history
from tickerlake.plans.inputs import bars, tables
from tickerlake.session import run_dir
from tickerlake.sources import store
from tickerlake.sources.history import BAR_COLUMNS, read_history_csv as read_csv_files, stored_lines, write_history_csv as write_csv

log = logging.getLogger(__name__)
TODAY = history.DEFAULT_TODAY


def ordered_bars(df: DataFrame) -> DataFrame:
    return df.select(*BAR_COLUMNS)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Last stored trading day per stored ticker."""
    return history.high_water_mark(tables(spark, root).stored_bars)


def next_fetch_date(spark: SparkSession, root: str) -> DataFrame:
    """First day to request per stored ticker: last stored day plus one."""
    return history.with_fetch_from(high_water_mark(spark, root)).select("ticker", "last_date", "fetch_from")


def refresh_plan(spark: SparkSession, root: str, today: dt.date = TODAY) -> DataFrame:
    """Bootstrap, incremental or current per watchlist ticker."""
    t = tables(spark, root)
    return history.refresh_plan(t.watchlist, t.stored_bars, today)


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar day of every stored date text."""
    sb = tables(spark, root).stored_bars
    return sb.select("ticker", "line_no", F.col("date").alias("date_text"), leading_day("date").alias("date"))


def trading_date(spark: SparkSession, root: str) -> DataFrame:
    """Exchange-local day of every landed bar, without zone conversion."""
    qd = tables(spark, root).quote_deliveries.dropDuplicates(["batch_seq", "row_seq"])
    return qd.select("batch_seq", "row_seq", "ts", leading_day("ts").alias("trading_date"))


def read_history_csv(spark: SparkSession, root: str) -> DataFrame:
    """Stored history lines as typed bars, one row per line."""
    return stored_lines(tables(spark, root).stored_bars).select("ticker", "line_no", *BAR_COLUMNS[1:])


def union_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored lines and landed bars stacked by column name."""
    t = tables(spark, root)
    return history.union_history(t.stored_bars, t.quote_deliveries)


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per ticker and day over everything stored and delivered."""
    t = tables(spark, root)
    return history.dedupe_bars(t.stored_bars, t.quote_deliveries)


def bootstrap_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Full-history load for watchlist tickers with nothing stored."""
    t = tables(spark, root)
    return ordered_bars(history.bootstrap_quotes(t.watchlist, t.stored_bars, t.quote_deliveries))


def incremental_quotes(spark: SparkSession, root: str, today: dt.date = TODAY) -> DataFrame:
    """New landed bars after each stored ticker's last day."""
    t = tables(spark, root)
    return ordered_bars(history.incremental_quotes(t.watchlist, t.stored_bars, t.quote_deliveries, today))


def publish_history(refreshed: DataFrame, out: str) -> DataFrame:
    """Write a new store version, then the CSV files from it; return the version read back."""
    spark, path = refreshed.sparkSession, f"{out}/history_store"
    written = store.read_version(spark, path, store.write_version(refreshed, path))
    write_csv(written, f"{out}/history_csv")
    return written


def refresh_history(spark: SparkSession, root: str, today: dt.date = TODAY, out: str | None = None) -> DataFrame:
    """Refresh every watchlist history, publish it as CSV and as a store version.

    Landed rows without a valid day are counted and reported.  The rows
    returned are the new store version read back.
    """
    t = tables(spark, root)
    undated = history.count_undated_deliveries(t.quote_deliveries).first()[0]
    if undated:
        log.warning("%d landed quote row(s) without a valid day were ignored", undated)
    out = out or run_dir(spark, "refresh_history")
    return ordered_bars(publish_history(bars(spark, root, today), out))


def sort_history(spark: SparkSession, root: str) -> DataFrame:
    """Refreshed histories with their ascending position per ticker."""
    return history.sort_history(bars(spark, root)).select("ticker", "date", "seq", "close")


def tail_history(spark: SparkSession, root: str, n: int = 365) -> DataFrame:
    """Each ticker's last ``n`` bars."""
    return ordered_bars(history.tail_history(bars(spark, root), n))


def latest_quote(spark: SparkSession, root: str) -> DataFrame:
    """The last bar of each refreshed history."""
    return ordered_bars(history.latest_quote(bars(spark, root)))


def complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Refreshed bars without a missing value."""
    return history.complete_rows(ordered_bars(bars(spark, root)))


def write_history_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish each refreshed history as one CSV file and read all files back."""
    path = f"{out or run_dir(spark, 'write_history_csv')}/history_csv"
    write_csv(bars(spark, root), path)
    return ordered_bars(read_csv_files(spark, path))


def history_store(spark: SparkSession, root: str, ticker: str | None = None, out: str | None = None) -> DataFrame:
    """Write a new store version of refreshed histories and read the newest back."""
    path = f"{out or run_dir(spark, 'history_store')}/history_store"
    store.write_version(bars(spark, root), path)
    return ordered_bars(store.read_latest(spark, path, ticker))


def rebuild_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Histories from landed bars alone, written as a new store version."""
    path = f"{out or run_dir(spark, 'rebuild_history')}/history_store"
    store.write_version(history.rebuild_history(tables(spark, root).quote_deliveries), path)
    return store.read_latest(spark, path)


def validate_quote_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine landed rows with no valid day or no watchlist ticker.

    Rejected and accepted rows are written to separate folders; the rows
    returned are the rejected ones read back.
    """
    t = tables(spark, root)
    rejected, accepted = history.quarantine_quotes(t.watchlist, t.quote_deliveries)
    out = out or run_dir(spark, "validate_quote_rows")
    rejected.write.parquet(f"{out}/quarantine")
    accepted.write.parquet(f"{out}/accepted")
    return spark.read.parquet(f"{out}/quarantine")


# Reference SQL (DuckDB) over the input tables, used by the tests.


def _day_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE END"
    )


# NaN test that also catches NaNs with unusual bit patterns: neither finite nor infinite.
_VALUES_SQL = ", ".join(
    f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}"
    for c in ("open", "high", "low", "close", "volume", "dividends", "stock_splits")
)

HIGH_WATER_MARK_SQL = f"""
SELECT ticker, max({_day_sql('date')}) AS last_date FROM stored_bars GROUP BY ticker
"""

REFRESH_PLAN_SQL = f"""
WITH marks AS ({HIGH_WATER_MARK_SQL})
SELECT w.ticker, m.last_date,
       CASE WHEN m.last_date IS NULL THEN 'bootstrap'
            WHEN m.last_date < DATE '2026-12-30' THEN 'incremental' ELSE 'current' END AS action,
       CASE WHEN m.last_date < DATE '2026-12-30' THEN m.last_date + 1 END AS fetch_from
FROM watchlist w LEFT JOIN marks m USING (ticker)
"""

# Candidate rows: (ticker, date, values, delivered, batch_seq, row_seq, line_no).
STORED_CANDIDATES_SQL = f"""
SELECT ticker, {_day_sql('date')} AS date, {_VALUES_SQL}, 0 AS delivered,
       NULL::BIGINT AS batch_seq, NULL::BIGINT AS row_seq, line_no
FROM stored_bars
"""

DELIVERED_CANDIDATES_SQL = f"""
SELECT ticker, {_day_sql('ts')} AS date, {_VALUES_SQL}, 1 AS delivered,
       batch_seq, row_seq, NULL::BIGINT AS line_no
FROM quote_deliveries
"""

_PICK_SQL = """
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY delivered DESC,
         batch_seq DESC NULLS LAST, row_seq DESC NULLS LAST, line_no DESC NULLS LAST) AS rn
  FROM cand) WHERE rn = 1
"""

DEDUPE_BARS_SQL = f"""
WITH cand AS (
  SELECT * FROM ({STORED_CANDIDATES_SQL}) WHERE date IS NOT NULL
  UNION ALL SELECT * FROM ({DELIVERED_CANDIDATES_SQL}) WHERE date IS NOT NULL)
{_PICK_SQL}
"""

REFRESHED_BARS_SQL = f"""
WITH stored AS (
  SELECT * FROM ({STORED_CANDIDATES_SQL})
  WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM watchlist)),
marks AS (SELECT ticker, max(date) AS last_date FROM stored GROUP BY ticker),
taken AS (
  SELECT d.* FROM ({DELIVERED_CANDIDATES_SQL}) d LEFT JOIN marks m USING (ticker)
  WHERE d.date IS NOT NULL AND d.ticker IN (SELECT ticker FROM watchlist)
    AND (m.last_date IS NULL OR (m.last_date < DATE '2026-12-30' AND d.date > m.last_date))),
cand AS (SELECT * FROM stored UNION ALL SELECT * FROM taken)
{_PICK_SQL}
"""

LATEST_QUOTE_SQL = f"""
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
  FROM ({REFRESHED_BARS_SQL})) WHERE rn = 1
"""

BOOTSTRAP_QUOTES_SQL = f"""
WITH cand AS (
  SELECT * FROM ({DELIVERED_CANDIDATES_SQL})
  WHERE date IS NOT NULL AND ticker IN (SELECT ticker FROM watchlist)
    AND ticker NOT IN (SELECT ticker FROM stored_bars))
{_PICK_SQL}
"""

INCREMENTAL_QUOTES_SQL = f"""
WITH marks AS (
  SELECT ticker, max(date) AS last_date FROM ({STORED_CANDIDATES_SQL})
  WHERE ticker IN (SELECT ticker FROM watchlist) GROUP BY ticker),
cand AS (
  SELECT d.* FROM ({DELIVERED_CANDIDATES_SQL}) d JOIN marks m USING (ticker)
  WHERE d.date IS NOT NULL AND m.last_date < DATE '2026-12-30' AND d.date > m.last_date)
{_PICK_SQL}
"""

SORT_HISTORY_SQL = f"""
SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date)::BIGINT AS seq, close
FROM ({REFRESHED_BARS_SQL})
"""

TAIL_HISTORY_SQL = f"""
SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM ({REFRESHED_BARS_SQL}))
WHERE rn <= 365
"""

REBUILD_HISTORY_SQL = f"""
WITH cand AS (SELECT * FROM ({DELIVERED_CANDIDATES_SQL}) WHERE date IS NOT NULL)
{_PICK_SQL}
"""
