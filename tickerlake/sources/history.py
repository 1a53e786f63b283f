"""Stored history lines and landed provider bars as typed DataFrames.

Also the CSV form of a history: one file per ticker with the provider's
header names, in ascending date order.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions import leading_day, nan_to_null
from tickerlake.sources.hadoop_files import filesystem
from tickerlake.sources.task_files import replace_file

VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
BAR_COLUMNS = ["ticker", "date", *VALUE_COLUMNS]

# Header names of a history CSV file, in column order (the provider's names).
CSV_HEADER = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
}

CSV_SCHEMA = T.StructType(
    [T.StructField("Date", T.StringType())]
    + [T.StructField(CSV_HEADER[c], T.DoubleType()) for c in VALUE_COLUMNS]
)


def _values() -> list:
    return [nan_to_null(c).alias(c) for c in VALUE_COLUMNS]


def stored_lines(stored_bars: DataFrame) -> DataFrame:
    """One typed row per stored line: the leading day of the date text, NaN as null.

    Nothing is sorted or deduplicated; a line whose date text holds no valid
    day keeps a null date.
    """
    return stored_bars.select(
        "ticker", "line_no", leading_day("date").alias("date"), *_values()
    )


def landed_bars(quote_deliveries: DataFrame) -> DataFrame:
    """Landed provider rows placed on their exchange-local day, NaN as null.

    Rows whose ``ts`` holds no valid leading day are dropped here; see
    ``operators.history.quarantine_quotes`` for the rows that fail.
    """
    return quote_deliveries.select(
        "ticker", "batch_seq", "row_seq", leading_day("ts").alias("date"), *_values()
    ).where(F.col("date").isNotNull())


# Characters that Spark writes as %XX in file names.
_ESCAPED = re.compile(r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]""")


def _file_name(ticker: str) -> str:
    return _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", ticker) + ".csv"


def write_history_csv(bars: DataFrame, path: str) -> int:
    """Rewrite each ticker's whole history as ``<ticker>.csv`` with a header; return the number of files.

    The task that holds a ticker's rows, one per trading day, writes its file and
    puts it in place, so the driver's work doesn't grow with the watchlist.
    Files of other tickers stay as they are.  ``path`` must be one that
    ``pyarrow.fs`` can open on the executors.
    """
    header = ",".join(CSV_HEADER.values())

    def put(rows: pa.Table) -> pa.Table:
        ticker = rows.column("ticker")[0].as_py()
        lines = [header, *rows.sort_by("date").column("line").to_pylist()]
        replace_file(f"{path.rstrip('/')}/{_file_name(ticker)}", ("\n".join(lines) + "\n").encode())
        return pa.table({"ticker": [ticker]})

    line = F.to_csv(F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), *VALUE_COLUMNS)).alias("line")
    return bars.select("ticker", "date", line).groupBy("ticker").applyInArrow(put, "ticker string").count()


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read history CSV files written by ``write_history_csv``.

    The header is checked against the expected names; the ticker comes from
    the file name.  Dates keep only their leading day.
    """
    fs, folder = filesystem(spark, path)
    if not fs.exists(folder) or not any(f.getPath().getName().endswith(".csv") for f in fs.listStatus(folder)):
        return spark.createDataFrame([], "ticker string, date date, " + ", ".join(f"{c} double" for c in VALUE_COLUMNS))
    raw = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    # Characters that file names can't hold are written as %XX.
    ticker = F.url_decode(F.replace(F.regexp_replace("_metadata.file_name", r"\.csv$", ""), F.lit("+"), F.lit("%2B")))
    return raw.select(
        ticker.alias("ticker"),
        leading_day(CSV_HEADER["date"]).alias("date"),
        *[nan_to_null(F.col(CSV_HEADER[c])).alias(c) for c in VALUE_COLUMNS],
    )
