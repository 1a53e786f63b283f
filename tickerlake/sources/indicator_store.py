"""A growing table of indicators, extended by the bars that each run adds.

Every run appends a folder of rows and saves the last bars of each ticker, from
which the next run's windows continue.  A small manifest names the folders that
belong together and appears in a single rename, so a run that stops half-way
leaves the table as it was.

Bars are taken to arrive in date order, as the daily refresh keeps them.  Where
earlier bars were corrected, start a new table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame

from tickerlake.operators.history import tail_history
from tickerlake.operators.indicators import STATE_ROWS, new_indicator_rows
from tickerlake.sources.hadoop_files import read_text, write_new_text
from tickerlake.sources.history import BAR_COLUMNS
from tickerlake.sources.store import manifest_path, version_numbers


def extend_indicators(bars: DataFrame, path: str) -> DataFrame:
    """Add indicator rows for the bars that the table at ``path`` lacks; return the whole table."""
    spark, numbers, run = bars.sparkSession, version_numbers(bars.sparkSession, path), uuid.uuid4().hex
    runs = json.loads(read_text(spark, manifest_path(path, numbers[-1]))) if numbers else []
    state = spark.read.parquet(f"{path}/state/{runs[-1]}") if runs else None
    new_indicator_rows(bars, state).write.parquet(f"{path}/rows/{run}")
    added = spark.read.parquet(f"{path}/rows/{run}")
    latest = added.select(*BAR_COLUMNS)
    tail_history(latest.unionByName(state) if state is not None else latest, STATE_ROWS).write.parquet(f"{path}/state/{run}")
    write_new_text(spark, manifest_path(path, len(runs)), json.dumps([*runs, run]))
    return spark.read.schema(added.schema).parquet(*[f"{path}/rows/{r}" for r in [*runs, run]])
