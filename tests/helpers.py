"""Comparison helpers shared by the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from tickerlake.tables import MARKET_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in MARKET_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(s: pd.Series) -> pd.Series:
    return s.astype(str).replace({"None": "NA", "NaT": "NA", "nan": "NA", "<NA>": "NA"})


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    """Same rows by ``key``; floats equal within ``rel``, nulls equal nulls."""
    want = want[list(got.columns)]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want), (len(got), len(want))
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = pd.to_numeric(a), pd.to_numeric(b)
            ok = (a.isna() & b.isna()) | (np.abs(a - b) <= rel * np.maximum(1.0, np.abs(b)))
        else:
            ok = _norm(a) == _norm(b)
        assert ok.all(), f"column {c}: {got[~ok].head(3).to_dict('records')} vs {want[~ok].head(3).to_dict('records')}"
