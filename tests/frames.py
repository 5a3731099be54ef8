"""Comparison of query results as multisets of rows, with a float tolerance."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over views named like the tables of ``tables_dir``."""
    con = duckdb.connect()
    for file in Path(tables_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW \"{file.stem}\" AS SELECT * FROM read_parquet('{file}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[ns]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], (list, tuple, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(float(x) for x in v))
            elif len(sample) and type(sample.iloc[0]) is dt.date:  # DuckDB gives dates as timestamps
                out[c] = pd.to_datetime(s).astype("datetime64[ns]")
        elif pd.api.types.is_bool_dtype(s) or str(s.dtype) == "boolean":
            out[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith(("Int", "UInt")):
            out[c] = s.astype("Float64").astype(object).map(lambda v: None if pd.isna(v) else int(v))
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keyed[c] = s.round(6).fillna(-1e300)
        else:
            keyed[c] = s.map(lambda v: "\0NULL" if v is None or (isinstance(v, float) and np.isnan(v)) else repr(v))
    return keyed


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Fail unless both frames hold the same columns and the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    a = a.iloc[_sort_key(a).sort_values(list(a.columns)).index.map(a.index.get_loc)].reset_index(drop=True)
    e = e.iloc[_sort_key(e).sort_values(list(e.columns)).index.map(e.index.get_loc)].reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: {np.flatnonzero(~ok)[:5]} {xv[~ok][:5]} vs {yv[~ok][:5]}"
        else:
            bad = [i for i, (u, v) in enumerate(zip(x, y)) if not _equal(u, v)]
            assert not bad, f"column {c}: rows {bad[:5]}: {[x[i] for i in bad[:5]]} vs {[y[i] for i in bad[:5]]}"


def _equal(u, v) -> bool:
    if _isnull(u) and _isnull(v):
        return True
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(abs(p - q) <= 1e-9 for p, q in zip(u, v))
    return u == v


def _isnull(v) -> bool:
    return v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))
