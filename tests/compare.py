"""Helpers for comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["price_bars", "sector_map", "snapshot_files", "bar_files"]
SQL_DIR = Path(__file__).resolve().parent.parent / "barlytics" / "plans" / "sql"


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            v = _norm(v)
            if isinstance(v, dt.datetime) and v.hour == 0 and v.minute == 0 and v.second == 0:
                pass
            row.append(v)
        out.append(tuple(row))
    return out


def _key(row: tuple) -> tuple:
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, f"{float(v):.6e}")
        if isinstance(v, dt.datetime):
            return (2, v.isoformat())
        if isinstance(v, dt.date):
            return (2, dt.datetime(v.year, v.month, v.day).isoformat())
        return (3, str(v))

    return tuple(k(v) for v in row)


def _same(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, dt.datetime) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and not isinstance(a, dt.datetime):
        return b.date() == a
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def mismatch(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-8) -> str | None:
    """None when both frames hold the same rows (any order), else a short description."""
    cols = list(spark_df.columns)
    if sorted(cols) != sorted(duck_df.columns):
        return f"columns differ: {cols} vs {list(duck_df.columns)}"
    a = sorted(_rows(spark_df, cols), key=_key)
    b = sorted(_rows(duck_df, cols), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        if not all(_same(x, y, rtol, atol) for x, y in zip(ra, rb)):
            return f"first differing row: spark {ra} vs duckdb {rb}"
    return None
