"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import Row


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per ``<name>.parquet`` below ``root``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isfinite(v) and v == int(v) and abs(v) < 2 ** 53:
            return int(v)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def _equal(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def diff_results(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, tol: float = 1e-9,
                 ignore: tuple[str, ...] = ()) -> str | None:
    """None when both hold the same multiset of rows (column order free), else a description."""
    cols = [c for c in spark_pdf.columns if c not in ignore]
    missing = sorted(set(cols) ^ {c for c in ref_pdf.columns if c not in ignore})
    if missing:
        return f"column sets differ: {missing}"
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(ref_pdf, cols), key=_key)
    if len(a) != len(b):
        sa, sb = set(map(_key, a)), set(map(_key, b))
        only_a = [r for r in a if _key(r) not in sb][:3]
        only_b = [r for r in b if _key(r) not in sa][:3]
        return f"row counts differ: spark {len(a)} vs reference {len(b)}; spark only {only_a}; ref only {only_b}"
    for ra, rb in zip(a, b):
        if not all(_equal(x, y, tol) for x, y in zip(ra, rb)):
            return f"first differing row (columns {cols}): spark {ra} | ref {rb}"
    return None
