"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["edi_txn", "txn_mirror", "txn_stats", "trading_partners", "partner_ids", "doc_codes",
          "saved_models"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over views of the stored tables: (column names, rows)."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_python(rows: list[tuple]) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(r):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in r)


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-6):
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
