"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("bars", "holidays", "memberships", "portfolios", "allocations", "ledger_orders",
          "fund_navs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _close(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return str(pd.Timestamp(a)) == str(pd.Timestamp(b)) if _is_time(a) or _is_time(b) else a == b


def _is_time(v) -> bool:
    import datetime as dt
    return isinstance(v, (dt.date, dt.datetime, pd.Timestamp))


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False, name=None)]


def _key(row, idx):
    return tuple((x is None, str(pd.Timestamp(x)) if _is_time(x) else x) for x in (row[i] for i in idx))


def assert_same(spark_df, expected: pd.DataFrame, keys, rel=1e-7, abs_=1e-7, max_report=5):
    """Spark result equals ``expected`` as a multiset of rows, matched on ``keys``."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    idx = [cols.index(k) for k in keys]
    g.sort(key=lambda r: _key(r, idx))
    e.sort(key=lambda r: _key(r, idx))
    bad = []
    for a, b in zip(g, e):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
