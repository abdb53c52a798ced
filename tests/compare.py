"""Helpers to compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["trades", "bar_downloads", "kline_polls", "fng_responses", "daily_prices",
          "fear_greed", "market_snapshots", "daily_history"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _round_key(row, places=6):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, "f", round(x, places)))
        else:
            out.append((x is None, str(type(x)), "" if x is None else x))
    return tuple(out)


def diff(spark_df, con, sql, rel=1e-9, abs_=1e-9, columns=True):
    """Return a description of the first difference, or None when equal."""
    got_cols = spark_df.columns
    rel_ = con.execute(sql)
    want_cols = [d[0] for d in rel_.description]
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    if columns and got_cols != want_cols:
        return f"columns differ: {got_cols} vs {want_cols}"
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=_round_key)
    want.sort(key=_round_key)
    for g, w in zip(got, want):
        if not _close(g, w, rel, abs_):
            return f"row differs:\n spark {g}\n sql   {w}"
    return None
