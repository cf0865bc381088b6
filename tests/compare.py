"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan", None)
        return ("num", float(v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(t, tuple) for t in v):
            return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v)))
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("str", str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] in ("list", "map"):
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    s_cols, s_rows = rows_of_spark(df)
    con = duckdb_over(data_dir)
    d_cols, d_rows = rows_of_duckdb(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    key = lambda r: tuple((t[0], "" if t[1] is None else (round(t[1], 6) if t[0] == "num" else str(t[1]))) for t in r)
    s_sorted, d_sorted = sorted(s_rows, key=key), sorted(d_rows, key=key)
    for a, b in zip(s_sorted, d_sorted):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs: {a} vs {b}"
    return len(s_rows)
