"""Compare a Spark job's rows with a DuckDB reference query over the same exports."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference query lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()), key=repr)


def compare(df, con, sql, columns=None):
    """Return (ok, message) for a multiset comparison of the two results."""
    columns = columns or df.columns
    a = rows_of_spark(df, columns)
    b = rows_of_duck(con, sql, columns)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return False, f"spark {len(a)} rows, reference {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
