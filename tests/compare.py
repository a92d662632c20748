"""Comparing a Spark result with rows stated by reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "area_exclusions",
    "food_balance",
    "fbs_chunk_lines",
    "activity_points",
    "activity_responses",
    "daily_activity",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    """A comparable form of one value: floats rounded, temporal values as text."""
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, 6) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canonical(cols: list[str], rows: list[tuple], order: list[str]) -> list[tuple]:
    idx = [cols.index(c) for c in order]
    out = [tuple(norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=repr)


def compare(spark_df, base_dir: str, sql: str) -> tuple[bool, str]:
    """True when the Spark result and the SQL rows are the same multiset (same column names)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    if sorted(s_cols) != sorted(d_cols):
        return False, f"columns differ: spark {s_cols} vs sql {d_cols}"
    a = canonical(s_cols, s_rows, s_cols)
    b = canonical(d_cols, d_rows, s_cols)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:3]
    only_sql = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {only_spark}; only sql {only_sql}"
