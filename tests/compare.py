"""Helpers for comparing a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalised_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Same columns and the same multiset of rows (order ignored)."""
    expected = con.execute(sql)
    exp_cols = [d[0] for d in expected.description]
    exp_rows = normalised_rows(expected.fetchall())
    got_rows = normalised_rows(spark_df.collect())
    if list(spark_df.columns) != exp_cols:
        return False, f"columns {spark_df.columns} != {exp_cols}"
    if got_rows != exp_rows:
        missing = [r for r in exp_rows if r not in got_rows][:3]
        extra = [r for r in got_rows if r not in exp_rows][:3]
        return False, f"{len(got_rows)} rows vs {len(exp_rows)}; missing {missing}; extra {extra}"
    return True, f"{len(got_rows)} rows"
