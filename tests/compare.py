"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal
from pathlib import Path

import duckdb

SOURCE_TABLES = ("arrivals", "arrival_sample", "temperature", "temperature_by_region", "demographics",
                 "airports", "code_label_lines")

#: Columns holding values rounded to 2 decimals, where the two engines may round a
#: binary tie differently.
ROUNDED = {"pct", "share", "pct_of_class", "minors_pct", "over65_pct", "expired_pct", "open_pct",
           "matched_pct", "average_temperature", "average_temperature_uncertainty",
           "mean_temperature", "median_age", "average_household_size", "perc"}


def duckdb_result(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = Path(source_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in row)


def _close(a, b, col: str, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        tol = max(rel * max(abs(a), abs(b)), 1e-9)
        if col in ROUNDED:
            tol = max(tol, 0.0100001)
        return abs(a - b) <= tol
    if isinstance(a, int) and isinstance(b, int) and rel > 1e-6:
        return abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def assert_same(spark_df, source_dir: str, sql: str, rel: float = 1e-9, approx_cols=()):
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duckdb_result(source_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    approx = {cols.index(c) for c in approx_cols}
    exact = [i for i in range(len(cols)) if i not in approx]
    key = lambda r: _key(tuple(r[i] for i in exact))
    got.sort(key=key)
    expected.sort(key=key)
    for g, e in zip(got, expected):
        for i, c in enumerate(cols):
            r = rel if i not in approx else 0.05
            assert _close(g[i], e[i], c, r), (c, g, e)
