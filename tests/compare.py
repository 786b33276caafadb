"""Comparison of a Spark result with a DuckDB result as multisets of rows.

Doubles are compared with a relative tolerance, because sums and logarithms may differ in
the last bits between engines; everything else must be equal. Rows are matched after
sorting on a rounded form of every value, so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb

TABLES = ("rate_series", "commodity_series", "workbooks", "sheet_rows", "rate_fetches", "price_history")


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: Sequence) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        elif isinstance(v, bool):
            key.append((2, str(v)))
        elif isinstance(v, (int, dt.date, dt.datetime)):
            key.append((3, repr(v)))
        else:
            key.append((4, repr(v)))
    return tuple(key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _rounded(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def diff_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], rel: float = 1e-9,
              limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when they match).

    Rows are first matched exactly on values rounded to nine significant digits; rows left
    over on both sides (values near a rounding boundary) are then paired in sorted order and
    compared with the relative tolerance ``rel``.
    """
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != expected {len(e)}")
    ca = Counter(_rounded(r) for r in a)
    ce = Counter(_rounded(r) for r in e)
    extra = sorted((ca - ce).elements(), key=_sort_key)
    missing = sorted((ce - ca).elements(), key=_sort_key)
    if len(extra) == len(missing) and all(_close(x, y, rel) for x, y in zip(extra, missing)):
        return problems
    problems += [f"extra: {r}" for r in extra[:limit]]
    problems += [f"missing: {r}" for r in missing[:limit]]
    return problems


def compare_with_sql(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and the rows of ``sql`` (columns matched by name)."""
    rel_result = con.sql(sql)
    expected_cols = list(rel_result.columns)
    actual_cols = list(df.columns)
    if sorted(expected_cols) != sorted(actual_cols):
        return [f"columns {actual_cols} != expected {expected_cols}"]
    expected = rel_result.fetchall()
    actual = [tuple(r[c] for c in expected_cols) for r in df.collect()]
    return diff_rows(actual, expected, rel)
