"""Comparing a Spark result with a DuckDB result row by row, as plain Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["raw_tracks", "tracks", "series", "series_types", "cells", "exposure", "regions", "asset_pixels",
          "cell_codes", "analyses", "manifests"]


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Spark and DuckDB values in one shape: lists, tuples for structs, floats, naive datetimes."""
    if isinstance(v, Row):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (2, 0)
        return (3, round(float(v), 5))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_key(x) for x in v))
    return (5, str(v))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_plain(x) for x in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_plain(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
                     tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, floats within a relative tolerance."""
    lcols, lrows = left
    rcols, rrows = right
    assert sorted(lcols) == sorted(rcols), (lcols, rcols)
    order = [rcols.index(c) for c in lcols]
    rrows = [tuple(r[i] for i in order) for r in rrows]
    lrows = sorted(lrows, key=lambda r: tuple(_key(x) for x in r))
    rrows = sorted(rrows, key=lambda r: tuple(_key(x) for x in r))
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} duckdb {len(rrows)}"
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"row {i} differs:\n spark  {a}\n duckdb {b}"
