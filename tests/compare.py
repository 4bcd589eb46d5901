"""Helpers comparing a Spark result with an expected pandas table, order-free."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

FEEDS = ("schedule_feed", "play_feed", "team_week_stats")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else (str(v) if v is not None else "")) for v in row)


def same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns=None, rel=1e-9):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    left, right = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(left, right)):
        assert len(x) == len(y)
        for j, (u, v) in enumerate(zip(x, y)):
            name = columns[j] if columns else j
            assert same(u, v, rel), f"row {i} column {name}: {u!r} != {v!r}\n{x}\n{y}"


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())
