"""Shared test helpers: DuckDB comparison and small-table construction."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

from tradewind.model import LOAD_ORDER

TABLES = [t.name for t in LOAD_ORDER]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        p = Path(data_dir) / f"{name}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 4) if isinstance(v, float) else (v if v is not None else 0))
                 for v in row)


def _same(g, w) -> bool:
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def assert_same(spark_df, duck_rows, ordered: bool):
    got = norm_rows(spark_df.collect())
    want = norm_rows(duck_rows)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)
