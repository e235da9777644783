"""Comparison helpers: Spark rows against DuckDB rows, with a float tolerance."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["flights", "landing_lines", "airports", "carriers", "cancel_reasons", "run_log", "extended_flights"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple(
        (x is None, str(type(x)), round(x, 3) if isinstance(x, float) else (x if x is not None else 0)) for x in row
    )


def sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(got, want, rel=1e-9):
    g, w = sorted_rows(got), sorted_rows(want)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    for rg, rw in zip(g, w):
        assert len(rg) == len(rw)
        for x, y in zip(rg, rw):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (rg, rw)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=rel), (rg, rw)
            else:
                assert x == y, (rg, rw)
