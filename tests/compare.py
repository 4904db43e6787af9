"""Comparison of a Spark result with a DuckDB result, up to row order and float rounding."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import os

import pytest

TABLES = ["cartera", "cartera_previa", "entregas", "novedades", "oficinas", "productos", "tipos_cartera", "customer"]


def data_root() -> str:
    """The folder holding sf0.01 and odd, from TEST_DATA_DIR; the test is skipped when unset."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    return v


def rows_of(records, columns, digits: int = 6):
    return sorted(
        ((tuple(_norm(r[c], digits) for c in columns), tuple(_norm(r[c], 15) for c in columns)) for r in records),
        key=lambda pair: repr(pair[0]),
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (floats equal to a relative 1e-9) and column names."""
    columns = spark_df.columns
    left = rows_of([r.asDict(recursive=False) for r in spark_df.collect()], columns)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    if names != columns:
        return False, f"columns differ: spark={columns} duckdb={names}"
    right = rows_of([dict(zip(names, r)) for r in rel.fetchall()], columns)
    if len(left) == len(right) and all(_close(a[1], b[1]) for a, b in zip(left, right)):
        return True, f"{len(left)} rows"
    keys_l = {a[0] for a in left}
    keys_r = {b[0] for b in right}
    only_l = [a[1] for a in left if a[0] not in keys_r][:3]
    only_r = [b[1] for b in right if b[0] not in keys_l][:3]
    if not only_l and not only_r:
        bad = [(a[1], b[1]) for a, b in zip(left, right) if not _close(a[1], b[1])][:2]
        return False, f"values differ: {bad}"
    return False, f"spark={len(left)} duckdb={len(right)}; only spark: {only_l}; only duckdb: {only_r}"
