"""Running reference SQL in DuckDB and comparing results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from martspark.sources.raw import RAW_TABLES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the raw tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    try:
        for table in RAW_TABLES:
            con.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        rel = con.sql(sql)
        return list(rel.columns), rel.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, ref_rows) -> None:
    """Spark and reference rows hold the same values, as multisets."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: {a} vs {b}"
        assert all(_same(x, y) for x, y in zip(a, b)), f"row {i}: {a} vs {b}"
