"""Comparison of Spark results with DuckDB rows over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLE_NAMES = ["food", "food_nutrient", "food_portion", "food_category", "nutrient",
               "registrations", "plan_requests", "feedback", "feedback_jsonl"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k], rel, abs_) for k in a)
    return a == b


def _norm(v):
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def assert_rows_match(spark_df, duck_rows: list[tuple], duck_cols: list[str], key: list[str],
                      rel=1e-9, abs_=1e-9):
    """Compare a Spark frame with DuckDB rows by key, column by column."""
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = {tuple(_norm(r[k]) for k in key): [_norm(x) for x in r] for r in spark_df.collect()}
    idx = [duck_cols.index(k) for k in key]
    want = {tuple(_norm(r[i]) for i in idx): [_norm(x) for x in r] for r in duck_rows}
    assert len(got) == len(spark_df.collect()), "duplicate keys in result"
    assert got.keys() == want.keys(), (
        f"keys differ: only spark {list(got.keys() - want.keys())[:5]}, "
        f"only duckdb {list(want.keys() - got.keys())[:5]}")
    for k, row in got.items():
        for col, a, b in zip(duck_cols, row, want[k]):
            assert _same(a, b, rel, abs_), f"{k} {col}: spark {a!r} duckdb {b!r}"


def run_duck(con, sql: str):
    rel = con.sql(sql)
    return rel.fetchall(), rel.columns
