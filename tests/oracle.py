"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, set_arrays: bool, digits: int | None):
    if isinstance(value, (list, tuple)):
        items = [_norm(v, set_arrays, digits) for v in value]
        return tuple(sorted(items, key=repr)) if set_arrays else tuple(items)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if digits is not None else value
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    return value


def rows_of_spark(df, set_arrays=False, digits=None):
    return [tuple(_norm(v, set_arrays, digits) for v in r) for r in df.collect()]


def rows_of_sql(tables_dir, sql, set_arrays=False, digits=None):
    con = duck(tables_dir)
    return [tuple(_norm(v, set_arrays, digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, tables_dir, sql, set_arrays=False, digits=None):
    got = Counter(rows_of_spark(df, set_arrays, digits))
    want = Counter(rows_of_sql(tables_dir, sql, set_arrays, digits))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(got.values())
