"""Row-level comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def data_dir(scale: str) -> str:
    """A test-data folder (sf0.001, sf0.01, sf0.1, odd) under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, base_dir: str, columns: list[str] | None = None):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    con = duck(base_dir)
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    if columns:
        assert df.columns == columns, (df.columns, columns)
    assert [c.lower() for c in df.columns] == [c.lower() for c in ref_cols], (df.columns, ref_cols)
    got, want = normalise(spark_rows(df)), normalise(ref_rows)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}\n"
                             f"only in spark: {extra}\nonly in sql: {missing}")


def schema_of(df) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
