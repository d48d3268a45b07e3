"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, tables_dir: str, places: int = 6, ordered: bool = False):
    """The Spark result and the DuckDB statement give the same rows and columns."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v, places) for v in r) for r in got] == [
            tuple(_norm(v, places) for v in r) for r in expected
        ]
    a, b = normalise(got, places), normalise(expected, places)
    if a != b:
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"rows differ: missing {missing} extra {extra}")
