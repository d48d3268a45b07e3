"""Row-level Python logic applied through Arrow batches.

Built-in column expressions are preferred everywhere in this library; these
operators are for logic that only exists as Python. Each one hands Spark a
vectorised function over pandas batches (``pandas_udf`` / ``mapInPandas``),
so rows cross into Python a few thousand at a time, and the work stays in
the tasks that hold the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar_function(
    df: DataFrame,
    fn: Callable[..., pd.Series],
    columns: Sequence[str],
    return_type: T.DataType | str,
    name: str,
) -> DataFrame:
    """``df`` plus column ``name`` = ``fn(*columns)``, where ``fn`` maps pandas Series to a Series."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(name, udf(*[F.col(c) for c in columns]))


def filter_rows_by_function(
    df: DataFrame, predicate: Callable[..., pd.Series], columns: Sequence[str]
) -> DataFrame:
    """Rows for which ``predicate(*columns)`` (pandas Series to Boolean Series) is true."""
    udf = F.pandas_udf(predicate, T.BooleanType())
    return df.where(udf(*[F.col(c) for c in columns]))


def map_rows_to_pairs(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    columns: Sequence[str],
    key_type: str = "string",
    value_type: str = "long",
) -> DataFrame:
    """(key, value) pairs made by ``fn`` from each pandas batch of ``columns``.

    ``fn`` takes a pandas DataFrame of the named columns and returns one with
    ``key`` and ``value`` columns, any number of rows.
    """
    schema = f"key {key_type}, value {value_type}"

    def batches(it):
        for batch in it:
            yield fn(batch)

    return df.select(*columns).mapInPandas(batches, schema)


def sum_by_key(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Sum of ``value`` per ``key``; Spark adds the values per task before the shuffle."""
    return pairs.groupBy(key).agg(F.sum(value).alias(value))

