"""A table split by key, of which an update rewrites only the parts it touches.

Each part is a folder of Parquet files that never changes. A small versioned
list says which folder now stands for which part. An update writes new folders
for its own parts and then commits a new list, so readers see all of the update
or none of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.versioned import commit_new_version, read_current

PARTS = 64
LISTED = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("path", T.StringType())])


def part_of(key: str, parts: int = PARTS) -> Column:
    """The part that holds the rows of a key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def current_parts(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each part that has rows; at most one entry per part."""
    listed = read_current(spark, f"{root}/parts", LISTED)
    return {} if listed is None else {r.part: r.path for r in listed.collect()}


def read_split(spark: SparkSession, root: str, schema: T.StructType, parts: set[int] | None = None) -> DataFrame:
    """The table's rows, or those of some parts; none before the first update."""
    paths = [path for part, path in sorted(current_parts(spark, root).items()) if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def update_split(
    updates: DataFrame, root: str, key: str, schema: T.StructType, merge: Callable[[DataFrame, str], DataFrame], parts: int = PARTS
) -> set[int]:
    """Replace the parts that ``updates`` touch by their rows merged with the updates; return them.

    ``merge(rows, part)`` must give rows of ``schema`` and the column named
    ``part``, and look only at rows that agree in that column and the key. A table
    has one writer at a time, and keeps its number of ``parts``.
    """
    spark = updates.sparkSession
    touched = {r.part for r in updates.select(part_of(key, parts).alias("part")).distinct().collect()}
    if not touched:
        return touched
    rows = read_split(spark, root, schema, touched).unionByName(updates).withColumn("_part", part_of(key, parts))
    # Dealt out once, for the merge and the files alike: a task gets all rows of its keys, from one part or a few.
    merged = merge(rows.repartitionByRange("_part", key), "_part")
    folder = f"{root}/data/{uuid.uuid4().hex}"
    merged.write.partitionBy("_part").parquet(folder)
    listed = current_parts(spark, root) | {part: f"{folder}/_part={part}" for part in touched}
    commit_new_version(spark, f"{root}/parts", spark.createDataFrame(sorted(listed.items()), LISTED).coalesce(1))
    return touched
