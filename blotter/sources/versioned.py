"""A Parquet table kept as numbered versions, switched atomically.

Each change writes a complete new version into its own folder
``<root>/v=<number>``. Spark marks a folder with ``_SUCCESS`` only once its
write job has committed, and readers take the highest marked version. A
write that stops half-way leaves an unmarked folder that no reader sees, so
readers always get either the old table or the new one, never a mix.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.sources.sinks import write_parquet

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def _file_system(spark: SparkSession, root: str):
    """The Hadoop file system holding ``root`` and the root as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed, ascending.

    Only the folder names and their ``_SUCCESS`` markers are listed; no data
    file is opened.
    """
    fs, path = _file_system(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:010d}"


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The latest committed version, or None when the table has none yet."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def commit_new_version(
    spark: SparkSession, root: str, table: DataFrame, write: Callable[[DataFrame, str], None] = write_parquet
) -> int:
    """Write ``table`` as the next version and return its number.

    The new version may be computed from the current one: it is written to a
    different folder, so the input files stay in place while it is read.
    ``write`` may save another format or layout than plain Parquet.
    """
    versions = committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    write(table, version_path(root, nxt))
    return nxt


def path_signature(spark: SparkSession, path: str) -> tuple:
    """(name, size, modification time) of every file under ``path``, sorted.

    Two equal signatures mean the input has not changed in between; only
    file metadata is listed.
    """
    fs, root = _file_system(spark, path)
    if not fs.exists(root):
        return ()
    files = fs.listFiles(root, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has committed (its ``_SUCCESS`` marker exists)."""
    fs, root = _file_system(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS")
    return bool(fs.exists(marker))
