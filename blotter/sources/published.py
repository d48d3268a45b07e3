"""Results kept at a fixed place, replaced only by a complete new result.

A small report is one file. The new file is written to a folder of its own
first and then renamed over the old one in one step, so a reader finds the old
report or the new one, and a stopped run leaves the old one. Tables of many
files are kept as versions instead (see ``blotter.sources.versioned``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.sinks import write_single_csv, write_text_lines


def publish_csv(report: DataFrame, path: str) -> None:
    """Replace the file ``path`` by ``report`` as CSV with a header."""
    publish_file(report.sparkSession, path, lambda folder: write_single_csv(report, folder))


def publish_lines(report: DataFrame, path: str) -> None:
    """Replace the file ``path`` by the lines of a one-column ``report``."""
    publish_file(report.sparkSession, path, lambda folder: write_text_lines(report, folder))


def publish_file(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder with one part file, then move that file to ``path``.

    The folder lies beside ``path`` under a name that Spark's readers skip, and
    is removed afterwards; one that a stopped run left behind stays.
    """
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    folder = hadoop.Path(target.getParent(), f"_new-{target.getName()}-{uuid.uuid4().hex}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = target.getFileSystem(conf)
    try:
        write(folder.toString())
        parts = [s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise ValueError(f"a published report must be one file, not {len(parts)}")
        rename = getattr(hadoop, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        target = files.makeQualified(target)
        hadoop.FileContext.getFileContext(target.toUri(), conf).rename(parts[0], target, options)
    finally:
        files.delete(folder, True)
