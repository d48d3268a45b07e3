"""Report sinks. Every sink takes a save mode, overwrite by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None
) -> None:
    """Write Parquet, replacing earlier contents by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


_CSV_TEXT_OPTIONS = {
    # Keep leading and trailing blanks of text values (such as 'STREET ').
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


# A CSV file whose text may hold line breaks is read by one task, so files stay small.
ROWS_PER_CSV_FILE = 200_000


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, rows_per_file: int = ROWS_PER_CSV_FILE
) -> None:
    """Write CSV with a header, at least one part file per partition; 0 rows per file set no limit."""
    df.write.mode(mode).options(header=header, maxRecordsPerFile=rows_per_file, **_CSV_TEXT_OPTIONS).csv(path)


def write_single_csv(
    df: DataFrame, path: str, mode: str = "overwrite", header: bool = True
) -> None:
    """Write a small, ordered report as one CSV part file.

    ``coalesce(1)`` keeps the sort order of a sorted report in one file; use
    it for reports whose size does not grow with the data.
    """
    write_csv(df.coalesce(1), path, mode, header, rows_per_file=0)


def write_text_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-string-column table as text lines in one part file."""
    if len(df.columns) != 1:
        raise ValueError("a text sink takes exactly one string column")
    df.coalesce(1).write.mode(mode).text(path)


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by these sinks with a declared schema."""
    return spark.read.schema(schema).options(header=True, multiLine=True, **_CSV_TEXT_OPTIONS).csv(path)
