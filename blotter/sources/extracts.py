"""From raw report extracts to the de-duplicated incidents table.

The two extracts overlap: the recent one repeats some rows of the older one,
and each repeats some of its own rows. Incidents are the distinct rows of
both, judged on all 28 raw columns before any parsing, so two rows that
differ only in the clock part of a date text both stay. Dates are parsed
only after de-duplication.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_date
from blotter.schemas import DATE_COLUMNS, RAW_REPORT_SCHEMA, REPORT_DATE_FORMAT
from blotter.sources.csv_records import read_csv_records


def read_extract(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with the declared 28-column schema.

    ``fmt`` is ``parquet`` (columns matched by name) or ``csv`` (a header
    line, columns matched by position, empty text read as NULL). Any
    Hadoop-compatible URI works.
    """
    reader = spark.read.schema(RAW_REPORT_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(*([path] if isinstance(path, str) else path))
    if fmt == "csv":
        return read_csv_records(spark, path, RAW_REPORT_SCHEMA)
    raise ValueError(f"unsupported extract format: {fmt}")


def union_extracts(*extracts: DataFrame, by_name: bool = False) -> DataFrame:
    """Concatenate extracts, keeping repeats.

    By default columns align by position under the first extract's names and
    types; ``by_name=True`` aligns them by name instead.
    """
    if not extracts:
        raise ValueError("need at least one extract")
    first, rest = extracts[0], extracts[1:]
    out = first
    for other in rest:
        if by_name:
            out = out.unionByName(other)
        else:
            if len(other.columns) != len(first.columns):
                raise ValueError("extracts differ in their number of columns")
            aligned = other.select(
                *[
                    F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                    for src, field in zip(other.columns, first.schema.fields)
                ]
            )
            out = out.union(aligned)
    return out


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep rows equal in every column once; NULLs compare equal.

    Few reports repeat, so the rows are dealt out first and compared then.
    Comparing them before the shuffle as well would hold nearly all rows of a
    large file split in memory, spill them, and shuffle them all the same.
    """
    return reports.repartition(*reports.columns).dropDuplicates()


def parse_report_dates(
    reports: DataFrame,
    columns: Iterable[str] = DATE_COLUMNS,
    fmt: str = REPORT_DATE_FORMAT,
    strict: bool = False,
) -> DataFrame:
    """Replace timestamp-text columns in place by their dates (bad text to NULL)."""
    return reports.withColumns({c: parse_report_date(F.col(c), fmt, strict) for c in columns})


def incidents_from_extracts(*extracts: DataFrame, strict: bool = False) -> DataFrame:
    """The incidents table: union, de-duplicate on raw text, then parse dates."""
    return parse_report_dates(deduplicate_reports(union_extracts(*extracts)), strict=strict)


def load_incidents(
    spark: SparkSession, hist_path: str, recent_path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read both extracts and build the incidents table from them."""
    return incidents_from_extracts(
        read_extract(spark, hist_path, fmt), read_extract(spark, recent_path, fmt)
    )
