"""Upsert of report updates into a table holding one current row per report number.

The current table keeps the 28 raw columns plus ``source``, the extract the
row came from. A merge takes, per ``dr_no``, the best candidate among the
current row and the update rows: update rows win over older-extract rows,
and within the same extract the latest filing date wins (unreadable dates
count as earliest). Remaining ties are broken by the full row, so the pick is
deterministic and re-applying the same updates changes nothing.

The pick is one ``max`` over a struct per ``dr_no``. A merge into the saved table
deals the rows out once, by report number, for the pick and for writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.dates import parse_report_date
from blotter.schemas import RAW_REPORT_COLUMNS, RAW_REPORT_SCHEMA
from blotter.sources.split_table import read_split, update_split

# Extract labels and their precedence in a merge (higher wins).
SOURCE_PRECEDENCE = {"hist": 0, "recent": 1}

CURRENT_SCHEMA = T.StructType([*RAW_REPORT_SCHEMA.fields, T.StructField("source", T.StringType())])

# Filing date given to rows whose date text does not parse.
EARLIEST_FILED = "0001-01-01"


def tag_source(raw: DataFrame, source: str) -> DataFrame:
    """Raw rows labelled with the extract they came from."""
    if source not in SOURCE_PRECEDENCE:
        raise ValueError(f"unknown source {source!r}")
    return raw.select(*RAW_REPORT_COLUMNS, F.lit(source).alias("source"))


def latest_version_per_report(candidates: DataFrame, *kept: str) -> DataFrame:
    """One row per ``dr_no``: highest source precedence, then latest filing date.

    Columns named in ``kept`` follow from the report number and stay.
    """
    precedence = F.lit(0)
    for name, rank in SOURCE_PRECEDENCE.items():
        precedence = F.when(F.col("source") == name, F.lit(rank)).otherwise(precedence)
    filed = F.coalesce(parse_report_date(F.col("date_rptd")), F.lit(EARLIEST_FILED).cast("date"))
    others = [c for c in RAW_REPORT_COLUMNS if c != "dr_no"]
    best = candidates.groupBy(*kept, "dr_no").agg(
        F.max(F.struct(precedence.alias("_p"), filed.alias("_d"), *others, "source")).alias("_b")
    )
    return best.select(*kept, "dr_no", *[F.col(f"_b.{c}").alias(c) for c in [*others, "source"]]).select(
        *CURRENT_SCHEMA.fieldNames(), *kept
    )


def upsert(current: DataFrame | None, updates: DataFrame, source: str) -> DataFrame:
    """The current table after applying raw ``updates`` from extract ``source``."""
    tagged = tag_source(updates, source)
    candidates = tagged if current is None else current.unionByName(tagged)
    return latest_version_per_report(candidates)


def merge_into_table(spark: SparkSession, root: str, updates: DataFrame, source: str) -> DataFrame:
    """Merge raw ``updates`` into the table at ``root`` and return it.

    The table is split by report number. Only the parts that hold an updated
    report are written anew; a stopped merge leaves the table as it was (see
    ``blotter.sources.split_table``).
    """
    update_split(tag_source(updates, source), root, "dr_no", CURRENT_SCHEMA, latest_version_per_report)
    return read_split(spark, root, CURRENT_SCHEMA)
