"""Places in a total order over a whole table, which no single task has to see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import saved

PART_BITS = 33  # a place is the part's number, then the row's number in it


def in_order(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` saved in ascending ``order``, with ``place`` ascending likewise.

    The rows are cut into sorted parts of near equal size, so also the rows of
    one frequent value are dealt out as far as later columns tell them apart.
    """
    cut = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(cut.withColumn("place", F.monotonically_increasing_id()), name)


def part_of(place: Column | str) -> Column:
    """The number of the sorted part that a place lies in."""
    return F.shiftright(place, PART_BITS).cast("int")


def with_earlier_total(parts: DataFrame, value: str, name: str = "before") -> DataFrame:
    """Adds the sum of ``value`` over all parts before each; takes one row for each ``part``."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)))
