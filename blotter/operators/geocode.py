"""Reverse geocoding: exact coordinate matches against a text lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import DEFAULT_BROADCAST_ROWS, join_with_strategy


def numeric_geocodes(geocodes: DataFrame) -> DataFrame:
    """Lookup rows whose lat and lon text read as numbers, as doubles.

    '34.05' and '34.05000' become the same point; text that is not a number
    (empty, 'n/a') drops the row, so it can match nothing. Repeated rows and
    points with two ZIPs stay as they are.
    """
    return geocodes.select(
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("zipcode"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def attach_zip(
    points: DataFrame,
    geocodes: DataFrame,
    strategy: str = "broadcast",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join of points (double ``lat``, ``lon``) to the lookup, adding ``zipcode``.

    Every matching lookup row gives one output row; unmatched points drop.
    By default the lookup is broadcast when it is within the row bound and
    shuffled otherwise.
    """
    return join_with_strategy(
        points, numeric_geocodes(geocodes), ["lat", "lon"], "inner", strategy, max_broadcast_rows
    )
