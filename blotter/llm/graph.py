"""Connected components of a link table, without gathering any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id per linked id, as rows ``(id, component)``.

    Alternates the large-star and small-star steps: every id hands its
    neighbours to the smallest id it knows, which takes a logarithmic number
    of rounds also for long chains. Each round is two joins and two partial
    minima, so a hub with many neighbours never meets in one task. Links to
    itself or to NULL are ignored; ids without links are not returned.
    """
    pairs = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    stars = saved(pairs.distinct(), "links")
    while not _finished(stars):
        stars = saved(_small_star(_large_star(stars)).distinct(), "links")
    return stars.select(F.col("child").alias("id"), F.col("parent").alias("component")).union(
        stars.select("parent", "parent").distinct()
    )


def _finished(stars: DataFrame) -> bool:
    """True when each child has one parent and no parent is a child."""
    roles = stars.select(F.col("child").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        stars.select("parent", F.lit(0), F.lit(1))
    )
    open_ids = roles.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return open_ids.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    """Every id links its larger neighbours to the smallest id around it."""
    around = stars.select(F.col("child").alias("id"), F.col("parent").alias("near")).unionAll(
        stars.select("parent", "child")
    )
    low = around.groupBy("id").agg(F.min("near").alias("low"))
    return (
        around.join(low, "id")
        .where("near > id")
        .select(F.col("near").alias("child"), F.least("low", "id").alias("parent"))
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Every id links itself and its smaller neighbours to the smallest of them."""
    low = stars.groupBy("child").agg(F.min("parent").alias("low"))
    handed = stars.join(low, "child").select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    return handed.where("child != parent").unionAll(low)
