"""Ranking, top-k and bottom-k with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    rank_col: str = "row_num",
) -> DataFrame:
    """Number rows from 1 inside each partition in the given order.

    Ties get different numbers, so ``order_by`` should end in a unique
    tie-break for results that do not depend on the plan.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order_by))
    return df.withColumn(rank_col, F.row_number().over(w))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str = "row_num",
) -> DataFrame:
    """At most ``n`` rows per group, with their rank.

    Comparing the row number with a literal lets Spark insert a group limit
    before the shuffle, so a huge group is cut to ``n`` rows per map task.
    """
    return rank_within(df, partition_by, order_by, rank_col).where(F.col(rank_col) <= F.lit(n))


def top_k(df: DataFrame, order_by: Sequence[str | Column], k: int) -> DataFrame:
    """The first ``k`` rows in the given order (a partial top-k per task, then a merge)."""
    return df.orderBy(*_cols(order_by)).limit(k)


def bottom_k(
    df: DataFrame, measure: str, k: int, tie_break: Sequence[str] = ()
) -> DataFrame:
    """The ``k`` rows with the smallest non-NULL measure."""
    return top_k(
        df.where(F.col(measure).isNotNull()),
        [F.col(measure).asc(), *[F.col(t).asc() for t in tie_break]],
        k,
    )


def union_extremes(
    df: DataFrame,
    measure: str,
    k: int,
    tie_break: Sequence[str] = (),
    side_col: str = "side",
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` largest and ``k`` smallest non-NULL measures as one table.

    Rows carry ``side`` ('high' or 'low') and their ``rank`` on that side. A
    row among both the largest and the smallest appears once per side.
    """
    valid = df.where(F.col(measure).isNotNull())
    ties = [F.col(t).asc() for t in tie_break]
    high_order = [F.col(measure).desc(), *ties]
    low_order = [F.col(measure).asc(), *ties]
    high = top_k(valid, high_order, k)
    low = top_k(valid, low_order, k)
    w_high = Window.orderBy(*high_order)
    w_low = Window.orderBy(*low_order)
    return high.select(
        F.lit("high").alias(side_col), F.row_number().over(w_high).alias(rank_col), "*"
    ).unionByName(
        low.select(F.lit("low").alias(side_col), F.row_number().over(w_low).alias(rank_col), "*")
    )
