"""Equi-joins with an explicit physical strategy and guarded broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Join strategies and the Spark hint each one places on the right side.
JOIN_STRATEGIES: dict[str, str | None] = {
    "auto": None,
    "broadcast": "broadcast",
    "shuffle_hash": "shuffle_hash",
    "sort_merge": "merge",
    "nested_loop": "shuffle_replicate_nl",
}

# Default row bound for broadcasting a lookup side. Lookup rows here are a
# few short columns, so this bound keeps a broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the side is large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within the bound.

    Beyond the bound the frame is returned unhinted, so Spark plans a
    shuffle join (sort-merge, or a skew-split join under adaptive execution).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    how: str = "inner",
    strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``left.join(right, on, how)`` under a chosen physical strategy.

    Strategies: ``auto`` (Spark decides), ``broadcast`` (right side copied
    to every executor, only after its size is checked), ``shuffle_hash``,
    ``sort_merge`` and ``nested_loop`` (every pair of partitions compared;
    its cost is the product of the sides, so keep it for small inputs). All
    strategies return the same rows.
    """
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {sorted(JOIN_STRATEGIES)}")
    if strategy == "broadcast":
        right = broadcast_if_small(right, max_broadcast_rows)
    elif JOIN_STRATEGIES[strategy] is not None:
        right = right.hint(JOIN_STRATEGIES[strategy])
    return left.join(right, on=on, how=how)


def semi_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    strategy: str = "auto",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left rows with at least one match on ``on``; a left row is never multiplied."""
    keys = [on] if isinstance(on, str) else list(on)
    return join_with_strategy(
        left, right.select(*keys), keys, "left_semi", strategy, max_broadcast_rows
    )
