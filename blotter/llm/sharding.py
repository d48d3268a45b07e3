"""A uniform shuffle into shards of exact size.

The rows are dealt in three steps. First the number of rows that each cell
(a stable slice of the input) sends to each shard is drawn: the matrix of a
random permutation is multivariate hypergeometric, so drawing it row by row
gives exactly the sizes asked for. Then each cell permutes its rows and cuts
them by its row of the matrix. After the exchange, each shard permutes what it
received. No step needs more than one cell of rows in a task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import saved, small_table

ROWS_PER_CELL = 250_000
LEAST_CELLS = 48


def shuffle_into_shards(
    rows: DataFrame,
    key: str,
    shards: int,
    seed: int = 0,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """``rows`` in a random order, cut into ``shards`` shards of equal size.

    Returns ``row`` (a struct of all input columns, so no name can clash),
    ``shard`` from 0 and ``slot``, the gapless position in the shard. Shard
    sizes differ by one row at most. The same rows, key and seed always give
    the same result, also when tasks run again. Rows may have a NULL key and
    may repeat; copies are dealt like any other row. A table without rows
    gives no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    content = F.xxhash64(F.to_json(F.struct("*")))
    dealt = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), F.col(key), content).alias("_order"),
    )
    total = rows.count()
    cells = max(LEAST_CELLS, math.ceil(total / rows_per_cell))
    dealt = dealt.withColumn("_cell", F.pmod(F.xxhash64("_order", F.lit(1)), F.lit(cells)).cast("int"))
    sizes = {r["_cell"]: r["count"] for r in dealt.groupBy("_cell").count().collect()}
    matrix = communication_matrix([sizes.get(c, 0) for c in range(cells)], shards, seed)
    cuts = small_table(
        rows.sparkSession,
        [(c, np.cumsum(sent).tolist()) for c, sent in enumerate(matrix)],
        "_cell int, _cuts array<long>",
    )

    place = F.row_number().over(Window.partitionBy("_cell").orderBy("_order"))
    parts = math.ceil(total / shards / rows_per_cell) + 3
    sent = (
        dealt.withColumn("_place", place)
        .join(cuts, "_cell")
        .select(
            "row",
            F.size(F.filter("_cuts", lambda upto: upto < F.col("_place"))).alias("shard"),
            F.xxhash64("_order", F.lit(2)).alias("_order"),
        )
        .withColumn("_part", F.pmod(F.xxhash64("_order", F.lit(3)), F.lit(parts)).cast("int"))
    )
    sent = saved(sent, "dealt-rows")
    before = (
        sent.groupBy("shard", "_part")
        .count()
        .withColumn(
            "_before",
            F.sum("count").over(Window.partitionBy("shard").orderBy("_part")) - F.col("count"),
        )
        .drop("count")
    )
    inside = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_order")) - 1
    return (
        sent.withColumn("_inside", inside)
        .join(F.broadcast(before), ["shard", "_part"])  # one row per cell of rows at most
        .select("row", "shard", (F.col("_before") + F.col("_inside")).alias("slot"))
    )


def communication_matrix(cell_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each cell sends to each shard under a uniform permutation."""
    rng = np.random.default_rng(seed)
    total = sum(cell_rows)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[: total % shards] += 1
    matrix = np.zeros((len(cell_rows), shards), dtype=np.int64)
    for cell, left in enumerate(cell_rows):
        free = int(room.sum())
        for shard in range(shards):
            free -= int(room[shard])
            matrix[cell, shard] = drawn = hypergeometric(rng, int(room[shard]), free, left)
            left -= drawn
        room -= matrix[cell]
    return matrix


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` taken from ``good + bad``, for totals of any size.

    Inverts the distribution function over a window of twelve standard
    deviations around the mean, outside which double precision sees nothing.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = math.sqrt(mean * (bad / total) * (total - draws) / max(1, total - 1)) * 12 + 20
    low, high = max(low, math.floor(mean - spread)), min(high, math.ceil(mean + spread))
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - x) + np.log(draws - x) - np.log(x + 1) - np.log(bad - draws + x + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], side="right"))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Save a shuffled table as one folder per shard, rows in slot order."""
    (
        shuffled.repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
