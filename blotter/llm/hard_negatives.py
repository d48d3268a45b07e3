"""Hard negatives: rows of another label that score almost like an anchor's own kind.

Vectors are compared by the inner product of whole numbers, so ranks are exact.
An inverted multi-index keeps a search from comparing all pairs. Each half of a
vector has a codebook of its own, and a pair of codes is a cell. The score of a
code, plus what its farthest vector can add, bounds that half; the sum of both
halves bounds the cell. A heap over the two sorted halves gives the cells by
falling bound, and an anchor's search ends where no cell left can hold a row
for any of its windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import saved, small_table

CODES = 32  # in each half
SAMPLE_ROWS = 20_000  # that the codebooks are fitted on
FIRST_ROWS = 5_000  # compared first, to learn what score a row must reach
PACKET_ROWS = 4_096
ASKS_PER_TASK = 20_000
ASKS_AT_ONCE = 256
LOWEST, HIGHEST = -(2**62), 2**62
FOUND = "anchor long, nth int, key long, id long, score long"


def hard_negatives(
    embeddings: DataFrame,
    anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its ``positives``.

    Components count as ``floor(scale * x)``. Positives are the other rows of the
    anchor's label with the highest scores. Negatives have another label and a
    score between ``percent`` of the positive's. Ties go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without an id or a
    whole-number label, and vectors that are NULL, empty or hold a NULL or
    non-finite component, take no part. A shorter vector counts as if zeros
    followed. Rows that repeat an id are rows of their own.
    """
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above all
    rows = embeddings.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable)
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = saved(rows.withColumn("vector", whole).withColumn("key", F.monotonically_increasing_id()), "whole-vectors")
    index, packets = build_index(rows)

    anchors = rows.where("is_anchor").select(F.col("key").alias("anchor"), F.col("id").alias("anchor_id"), "label", "vector")
    anywhere = anchors.select("anchor", "label", "vector", F.array(F.lit(LOWEST)).alias("low"), F.array(F.lit(HIGHEST)).alias("high"))
    alike = _search(index, packets, anywhere, positives, same_label=True)
    low, high = percent
    windows = saved(
        alike.select(
            "anchor",
            F.col("rank").alias("positive"),
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            (-F.floor(-F.col("score") * low / 100)).alias("low"),
            F.floor(F.col("score") * high / 100).alias("high"),
        ).where("low <= high"),
        "score-windows",
    )
    each = F.array_sort(F.collect_list(F.struct("positive", "low", "high")))
    asked = windows.groupBy("anchor").agg(each.alias("each"))
    asked = anchors.join(asked, "anchor").select("anchor", "label", "vector", "each.positive", "each.low", "each.high")
    unlike = _search(index, packets, asked, negatives, same_label=False)
    numbered = asked.select("anchor", F.posexplode("positive").alias("nth", "positive"))
    return (
        unlike.join(numbered, ["anchor", "nth"])
        .join(windows.drop("low", "high"), ["anchor", "positive"])
        .join(anchors.select("anchor", "anchor_id"), "anchor")
        .select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
    )


@dataclass
class MultiIndex:
    """Two codebooks with the radius of each code, and which packets hold each cell."""

    centres: list[np.ndarray]
    radii: list[np.ndarray]
    rows: np.ndarray
    first_packet: np.ndarray
    slices: np.ndarray

    def halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        cut = self.centres[0].shape[1]
        return [vectors[:, :cut], vectors[:, cut:]]

    def cells(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Cells with the highest score that a row in them can have, by falling bound."""
        bounds, orders = [], []
        for half, centres, radii in zip(self.halves(query[None, :]), self.centres, self.radii, strict=True):
            bound = half[0] @ centres.T + np.linalg.norm(half) * radii
            orders.append(np.argsort(-bound, kind="stable"))
            bounds.append(bound[orders[-1]].tolist())
        (left, right), codes = bounds, len(self.centres[1])
        heap = [(-(left[0] + right[0]), 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            yield int(orders[0][i] * codes + orders[1][j]), -bound
            if j + 1 < len(right):
                heappush(heap, (-(left[i] + right[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(left):
                heappush(heap, (-(left[i + 1] + right[0]), i + 1, 0))


def build_index(rows: DataFrame) -> tuple[MultiIndex, DataFrame]:
    """The index, and ``rows`` with their cell, dealt into packets of bounded size.

    The codebooks are fitted on ``SAMPLE_ROWS`` rows at most, picked by a hash;
    every row is assigned. Small neighbouring cells share a packet, a large cell
    is cut into several.
    """
    width = max(2, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("vector").toArrow()
    vectors = _matrix(sample["vector"], width)
    centres = [fit_codebook(half, CODES) for half in (vectors[:, : width // 2], vectors[:, width // 2 :])]
    none = np.zeros(0)
    index = MultiIndex(centres, [none, none], none, none, none)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_nearest(h, c) for h, c in zip(index.halves(_matrix(batch["vector"], width)), centres, strict=True)]
            (i, far_i), (j, far_j) = found
            columns = {"cell": i * len(centres[1]) + j, "far_i": far_i, "far_j": far_j}
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, columns.values())], [*batch.schema.names, *columns]
            )

    picked = rows.select("key", "id", "label", "vector")
    schema = "key long, id long, label long, vector array<double>, cell long, far_i double, far_j double"
    assigned = saved(picked.mapInArrow(assign, schema), "cell-rows")
    sizes = np.zeros(len(centres[0]) * len(centres[1]), dtype=np.int64)
    radii = [np.zeros(len(c)) for c in centres]
    for cell, n, far_i, far_j in assigned.groupBy("cell").agg(F.count("*"), F.max("far_i"), F.max("far_j")).collect():
        sizes[cell] = n
        for half, code, far in ((0, cell // len(centres[1]), far_i), (1, cell % len(centres[1]), far_j)):
            radii[half][code] = max(radii[half][code], far)
    first, slices = np.zeros_like(sizes), np.ones_like(sizes)
    packet, filled = 0, 0
    for cell, n in enumerate(sizes.tolist()):
        if filled and filled + n > PACKET_ROWS:
            packet, filled = packet + 1, 0
        first[cell], slices[cell] = packet, max(1, math.ceil(n / PACKET_ROWS))
        packet, filled = packet + int(slices[cell]) - 1, filled + n
    index = MultiIndex(centres, radii, sizes, first, slices)
    places = [(c, int(first[c]), int(slices[c])) for c in np.nonzero(sizes)[0].tolist()]
    dealt = assigned.join(small_table(rows.sparkSession, places, "cell long, first long, slices long"), "cell")
    packet = F.col("first") + F.pmod(F.xxhash64("key"), F.col("slices"))
    return index, saved(dealt.select(packet.alias("packet"), "cell", "key", "id", "label", "vector"), "packets")


def fit_codebook(vectors: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows; one zero code without any."""
    distinct = np.unique(vectors, axis=0)
    if not len(distinct):
        return np.zeros((1, vectors.shape[1]))
    centres = distinct[np.linspace(0, len(distinct) - 1, min(codes, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest, _ = _nearest(vectors, centres)
        for code in np.unique(nearest):
            centres[code] = vectors[nearest == code].mean(axis=0)
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest centre of each vector and a little more than the distance to it."""
    code = np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
    return code, np.linalg.norm(vectors - centres[code], axis=1) * (1 + 1e-9)


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, zeros after the end of shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(index: MultiIndex, packets: DataFrame, asked: DataFrame, most: int, same_label: bool) -> DataFrame:
    """The ``most`` best rows in each window of each anchor, with their ``rank``.

    The first cells on an anchor's way show how high a row must score. The
    second search then takes every cell whose bound reaches that.
    """
    asked = saved(asked.select("anchor", "label", "vector", "low", "high"), "asked")
    first = _visited(index, packets, asked.withColumn("floor", F.lit(None).cast("long")), most, same_label)
    full = first.where(F.col("rank") == most).groupBy("anchor").agg(F.count("*").alias("n"), F.min("score").alias("floor"))
    known = F.when(F.col("n") == F.size("low"), F.col("floor")).otherwise(F.array_min("low"))
    floors = asked.join(full, "anchor", "left").withColumn("floor", F.greatest(known, F.array_min("low"))).drop("n")
    return _visited(index, packets, floors, most, same_label)


def _visited(index: MultiIndex, packets: DataFrame, asked: DataFrame, most: int, same_label: bool) -> DataFrame:
    """Compares each anchor with the cells down to its floor, or with the first ones without a floor."""
    columns = ["anchor", "label", "vector", "low", "high"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries, floors = _matrix(batch["vector"], sum(c.shape[1] for c in index.centres)), batch["floor"].to_pylist()
            for start in range(0, len(floors), ASKS_AT_ONCE):
                at, packet, cells = [], [], []
                for k in range(start, min(start + ASKS_AT_ONCE, len(floors))):
                    by_packet = _wanted_cells(index, queries[k], floors[k])
                    at += [k] * len(by_packet)
                    packet += by_packet
                    cells += by_packet.values()
                rows = batch.select(columns).take(pa.array(at, pa.int64()))
                yield rows.append_column("packet", pa.array(packet, pa.int64())).append_column(
                    "cells", pa.array(cells, pa.list_(pa.int64()))
                )

    schema = "anchor long, label long, vector array<double>, low array<long>, high array<long>, packet long, cells array<long>"
    asks = saved(asked.select(*columns, "floor").mapInArrow(plan, schema), "cell-visits")
    # A packet that very many anchors ask for is copied, each copy for some of them.
    crowds = saved(asks.groupBy("packet").agg(F.ceil(F.count("*") / ASKS_PER_TASK).alias("copies")), "crowds")
    dealt = asks.join(crowds, "packet").withColumn("copy", F.pmod(F.xxhash64("anchor"), F.col("copies"))).drop("copies")
    copied = packets.join(crowds, "packet").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    found = (
        dealt.groupBy("packet", "copy")
        .cogroup(copied.drop("copies").groupBy("packet", "copy"))
        .applyInArrow(lambda left, right: _compared(left, right, most, same_label), FOUND)
    )
    best = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id", "key")
    return saved(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most), "best-rows")


def _wanted_cells(index: MultiIndex, query: np.ndarray, floor: int | None) -> dict[int, list[int]]:
    """The cells to visit, by packet."""
    wanted, seen = {}, 0
    for cell, bound in index.cells(query):
        if seen >= FIRST_ROWS if floor is None else bound + 1e-9 * abs(bound) + 1 < floor:
            break
        if index.rows[cell]:
            seen += int(index.rows[cell])
            for packet in range(index.first_packet[cell], index.first_packet[cell] + index.slices[cell]):
                wanted.setdefault(int(packet), []).append(cell)
    return wanted


def _compared(asks: pa.Table, rows: pa.Table, most: int, same_label: bool) -> pa.Table:
    """The best rows of one packet for each anchor and window."""
    found = {name: [np.zeros(0, dtype=np.int64)] for name in ("anchor", "nth", "key", "id", "score")}
    if len(rows):
        rows = rows.sort_by("cell")
        cell, key, ids, label = (rows[c].to_numpy() for c in ("cell", "key", "id", "label"))
        width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy())) for t in (asks, rows) if len(t))
        vectors = _matrix(rows["vector"], width)
        names, starts = np.unique(cell, return_index=True)
        spans = dict(zip(names.tolist(), zip(starts, [*starts[1:], len(cell)], strict=True), strict=True))
    for start in range(0, len(asks) if len(rows) else 0, ASKS_AT_ONCE):
        part = asks.slice(start, ASKS_AT_ONCE)
        anchor, queries = part["anchor"].to_numpy(), _matrix(part["vector"], width)
        asking: dict[int, list[int]] = {}
        for k, cells in enumerate(part["cells"].to_pylist()):
            for c in cells:
                asking.setdefault(c, []).append(k)
        scores = np.full((len(part), len(rows)), -np.inf)
        for c, who in asking.items():
            if c in spans:
                a, b = spans[c]
                scores[who, a:b] = queries[who] @ vectors[a:b].T
        fits = (label == part["label"].to_numpy()[:, None]) == same_label
        scores[~fits | (key == anchor[:, None])] = -np.inf
        low, high = part["low"].to_pylist(), part["high"].to_pylist()
        for nth in range(max(map(len, low))):
            bounds = np.array([(a[nth], b[nth]) if nth < len(a) else (1, 0) for a, b in zip(low, high, strict=True)])
            inside = np.where((scores >= bounds[:, :1]) & (scores <= bounds[:, 1:]), scores, -np.inf)
            least = -np.partition(-inside, min(most, len(rows)) - 1, axis=1)[:, min(most, len(rows)) - 1]
            who, row = np.nonzero((inside >= least[:, None]) & (inside > -np.inf))
            order = np.lexsort((key[row], ids[row], -inside[who, row], who))
            who, row = who[order], row[order]
            top = np.arange(len(who)) - np.searchsorted(who, who) < most
            who, row = who[top], row[top]
            values = (anchor[who], np.full(len(who), nth), key[row], ids[row], inside[who, row].astype(np.int64))
            for name, column in zip(found, values, strict=True):
                found[name].append(column)
    out = {name: np.concatenate(columns) for name, columns in found.items()}
    return pa.table(out | {"nth": out["nth"].astype(np.int32)})
