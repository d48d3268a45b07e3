"""Near-copies among embeddings, found through shared spherical caps.

A code holds many directions. Each one joins a short code word from either
half of the rotated space, so the directions are a product of two small lists
and a vector can list all that lie within its cap without looking at the
rest. Vectors at a small angle share a cap with high probability, unrelated
ones seldom do. Only vectors in one cap are compared, by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import chunk_pairs, saved, text_hash
from blotter.llm.graph import connected_components

ROWS_PER_TASK_GROUP = 20_000


@dataclass(frozen=True)
class CapCodes:
    """Random product codes for one table.

    ``words`` code words per half give ``words ** 2`` directions per code; a
    random vector lies in ``caps`` of them on average. Several independent
    codes make up for vectors that lie far from all directions of one.
    """

    words: int
    codes: int = 3
    caps: int = 14
    seed: int = 11

    @classmethod
    def for_rows(cls, rows: int, **settings) -> CapCodes:
        """Enough directions that a cap holds about a hundred of ``rows`` random vectors."""
        caps = settings.get("caps", cls.caps)
        return cls(words=max(16, math.ceil(math.sqrt(rows * caps / 100))), **settings)

    def tables(self, dim: int) -> list[tuple]:
        """Rotation, both lists of code words and the cap's threshold, per code."""
        found = []
        for code in range(self.codes):
            rng = np.random.default_rng([self.seed, dim, code])
            rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
            halves = [rng.normal(size=(self.words, size)) for size in (dim - dim // 2, dim // 2)]
            halves = [h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves]
            trial = _unit(rng.normal(size=(400, dim)))
            left, right = self._scores(trial, rotation, halves)
            sums = (left[:, :, None] + right[:, None, :]).reshape(-1)
            rank = min(len(sums) - 1, max(0, len(sums) - int(400 * self.caps)))
            found.append((rotation, halves, float(np.partition(sums, rank)[rank])))
        return found

    @staticmethod
    def _scores(units: np.ndarray, rotation: np.ndarray, halves: list) -> tuple:
        turned = units @ rotation
        cut = halves[0].shape[1]
        return turned[:, :cut] @ halves[0].T, turned[:, cut:] @ halves[1].T

    def caps_of(self, units: np.ndarray, tables: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """All (row, cap number) pairs in which a row lies within the cap.

        A row outside all caps of a code joins the one it is closest to.
        """
        rows, caps = [], []
        for code, (rotation, halves, threshold) in enumerate(tables):
            left, right = self._scores(units, rotation, halves)
            best = right.max(axis=1, keepdims=True)
            limit = np.minimum(threshold, left.max(axis=1, keepdims=True) + best)
            # Only words that can still reach the limit with the best other half.
            row, i = np.nonzero(left + best >= limit)
            for part in np.array_split(np.arange(len(row)), len(row) * self.words // 2_000_000 + 1):
                k, j = np.nonzero(left[row[part], i[part]][:, None] + right[row[part]] >= limit[row[part]])
                rows.append(row[part][k])
                caps.append((code * self.words + i[part][k]) * self.words + j)
        return np.concatenate(rows), np.concatenate(caps)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    codes: CapCodes | None = None,
    chunk: int = 2_000,
) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``.

    Returns one row per input row: ``id``, ``n_links`` (how many other
    vectors it links to), ``component`` (the smallest id it reaches) and
    ``kept`` (it is that id). Rows with a NULL label link with nothing, and
    neither do vectors that are NULL, empty, all zero, or hold a NULL, NaN or
    infinite component, nor do vectors of different lengths. Equal vectors
    are compared once and counted as often as they occur. Every reported link
    is verified in double precision; a true link at the threshold is missed
    about once in a thousand.
    """
    number = F.col("vector")
    usable = (
        F.col("label").isNotNull()
        & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(number, lambda x: x != 0)
    )
    first, second = text_hash("label", "vector")
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    rows = rows.select(
        "id",
        "vector",
        F.when(usable, first).alias("h1"),
        F.when(usable, second).alias("h2"),
        F.when(usable, F.xxhash64("label", F.size("vector"))).alias("kind"),
    )
    distinct = (
        rows.where("h1 is not null")
        .groupBy("h1", "h2", "kind")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    )
    codes = codes or CapCodes.for_rows(vectors.count())
    placed = saved(
        distinct.mapInPandas(
            lambda batches: _place(batches, codes),
            "h1 long, h2 long, kind long, id long, copies long, vector binary, caps array<long>",
        ),
        "placed-vectors",
    )
    found = saved(_compare_in_caps(placed, codes, cosine, chunk), "vector-links")
    groups = connected_components(found, "id", "root")
    totals = (
        placed.select("h1", "h2", F.col("id").alias("first_id"), "copies")
        .join(found.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links")), "first_id", "left")
        .join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(
            "h1",
            "h2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component"),
        )
    )
    return rows.join(totals, ["h1", "h2"], "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )


def _place(batches: Iterator[pd.DataFrame], codes: CapCodes) -> Iterator[pd.DataFrame]:
    """Adds the caps that each vector lies in."""
    tables: dict[int, list] = {}
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start : start + 1000]
            for dim, same in part.groupby(part["vector"].map(len)):
                units = _unit(np.stack(same["vector"].to_numpy()).astype(np.float64))
                if dim not in tables:
                    tables[dim] = codes.tables(dim)
                row, cap = codes.caps_of(units, tables[dim])
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(1, len(same)))
                yield same.assign(
                    vector=[u.tobytes() for u in units], caps=np.split(cap[order], cuts)
                )


def _compare_in_caps(placed: DataFrame, codes: CapCodes, cosine: float, chunk: int) -> DataFrame:
    """Per vector and cap: links first seen there, and an id of its group.

    Caps with more than ``chunk`` vectors are cut into chunks, and each pair
    of chunks is compared on its own, so no task holds a crowded cap.
    """
    members = placed.select("kind", "id", "copies", "vector", F.explode("caps").alias("cap"))
    cells = chunk_pairs(members, ["kind", "cap"], "id", chunk)
    rows = placed.select(F.sum(F.size("caps"))).first()[0] or 0
    groups = max(24, math.ceil(rows / ROWS_PER_TASK_GROUP))
    slot = F.pmod(F.xxhash64("kind", "cap", "low", "high"), F.lit(groups)).alias("slot")
    tables: dict[int, list] = {}

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        frame = frame.sort_values(["kind", "cap", "low", "high"], kind="stable")
        keys = frame[["kind", "cap", "low", "high"]].to_numpy()
        cuts = np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1
        ids, copies, own = (frame[c].to_numpy() for c in ("id", "copies", "own"))
        packed = frame["vector"].to_numpy()
        for lo, hi in zip([0, *cuts], [*cuts, len(frame)], strict=True):
            if hi - lo > 1:
                units = np.frombuffer(b"".join(packed[lo:hi]), dtype=np.float64).reshape(hi - lo, -1)
                near = units @ units.T >= cosine
                np.fill_diagonal(near, False)
                if keys[lo, 2] != keys[lo, 3]:
                    near &= own[lo:hi, None] != own[None, lo:hi]
                linked = np.nonzero(near.any(axis=1))[0]
                if len(linked):
                    dim = units.shape[1]
                    if dim not in tables:
                        tables[dim] = codes.tables(dim)
                    at = lo + linked
                    near = near[np.ix_(linked, linked)]
                    new = near & ~_met_before(units[linked], keys[lo, 1], codes, tables[dim])
                    out.append(
                        pd.DataFrame(
                            {"id": ids[at], "links": new @ copies[at], "root": _local_roots(near, ids[at])}
                        )
                    )
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")

    return cells.withColumn("slot", slot).groupBy("slot").applyInPandas(
        lambda frame: compare(frame), "id long, links long, root long"
    )


def _met_before(units: np.ndarray, cap: int, codes: CapCodes, tables: list) -> np.ndarray:
    """Which pairs share a cap with a lower number, and so were counted there."""
    row, caps = codes.caps_of(units, tables)
    row, caps = row[caps < cap], caps[caps < cap]
    names, column = np.unique(caps, return_inverse=True)
    met = np.zeros((len(units), len(units)), dtype=bool)
    for start in range(0, len(names), 4096):
        here = (column >= start) & (column < start + 4096)
        lies = np.zeros((len(units), min(4096, len(names) - start)), dtype=np.float32)
        lies[row[here], column[here] - start] = 1
        met |= lies @ lies.T > 0
    return met


def _local_roots(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each member reaches inside one cap."""
    roots = ids.copy()
    while True:
        lower = np.minimum(roots, np.where(near, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            return roots
        roots = lower
