"""A hash tree over a dataset, and short proofs that a row belongs to it.

Rows are leaves. Each group of rows has a tree of its own, and the roots of
these are the leaves of one last tree, whose root stands for the whole dataset.
A node is the SHA-256 of its children's digests in hexadecimal, ``ARITY`` of
them at most.

Proving many rows at once repeats most of the tree. So a block of neighbouring
rows first works out which digests it lacks: those beside the paths to the root
that its own rows don't give. It gets each of them once, derives the inner
nodes that its rows share, and cuts every row's own proof from that.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from blotter.llm.common import saved
from blotter.llm.ordered import in_order, part_of, with_earlier_total

ARITY = 16
HEX = 64  # characters of a digest
LAST_TREE = -1
BLOCK_BITS = 12  # rows proved together, as a power of two
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of the columns, each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256
    )


@dataclass
class Manifest:
    """``leaves``: a row each, with its ``tree``, the tree's ``size`` and its ``position``.

    ``runs``: the digests of sibling nodes in a row, by ``tree``, ``level`` and
    ``run``. ``trees`` counts the groups. ``root`` is None without rows.
    """

    leaves: DataFrame
    runs: DataFrame
    trees: int
    root: str | None


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """The hash tree over ``rows``, whose ``digest`` column holds their hexadecimal digests.

    The leaves of a group ascend by ``order``, groups by their value; NULL comes
    first in both and is a group like any other. Rows that repeat an order value
    ascend by digest. ``leaves`` keeps the other columns in a struct ``row``.
    """
    others = [c for c in rows.columns if c not in (group, order, digest)]
    picked = rows.select(
        F.col(group).alias("group"),
        F.col(order).alias("id"),
        F.col(digest).alias("digest"),
        F.struct(*others, F.lit(None).cast("int").alias("_")).alias("row"),
    )
    placed = in_order(saved(picked, "row-digests"), ["group", "id", "digest"], "ordered-digests")
    placed = placed.withColumn("part", part_of("place"))
    leaves, sizes = _positions(placed)
    leaves = saved(leaves, "leaves")
    trees, largest = sizes.agg(F.count("*"), F.max("size")).first()
    nodes = leaves.select("tree", "size", "position", "digest")
    runs, tops = _tree_runs(nodes, largest or 0)
    top_nodes = tops.select(
        F.lit(LAST_TREE).cast("long").alias("tree"),
        F.lit(trees).cast("long").alias("size"),
        F.col("tree").alias("position"),
        "digest",
    )
    last, tops = _tree_runs(saved(top_nodes, "group-roots"), trees)
    root = tops.first()
    every = rows.sparkSession.createDataFrame([], "tree long, size long, run long, digests string, level int")
    for level in runs + last:
        every = every.unionByName(level)
    return Manifest(leaves, every, trees, root["digest"] if root else None)


def _positions(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with their tree and position, and the size of each tree.

    A group may spread over many parts: what stands for it in one part is
    counted first, and only these counts are summed along the order.
    """
    spans = placed.groupBy("part", "group").agg(F.count("*").alias("n"), F.min("place").alias("from"))
    spans = saved(spans, "group-spans")
    groups = spans.groupBy("group").agg(F.sum("n").alias("size"), F.min("from").alias("first"))
    groups = groups.withColumn("part", part_of("first"))
    before = with_earlier_total(groups.groupBy("part").agg(F.count("*").alias("n")), "n")
    number = F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1
    groups = saved(
        groups.withColumn("number", number)
        .join(before.select("part", "before"), "part")
        .select(F.col("group").alias("_group"), "size", (F.col("before") + F.col("number")).alias("tree")),
        "groups",
    )
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        spans.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(groups, F.col("group").eqNullSafe(F.col("_group")))
        .select(F.col("part").alias("_part"), "_group", "tree", "size", "from", "earlier")
    )
    # The part in the key deals out the rows of a large group.
    fits = (F.col("part") == F.col("_part")) & F.col("group").eqNullSafe(F.col("_group"))
    position = F.col("earlier") + F.col("place") - F.col("from")
    leaves = placed.join(spans, fits).select(
        F.shiftright("place", BLOCK_BITS).alias("block"), "tree", "size", position.alias("position"), "id", "group", "digest", "row"
    )
    return leaves, groups


def _tree_runs(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level of all trees, and each tree's root."""
    runs, roots = [], nodes.where("size = 1")
    while largest > 1:
        members = F.array_sort(F.collect_list(F.struct("position", "digest")))
        level = (
            nodes.where("size > 1")
            .groupBy("tree", "size", F.floor(F.col("position") / ARITY).alias("run"))
            .agg(F.array_join(F.transform(members, lambda m: m.digest), "").alias("digests"))
            .withColumn("level", F.lit(len(runs)))
        )
        runs.append(saved(level, f"tree-level-{len(runs)}"))
        nodes = runs[-1].select(
            "tree",
            F.ceil(F.col("size") / ARITY).alias("size"),
            F.col("run").alias("position"),
            F.sha2("digests", 256).alias("digest"),
        )
        roots = roots.unionByName(nodes.where("size = 1"))
        largest = -(-largest // ARITY)
    return runs, roots


def prove_rows(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Adds to each leaf its ``group_root`` and ``proof``: what stands before and after it, level by level.

    ``leaves`` may be any selection from the manifest's own; all by default.
    """
    leaves, trees = manifest.leaves if leaves is None else leaves, manifest.trees
    asked = (
        leaves.select("block", "tree", "size", "position")
        .groupBy("block")
        .applyInPandas(
            lambda rows: _missing(rows, trees), "block long, tree long, level int, run long, places array<int>"
        )
    )
    own = F.transform("places", lambda p: F.col("digests").substr(p * HEX + 1, F.lit(HEX)))
    given = asked.join(manifest.runs, ["tree", "level", "run"]).select("block", "tree", "level", "run", "places", own.alias("given"))
    schema = StructType([*leaves.schema, StructField("group_root", StringType()), StructField("proof", PROOF)])
    return (
        leaves.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(lambda rows, got: _proved(rows, got, trees), schema)
    )


def fold_proof(digest: Column | str, proof: Column | str) -> Column:
    """The root that a row with this digest would have."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda d, step: F.sha2(F.concat(step.before, d, step.after), 256))


@dataclass
class Step:
    """One level on the way up from sorted nodes: for each node ``place`` and ``up``, the rest for each run."""

    level: int
    tree: np.ndarray
    run: np.ndarray
    width: np.ndarray  # 0 where a tree has ended below
    place: np.ndarray
    up: np.ndarray


def _way_up(tree: np.ndarray, size: np.ndarray, position: np.ndarray, trees: int) -> list[Step]:
    """From leaves sorted by tree and position to the root, through the last tree."""
    steps = []
    for last in (False, True):
        if last:
            position, size, tree = tree, np.full_like(tree, trees), np.full_like(tree, LAST_TREE)
        level = 0
        while (size > 1).any():
            run = position // ARITY
            new = np.concatenate([[True], (tree[1:] != tree[:-1]) | (run[1:] != run[:-1])])
            width = np.where(size > 1, np.minimum(ARITY, size - run * ARITY), 0)[new]
            steps.append(Step(level, tree[new], run[new], width, position % ARITY, np.cumsum(new) - 1))
            tree, size, position, level = tree[new], -(-size[new] // ARITY), run[new], level + 1
    return steps


def _sorted_way(rows: pd.DataFrame, trees: int) -> tuple[np.ndarray, list[Step]]:
    tree, position = rows["tree"].to_numpy(), rows["position"].to_numpy()
    order = np.lexsort((position, tree))
    return order, _way_up(tree[order], rows["size"].to_numpy()[order], position[order], trees)


def _missing(rows: pd.DataFrame, trees: int) -> pd.DataFrame:
    """The digests that the block's rows don't give, each once."""
    found = []
    for step in _sorted_way(rows, trees)[1]:
        known = np.zeros((len(step.run), ARITY), dtype=bool)
        known[step.up, step.place] = True
        lacking = ~known & (np.arange(ARITY) < step.width[:, None])
        for k in np.nonzero(lacking.any(axis=1))[0]:
            found.append((step.tree[k], step.level, step.run[k], np.nonzero(lacking[k])[0].tolist()))
    out = pd.DataFrame(found, columns=["tree", "level", "run", "places"])
    out.insert(0, "block", rows["block"].iloc[0])
    return out


def _proved(rows: pa.Table, given: pa.Table, trees: int) -> pa.Table:
    """The block's rows with their proofs, cut from the nodes that they share."""
    order, steps = _sorted_way(rows.select(["tree", "size", "position"]).to_pandas(), trees)
    rows = rows.take(pa.array(order))
    answers = {
        (r["tree"], r["level"], r["run"]): dict(zip(r["places"], r["given"], strict=True)) for r in given.to_pylist()
    }
    digests = rows["digest"].to_pylist()
    node = np.arange(len(digests))  # where each leaf's path has come to
    group_root, before, after, picks = None, [], [], []
    for step in steps:
        if group_root is None and (step.tree == LAST_TREE).all():
            group_root = [digests[k] for k in node]
        runs = [answers.get(key, {}) for key in zip(step.tree.tolist(), [step.level] * len(step.run), step.run.tolist(), strict=True)]
        for digest, place, up in zip(digests, step.place.tolist(), step.up.tolist(), strict=True):
            runs[up][place] = digest
        joined = ["".join(run[p] for p in range(max(1, width))) for run, width in zip(runs, step.width.tolist(), strict=True)]
        picks.append(np.where(step.width[step.up] > 0, len(before) + np.arange(len(digests)), -1)[node])
        for place, up in zip(step.place.tolist(), step.up.tolist(), strict=True):
            before.append(joined[up][: place * HEX])
            after.append(joined[up][(place + 1) * HEX :])
        digests = [
            hashlib.sha256(run.encode()).hexdigest() if width else run
            for run, width in zip(joined, step.width.tolist(), strict=True)
        ]
        node = step.up[node]
    if group_root is None:
        group_root = [digests[k] for k in node]
    path = np.stack(picks, axis=1) if picks else np.zeros((len(order), 0), dtype=np.int64)
    taken = pa.array(path[path >= 0])
    pairs = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(taken) for x in (before, after)], ["before", "after"])
    ends = np.concatenate([[0], np.cumsum((path >= 0).sum(axis=1))]).astype(np.int32)
    proofs = pa.ListArray.from_arrays(pa.array(ends), pairs)
    return rows.append_column("group_root", pa.array(group_root, pa.string())).append_column("proof", proofs)
