"""Proofs from shared nodes against a tree built one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from blotter.llm import jobs
from blotter.llm.merkle_manifest import build_manifest, fold_proof, prove_rows


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and each node's siblings, level by level."""
    paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    paths[leaf].append("".join(nodes[j] for j in run if j != k))
        owners = [[leaf for k in run for leaf in owners[k]] for run in runs]
        nodes = [sha("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    """(group, id, digest) -> (group root, root, all siblings), for distinct rows."""
    groups = {}
    for group, i, digest in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((i, digest))
    grown = {g: grow([d for _, d in leaves]) for g, leaves in groups.items()}
    root, upper = grow([r for r, _ in grown.values()])
    return {
        (g, i, d): (grown[g][0], root, "".join(path + top))
        for (g, leaves), top in zip(groups.items(), upper, strict=True)
        for (i, d), path in zip(leaves, grown[g][1], strict=True)
    }


def shown(row) -> str:
    return "".join(step.before + step.after for step in row.proof)


@pytest.mark.parametrize("sizes", [[1], [17], [1, 1], [700, 3, 257, 16, 1], [1] * 40, [5000, 2]])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(f"é{g}" if g else None, g * 10_000 + k, sha(f"{g}-{k}")) for g, n in enumerate(sizes) for k in range(n)]
    frame = spark.createDataFrame([(*r, "kept") for r in rows], "group string, id long, digest string, size string")
    manifest = build_manifest(frame.repartition(3), "group", "id", "digest")
    proved = prove_rows(manifest).withColumn("folded", fold_proof("digest", "proof")).collect()
    wanted = expected(rows)
    assert len(proved) == len(rows) and {r.row.size for r in proved} == {"kept"}
    for row in proved:
        assert (row.group_root, row.folded, shown(row)) == wanted[row.group, row.id, row.digest]
        assert row.folded == manifest.root


def test_any_selection_of_rows_can_be_proved(spark):
    rows = [(str(k % 3), k, sha(str(k))) for k in range(3000)]
    frame = spark.createDataFrame(rows, "g string, i long, d string")
    manifest, wanted = build_manifest(frame, "g", "i", "d"), expected(rows)
    some = prove_rows(manifest, manifest.leaves.where("id % 97 = 5 or id between 300 and 330")).collect()
    assert {r.id for r in some} == {k for k in range(3000) if k % 97 == 5 or 300 <= k <= 330}
    assert all(shown(r) == wanted[r.group, r.id, r.digest][2] for r in some)


def test_repeated_rows_nulls_and_empty_tables(spark):
    twice = [(None, None, sha("x"))] * 40 + [("a", 1, sha("y"))] * 2
    frame = spark.createDataFrame(twice, "g string, i long, d string")
    manifest = build_manifest(frame, "g", "i", "d")
    rows = prove_rows(manifest).select(fold_proof("digest", "proof").alias("root")).collect()
    assert len(rows) == 42 and {r.root for r in rows} == {manifest.root}
    nothing = build_manifest(frame.limit(0), "g", "i", "d")
    assert nothing.root is None and prove_rows(nothing).isEmpty()


def test_documents_verify_with_their_own_text_only(spark, odd_dir):
    def leaf(row):
        values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    # Every third text is replaced for this test.
    presented = documents.withColumn("shown", F.expr("case when doc_id % 3 = 0 then 'other text' else text end"))
    docs = {r.doc_id: r for r in documents.collect()}
    wanted = expected([(r.source, i, leaf(r)) for i, r in docs.items()])
    got = jobs.verify_documents(presented, "shown").collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    for row in got:
        group_root, root, siblings = wanted[docs[row.doc_id].source, row.doc_id, leaf(docs[row.doc_id])]
        assert (row.subroot, row.root, row.proof_sha256) == (group_root, root, sha(siblings))
        assert row.verified == (row.folded_root == root) == (row.doc_id % 3 != 0)
