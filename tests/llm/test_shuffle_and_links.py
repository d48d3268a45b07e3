"""Sharding, URL rules, embedding links and components against plain versions."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from blotter.llm import jobs
from blotter.llm.embedding_links import CapCodes, link_embeddings
from blotter.llm.graph import connected_components
from blotter.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards
from blotter.llm.url_rules import PAGE_RULES, judge_urls, token_rule


def plain_components(pairs):
    root = {}
    for a, b in pairs:
        root.setdefault(a, a)
        root.setdefault(b, b)
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_rings(spark):
    rng = np.random.default_rng(3)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(20, 60)] + [(1, 2), (2, 3), (3, 1)]
    pairs += [tuple(map(int, p)) for p in rng.integers(200, 400, (120, 2)) if p[0] != p[1]]
    frame = spark.createDataFrame([*pairs, (5, 5), (None, 4)], "a long, b long")
    found = {r.id: r.component for r in connected_components(frame).collect()}
    assert found == plain_components(pairs)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_shards_are_exact_gapless_and_repeatable(spark):
    rows = [(i if i % 9 else None, f"t{i % 5}", i % 3) for i in range(1003)] + [(1, "t1", 1)] * 4
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    once = shuffle_into_shards(frame, "doc_id", 7, rows_per_cell=20).select("row.doc_id", "row.text", "shard", "slot")
    a = once.toPandas()
    b = shuffle_into_shards(frame.repartition(5), "doc_id", 7, rows_per_cell=20)
    b = b.select("row.doc_id", "row.text", "shard", "slot").toPandas()
    by = ["shard", "slot"]
    pd.testing.assert_frame_equal(a.sort_values(by, ignore_index=True), b.sort_values(by, ignore_index=True))
    assert len(a) == len(rows)
    sizes = a.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in a.groupby("shard")["slot"])


def test_whole_documents_are_shuffled(spark, odd_dir, monkeypatch):
    given = []

    def shuffle(rows, *options):
        given.append(rows)
        return shuffle_into_shards(rows, *options)

    monkeypatch.setattr(jobs, "shuffle_into_shards", shuffle)
    out = jobs.shard_documents(spark, odd_dir).toPandas()
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert given[0].columns == documents.columns
    texts = [(d, (t or "").encode()) for d, t in documents.select("doc_id", "text").collect()]
    assert set(zip(out["doc_id"], out["size"], out["text_crc32"], strict=True)) == {
        (d, len(t) + 16, zlib.crc32(t)) for d, t in texts
    }


def test_shards_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert shuffle_into_shards(frame, "doc_id", 3).isEmpty()


def test_communication_matrix_keeps_both_margins():
    matrix = communication_matrix([10, 0, 35, 7], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 35, 7]
    assert matrix.sum(axis=0).tolist() == [13, 13, 13, 13]


def test_hypergeometric_has_the_right_mean_and_spread():
    rng = np.random.default_rng(5)
    mine = [hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    theirs = rng.hypergeometric(30, 70, 20, 20_000)
    assert abs(np.mean(mine) - 6) < 0.06 and abs(np.std(mine) - theirs.std()) < 0.06
    assert hypergeometric(rng, 10**11, 3 * 10**11, 10**6) == pytest.approx(250_000, rel=0.01)


def test_url_rules_equal_running_every_pattern(spark, odd_dir):
    urls = [
        "https://EXAMPLE.com/en/1", "http://www.Example.com/en/2", "http://a.net/es/x?y#z", "http://b.net/fr",
        "ftp://x.org/login", "http://x.org?page=3", "http://com/", "http://com", "no scheme", "", None,
        "http://x.org/LOGIN", "://", "http://xcom/en/", "http://ex.ample.com/en/", "http://Ünï.com/ß#//",
    ]
    given = [*urls, *(r.url for r in spark.read.parquet(f"{odd_dir}/pages.parquet").select("url").collect())]
    frame = spark.createDataFrame(list(enumerate(given)), "n long, url string")
    free = token_rule("numbers only", r"/\d+\Z", "")
    rules = jobs.SITE_RULES + PAGE_RULES + [free]
    found = judge_urls(frame, rules).select("n", "judged.*").toPandas().set_index("n")
    for n, url in enumerate(given):
        host, path, rest = re.match(r"(?:.*?://([^/?#]*)([^?#]*)(.*))?", url or "", re.S).groups(default="")
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [r for r in rules if re.search(r.pattern, host + path + rest)] if host or path else []
        best = max(fits, key=lambda r: (r.site, len(r.name), r.name), default=None)
        row = found.loc[n]
        assert (row.host, row.path) == (host, path), url
        assert row.rule == (best.name if best and best.site else None), url
        assert row.verdict == (best.verdict if best else "allow" if host or path else "block"), url


def test_site_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = ["http://www.example.com/en/", "http://m.example.com/en/", "http://example.com/de/", "http://a.b.net/es/1"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [tuple(r) for r in judge_urls(frame, jobs.SITE_RULES).select("judged.rule", "judged.verdict").collect()]
    assert got == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block")]


def plain_links(rows, cosine=0.98):
    usable = [
        (i, v, k) for i, v, k in rows
        if k is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    ]
    pairs = []
    for n, (i, v, k) in enumerate(usable):
        for j, w, m in usable[:n]:
            if k == m and len(v) == len(w) and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                pairs.append((i, j))
    return Counter(x for p in pairs for x in p), plain_components(pairs)


@pytest.mark.parametrize("chunk", [5, 2000])
def test_embedding_links_equal_all_pairs(spark, chunk):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 24))
    rows = [
        (i, (centres[i % 12] * (1 + i % 2) + rng.normal(size=24) * 0.1).tolist(), i % 12 % 3) for i in range(240)
    ]
    rows += [(1000 + i, centres[0].tolist(), 0) for i in range(15)]
    rows += [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [float("nan")] * 24, 1), (2003, [None, 1.0], 1)]
    rows += [(2004, centres[0].tolist(), None), (2005, [], 0), (2006, [1.0, 2.0], 0), (2007, [2.0, 4.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    codes = CapCodes(words=24, codes=6, caps=20)
    got = link_embeddings(frame, codes=codes, chunk=chunk).toPandas().set_index("id")
    links, roots = plain_links(rows)
    assert len(got) == len(rows)
    assert got.n_links.to_dict() == {i: links.get(i, 0) for i, _, _ in rows}
    assert got.component.to_dict() == {i: roots.get(i, i) for i, _, _ in rows}
    assert (got.kept == (got.component == got.index)).all()


def test_embedding_links_of_the_sample_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    links, _ = plain_links(rows)
    got = {r.id: r.n_links for r in link_embeddings(table).collect()}
    assert sum(got.values()) >= 0.99 * sum(links.values())
    assert all(got[i] <= links.get(i, 0) for i in got)


def test_embedding_links_of_an_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
