"""The character model against a plain one, and the classifier on held-out labels."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from blotter.llm import fluency
from blotter.llm.fluency import _discounts, _log_probabilities, fluent_documents


@pytest.fixture
def sf01(sf001):
    return os.path.join(os.path.dirname(sf001), "sf0.1")


def coded(gram):
    return sum(ord(c) << (16 * k) for k, c in enumerate(reversed(gram)))


def test_probabilities_follow_the_formula_and_sum_to_one(spark):
    text = "abracadabra abacus cabaret a bra cadaver " * 3 + "drab crab bard"
    seen = Counter(text[i : i + 4] for i in range(len(text) - 3))
    letters = sorted(set(text))
    asked = {g[:3] + c: seen.get(g[:3] + c, 0) for g in list(seen)[:20] for c in letters} | seen
    counts = spark.createDataFrame([(coded(g), n) for g, n in asked.items()], "gram long, count long")
    got = {r.gram: math.exp(r.log_p) for r in _log_probabilities(counts).collect()}

    tables = {4: dict(asked)}
    for size in (3, 2, 1):
        tables[size] = defaultdict(int)
        for gram, n in tables[size + 1].items():
            tables[size][gram[1:]] += n > 0
    cuts = {
        size: _discounts(spark.createDataFrame([(n,) for n in t.values()], "count long"))
        for size, t in tables.items()
    }

    def chance(gram):
        if not gram:
            return 1 / len(tables[1])

        def off(n):
            return 0 if n == 0 else cuts[len(gram)][min(n, 3) - 1]

        row = [n for g, n in tables[len(gram)].items() if g[:-1] == gram[:-1]]
        if not sum(row):
            return chance(gram[1:])
        own = tables[len(gram)][gram]
        return (own - off(own) + sum(map(off, row)) * chance(gram[1:])) / sum(row)

    for gram in asked:
        assert got[coded(gram)] == pytest.approx(chance(gram), rel=1e-9)
    context = next(iter(seen))[:3]
    assert sum(got[coded(context + c)] for c in letters) == pytest.approx(1, abs=1e-6)


def test_held_out_junk_goes_and_clean_documents_stay(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").collect()
    clean = [r.doc_id for r in labels if r.quality == 1 and r.toxic == 0]
    junk = [r.doc_id for r in labels if r.quality == 0]
    trusted = spark.createDataFrame([(d,) for d in clean if d % 2], "doc_id long")
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    kept = {r.id for r in fluent_documents(documents, trusted).collect()}
    unseen = [d for d in clean if d % 2 == 0]
    assert sum(d in kept for d in unseen) >= 0.95 * len(unseen)
    assert sum(d in kept for d in junk) <= 0.25 * len(junk)


def test_odd_rows_and_empty_tables(spark):
    rows = [(i, "plain text here and there", "en") for i in range(40)]
    rows += [(50, "plain text here", None), (51, None, "en"), (52, "", "en"), (53, "#!$%&" * 9, "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(None,), *((i,) for i in range(40))], "x long")
    assert {r.id for r in fluent_documents(frame, trusted).collect()} >= set(range(40))
    assert not {r.id for r in fluent_documents(frame, trusted).collect()} & {51, 52, 53}
    unjudged = fluent_documents(frame, trusted.limit(0)).collect()
    assert {r.id for r in unjudged} == {*range(40), 50, 53} and {r.limit for r in unjudged} == {None}
    assert fluent_documents(frame.limit(0), trusted).isEmpty()


def test_languages_with_few_or_no_trusted_texts_stay(spark):
    rng = random.Random(3)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(rng.randrange(5, 60)))

    letters = {"en": "abcdefgh", "el": "αβγδεζηθ", "ru": "абвгдежз"}
    rows = [(i, text(letters[lang]), lang) for i, lang in enumerate(["en"] * 200 + ["el"] * 50 + ["ru"] * 50)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for greek in (200, 201):  # the model counts the first and leaves out the second
        trusted = spark.createDataFrame([(i,) for i in [*range(150), greek]], "doc_id long")
        kept = {r.id: r.limit for r in fluent_documents(frame, trusted).collect()}
        assert all(i in kept and kept[i] is None for i in range(200, 300))
        assert sum(i in kept for i in range(200)) >= 195


def test_blocks_stay_the_same_when_files_are_split_anew(spark, odd_dir, monkeypatch):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    trusted = documents.where("doc_id % 2 = 0").select("doc_id")
    wanted = {r.id: r.perplexity for r in fluent_documents(documents, trusted).collect()}
    whole, save = spark.conf.get("spark.sql.files.maxPartitionBytes"), fluency.saved

    def saved(df, name):
        out = save(df, name)
        if name == "block-grams":  # as when executors come or go between the two reads
            spark.conf.set("spark.sql.files.maxPartitionBytes", "40k")
        return out

    monkeypatch.setattr(fluency, "saved", saved)
    try:
        got = {r.id: r.perplexity for r in fluent_documents(documents, trusted).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert got == pytest.approx(wanted)
