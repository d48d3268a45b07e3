"""Benchmark search and licence scan against plain Python versions."""

from __future__ import annotations

import re

import pytest

from blotter.llm import jobs
from blotter.llm.decontamination import contained_items
from blotter.llm.licences import NOTICES, scan_licences


def shingles(text):
    words = [w for w in re.split(r"[^\w]+|_+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def plain_leaks(documents, items):
    found = {}
    for d, text in documents:
        have = shingles(text)
        for i, item in items:
            want = shingles(item)
            if d is not None and i is not None and want and len(have & want) >= 0.8 * len(want) - 1e-9:
                found[d, i] = (len(have & want), len(want))
    return found


def items_found(frame):
    return {(r.doc_id, r.item_id): (r.shared, r.item_shingles) for r in frame.collect()}


def test_contained_items_equal_comparing_everything(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    changed = item.replace("fifteen", "apple")
    items = [(1, item), (2, "alpha beta gamma delta epsilon"), (3, "too short"), (4, None), (None, item)]
    padding = " ".join(f"word{i}" for i in range(3000))
    documents = [
        (1, f"{padding} {item.upper()}! {padding}"),
        (2, f"{padding} {changed}"),
        (3, item.replace("seven", "apple")),
        (4, "alpha, beta; gamma -- delta\nepsilon"),
        (5, None), (6, ""), (7, padding), (None, item), (8, item), (8, item),
    ]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert items_found(contained_items(frame, bench)) == plain_leaks(documents, items)
    assert {d for d, _ in plain_leaks(documents, items)} == {1, 2, 4, 8}


def test_contained_items_of_the_sample_tables(spark, odd_dir):
    documents = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()]
    assert items_found(jobs.benchmark_leaks(spark, odd_dir)) == plain_leaks(documents, items) != {}


@pytest.mark.parametrize("empty", ["documents", "items"])
def test_contained_items_of_empty_tables(spark, empty):
    frame = spark.createDataFrame([(1, "a b c d e f")] * (empty != "documents"), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f")] * (empty != "items"), "item_id long, text string")
    assert contained_items(frame, bench).isEmpty()


def test_licences_equal_reading_every_word(spark, odd_dir):
    texts = [
        "MIT License mit license. The APACHE-license; general public\nlicense", "", None, "mit", "license mit",
        "Licensed under the Apache License, Version 2.0.", "ünder the GNU General Public License, version 3",
        "Licensed under CC BY-NC 4.0.", "general public license" * 2, "lİcense mit lİcense",
    ]
    texts += [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licences_x string")
    got = {r.doc_id: r.licences for r in scan_licences(frame).collect()}
    base = {n.label: n.words() for n in NOTICES if n.base}
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(s, k) for k, p in base.items() for s in range(len(words)) if words[s : s + len(p)] == p]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(words), len(places)), text
        assert row.first_word == min((s for s, _ in places), default=None)
        assert row.last_word == max((s for s, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({k for _, k in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert got[5].labels == "apache,apache-2.0" and got[5].score == 1
    assert got[7].labels == "cc-by-nc-4.0" and got[7].base_labels == ""


def test_licences_of_an_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_an_input_column_named_licences_is_replaced(spark):
    frame = spark.createDataFrame([(1, "x", "under the mit license")], "doc_id long, licences string, text string")
    out = scan_licences(frame)
    assert out.columns == ["doc_id", "text", "licences"] and out.first().licences.base_labels == "mit"
