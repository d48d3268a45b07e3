"""Line removal against a plain version, and on lines with planted changes."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from blotter.llm import line_dedup
from blotter.llm.line_dedup import drop_repeated_lines

LETTERS = random.Random(4)
LONG = " ".join("".join(LETTERS.choices("abcdefghijklmnop", k=7)) for _ in range(60))


def wording(line):
    return " ".join(w for w in re.split(r"[^\w]+|_+", line.lower()) if w)


def kept(spark, rows, **options):
    frame = spark.createDataFrame(rows, "doc_id long, text string, dropped_lines int")
    out = drop_repeated_lines(frame, **options)
    return [tuple(r) for r in out.select("doc_id", "text").collect()], out


def test_exact_repeats_keep_their_first_place(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = dict(drop_repeated_lines(frame, similarity=1.0).select("doc_id", "text").collect())
    first = defaultdict(lambda: (float("inf"), 0))
    lines = {d: t.split("\n") for d, t in rows if t is not None}
    for d, parts in lines.items():
        for i, line in enumerate(parts):
            first[wording(line)] = min(first[wording(line)], (d, i))
    assert set(got) == {d for d, _ in rows}
    for d, text in rows:
        if text is not None:
            stay = [
                x for i, x in enumerate(lines[d]) if len(wording(x).split()) < 3 or first[wording(x)] == (d, i)
            ]
            assert got[d] == "\n".join(stay)


def test_slightly_changed_lines_go_and_others_stay(spark):
    rows = [
        (1, f"{LONG}\nan own line of the first text", None),
        (2, f"another line entirely here\n{LONG.upper()}!!", None),
        (3, LONG.replace(" ", ", "), None),
        (4, " ".join(reversed(LONG.split())), None),
        (5, None, None), (6, "", None), (7, "short one\nshort one", None), (None, LONG, None),
        (8, "Say it again, Sam.\nsay it AGAIN sam\n\n", None),
    ]
    got, _ = kept(spark, rows)
    assert (1, rows[0][1]) in got and (2, "another line entirely here") in got and (3, "") in got
    assert all((d, t) in got for d, t, _ in rows if d in (4, 5, 6, 7, None))
    assert (8, "Say it again, Sam.\n\n") in got


def edits(a, b):
    """Words to insert, delete or replace between two lines."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_changed_lines_go_as_in_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(4000)]
    rows, partners = [], {}
    for size in (8, 12, 20, 30, 50):
        for _ in range(60):
            line = rng.choices(vocabulary, k=size)
            changed = list(line)
            for _ in range(rng.randint(1, max(1, size // 10))):
                at = rng.randrange(len(changed))
                changed[at : at + 1] = rng.choice(([], ["new"], [changed[at], "more"]))
            partners[len(rows) + 1] = (size, edits(line, changed) <= 0.2 * max(len(line), len(changed)) + 1e-9)
            rows += [(len(rows), " ".join(line), None), (len(rows) + 1, " ".join(changed), None)]
    got = dict(kept(spark, rows)[0])
    assert all(got[d] == text for d, text, _ in rows if not partners.get(d, (0, False))[1])
    for size in (8, 12, 20, 30, 50):
        near = [d for d, (n, alike) in partners.items() if n == size and alike]
        assert sum(got[d] == "" for d in near) >= 0.95 * len(near), size


def test_comparison_of_forms_equals_counted_edits(spark):
    rng = random.Random(3)
    rows = []
    for size in (5, 20, 70, 200):
        for changes in range(0, size // 2, max(1, size // 20)):
            line = [rng.randrange(1, 0xD000) for _ in range(size)]
            changed = list(line)
            for at in rng.sample(range(size), changes):
                changed[at] = rng.randrange(1, 0xD000)
            rows.append((line, changed[changes % 3 :]))
    frame = spark.createDataFrame(rows, "a array<int>, b array<int>")
    forms = frame.select("a", "b", line_dedup._form("a").alias("x"), line_dedup._form("b").alias("y"))
    got = forms.select("a", "b", line_dedup._alike(forms.x, forms.y, 0.8)).collect()
    assert {alike for _, _, alike in got} == {True, False}
    assert all(alike == (edits(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9) for a, b, alike in got)


def test_lines_around_one_shared_passage_meet_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CHUNK", 7)
    rng = random.Random(5)
    passage = " ".join(f"shared{k}" for k in range(12))
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(14)) for _ in range(30)]
    rows = [(i, f"{passage} {own[i % 30]}{' again' if i >= 30 else ''}", None) for i in range(60)]
    got = dict(kept(spark, rows)[0])
    assert sorted(d for d in got if got[d]) == list(range(30))


def test_links_grow_with_the_lines_where_families_share_a_passage(spark, monkeypatch):
    counts = []
    join = line_dedup.connected_components
    monkeypatch.setattr(line_dedup, "connected_components", lambda links: counts.append(links.count()) or join(links))
    passage = " ".join(f"shared{k}" for k in range(12))
    own = [" ".join(f"{family}{k}" for k in range(12)) for family in ("north", "south")]
    rows = [(i, f"{passage} {own[i % 2]} version{i}", None) for i in range(200)]
    got = dict(kept(spark, rows)[0])
    assert sorted(d for d in got if got[d]) == [0, 1]
    assert sum(counts) < 10 * len(rows)  # the pairs within one family are 4,950


def test_columns_with_the_names_of_inner_steps_stay(spark):
    rows = [(1, "one two three four", 5, "a", "b"), (2, "one two three four", 6, "c", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, doc int, row string, dropped string")
    out = drop_repeated_lines(frame)
    assert out.columns == [*frame.columns, "dropped_lines"]
    assert sorted(map(tuple, out.collect())) == [(*rows[0], 0), (2, "", 6, "c", None, 1)]


def test_repeated_rows_and_empty_tables(spark):
    got, _ = kept(spark, [(1, "one two three four", None)] * 3)
    assert got == [(1, "one two three four")] * 3
    assert kept(spark, [])[0] == []
