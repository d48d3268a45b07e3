"""Exact hard negatives, against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_all_pairs(rows: list[tuple], every: int) -> set[tuple]:
    good = [r for r in rows if r[1] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = max(len(r[1]) for r in good)
    whole = np.array([[math.floor(256 * float(np.float32(x))) for x in r[1]] + [0] * (width - len(r[1])) for r in good])
    scores = whole @ whole.T
    found = set()
    for a, (anchor, _, label, *_) in enumerate(good):
        if anchor % every:
            continue
        order = sorted((b for b in range(len(good)) if b != a), key=lambda b: (-scores[a, b], good[b][0]))
        for p in [b for b in order if good[b][2] == label][:5]:
            top = scores[a, p]
            fitting = [b for b in order if good[b][2] != label and 30 * top <= 100 * scores[a, b] <= 90 * top]
            found |= {
                (anchor, good[p][0], rank, good[b][0], top, scores[a, b]) for rank, b in enumerate(fitting[:10], start=1)
            }
    return found


def mined(spark, rows: list[tuple], every: int) -> list[tuple]:
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(6)
    return [tuple(r) for r in mining.hard_negatives(frame, F.col("vec_id") % every == 0).collect()]


@pytest.mark.parametrize("kind", ["spread", "clustered", "copies"])
def test_equals_comparing_all_pairs(spark, monkeypatch, kind):
    monkeypatch.setattr(mining, "PACKET_ROWS", 150)
    monkeypatch.setattr(mining, "ASKS_PER_TASK", 7)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(7000 if kind == "clustered" else 1200, 12))
    if kind == "clustered":
        vectors = 0.05 * vectors + rng.normal(size=(40, 12))[rng.integers(0, 40, len(vectors))]
    if kind == "copies":
        vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = [(k, v.tolist(), int(rng.integers(0, 4))) for k, v in enumerate(vectors)]
    got = mined(spark, rows, every=100)
    assert len(got) == len(set(got)) and set(got) == by_all_pairs(rows, every=100)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.5, 0.0], 1), (1, [0.9, 0.5], 1), (2, [0.5, 0.4, 9.0], 2), (3, None, 2), (4, [], 2), (5, [nan, 1.0], 2),
        (6, [inf, 1.0], 2), (7, [None, 1.0], 2), (8, [0.5, 0.4], None), (9, [0.5, 0.4], 3), (10, [0.0, 0.0], 3), (20, [2.0], 7),
    ]
    got = mined(spark, rows, every=10)
    assert set(got) == by_all_pairs(rows, every=10) and not {r[3] for r in got} & {3, 4, 5, 6, 7, 8}
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, F.lit(True)).isEmpty()


def test_cells_come_by_falling_bound_and_hold_no_better_row(spark):
    rng = np.random.default_rng(2)
    rows = [(k, v.tolist(), 1, None) for k, v in enumerate(rng.normal(size=(400, 7)))]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "vec_id as key", "vec_id as id", "cast(label as long) as label", "cast(embedding as array<double>) as vector"
    )
    index, packets = mining.build_index(frame)
    held = packets.collect()
    assert len(held) == 400 and index.rows.sum() == 400
    for query in rng.normal(size=(5, 7)):
        bounds = dict(index.cells(query))
        assert list(bounds.values()) == sorted(bounds.values(), reverse=True) and len(bounds) == len(index.rows)
        assert all(np.dot(query, r.vector) <= bounds[r.cell] + 1e-9 for r in held)
