"""Classifier measures against brute-force answers."""

from __future__ import annotations

import numpy as np
import pytest

from blotter.operators.metrics import calibration_by_quantile, roc_auc
from blotter.plans import models
from blotter.catalog import Tables


def _auc_by_pairs(rows):
    pos = [s for y, s in rows if y == 1 and s is not None]
    neg = [s for y, s in rows if y == 0 and s is not None]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 3, 8, 50])
def test_auc_matches_all_pairs(spark, buckets):
    rng = np.random.default_rng(3)
    # Made-up scores: coarse values give many ties across both classes.
    rows = [(int(rng.random() < 0.4), float(np.round(rng.random(), 1))) for _ in range(300)]
    rows += [(1, None), (0, None), (1, 1.0), (0, 0.0)]
    df = spark.createDataFrame(rows, "y int, s double")
    got = roc_auc(df, "y", "s", buckets).collect()[0]["auc"]
    assert got == pytest.approx(_auc_by_pairs(rows), abs=1e-12)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.7)], "y int, s double")
    assert roc_auc(df, "y", "s").collect()[0]["auc"] is None


def test_calibration_groups_cover_every_row(spark):
    df = spark.createDataFrame([(i % 2, i / 100) for i in range(100)], "y int, p double")
    got = calibration_by_quantile(df, "y", "p", 10).orderBy("group").collect()
    assert sum(r["rows"] for r in got) == 100
    assert [r["group"] for r in got] == list(range(1, 11))
    means = [r["mean_probability"] for r in got]
    assert means == sorted(means)


def test_arrest_classifier_quality_matches_numpy(spark, sf001):
    scored = models.arrest_outcome_classifier(Tables(spark, sf001).incidents()).checkpoint()
    rows = scored.select("arrested", "arrest_probability", "predicted").collect()
    y = np.array([r["arrested"] for r in rows])
    p = np.clip(np.array([r["arrest_probability"] for r in rows]), 1e-15, 1 - 1e-15)
    report = models.arrest_classifier_quality(scored).collect()
    assert sum(r["rows"] for r in report) == len(rows)
    first = report[0]
    assert first["log_loss"] == pytest.approx(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
    assert first["accuracy"] == pytest.approx(np.mean([r["arrested"] == r["predicted"] for r in rows]))
    # Rank-sum form of the AUC, ties at their mean rank.
    order = np.argsort(p, kind="mergesort")
    ranks = np.empty(len(p))
    sorted_p = p[order]
    i = 0
    while i < len(p):
        j = i
        while j + 1 < len(p) and sorted_p[j + 1] == sorted_p[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    n_pos, n_neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
    assert first["auc"] == pytest.approx(auc, abs=1e-9)
    assert 0.0 <= first["auc"] <= 1.0
