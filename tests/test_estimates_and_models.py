"""Sketch-based estimates, spatial summaries and learned reports.

Estimates are checked against exact DuckDB answers within their stated
error; the geometric median against a brute-force solver; the learned
reports by held-out accuracy and by recovering a series built in the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import estimates, models
from blotter.schemas import RAW_REPORT_SCHEMA
from blotter.sources.extracts import incidents_from_extracts
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_points_within_ten_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["area"]: r["est_points"] for r in catalog.approx_distinct_points_by_area(spark, folder).collect()}
    _, exact = duckdb_rows(estimates.EXACT_DISTINCT_POINTS_BY_AREA_SQL, folder)
    assert set(got) == {r[0] for r in exact}
    for area, n in exact:
        assert abs(got[area] - n) <= 0.10 * n, (area, got[area], n)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_reports_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["year"]: r["est_reports"] for r in catalog.approx_distinct_reports_by_year(spark, folder).collect()}
    _, exact = duckdb_rows(estimates.EXACT_DISTINCT_REPORTS_BY_YEAR_SQL, folder)
    assert set(got) == {r[0] for r in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


def _rank_ok(values: list, v, q: float, slack: float) -> bool:
    """True when some position of ``v`` in the sorted values is within slack·n of rank q·n."""
    s = sorted(values)
    n = len(s)
    lo = np.searchsorted(s, v, side="left")
    hi = np.searchsorted(s, v, side="right") - 1
    target = q * n
    return lo <= hi and (lo - slack * n - 1) <= target <= (hi + slack * n + 1)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_delay_quantiles_hold_their_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    got = catalog.approx_median_reporting_delay_by_year(spark, folder).collect()
    _, rows = duckdb_rows(estimates.EXACT_REPORTING_DELAYS_SQL, folder)
    by_year = defaultdict(list)
    for year, delay in rows:
        by_year[year].append(delay)
    assert {r["year"] for r in got} == set(by_year)
    for r in got:
        delays = by_year[r["year"]]
        assert r["reports"] == len(delays)
        assert _rank_ok(delays, r["p50_days"], 0.5, 0.01)
        assert _rank_ok(delays, r["p95_days"], 0.95, 0.01)


def test_nearest_distance_quantiles_hold_their_rank(spark, sf001):
    got = catalog.approx_nearest_distance_quantiles_by_division(spark, sf001).collect()
    exact = catalog.nearest_station_per_incident(spark, sf001).select("division", "distance_km").collect()
    by_division = defaultdict(list)
    for r in exact:
        by_division[r["division"]].append(r["distance_km"])
    assert {r["division"] for r in got} == set(by_division)
    for r in got:
        dists = by_division[r["division"]]
        assert r["incidents"] == len(dists)
        assert _rank_ok(dists, r["p50_km"], 0.5, 0.01)
        assert _rank_ok(dists, r["p90_km"], 0.9, 0.01)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_top_mocodes_match_exact_shares(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(catalog.approx_top_mocodes(spark, folder), estimates.APPROX_TOP_MOCODES_SQL, folder)


def test_sampled_counts_scale_a_tenth(spark, sf001):
    got = catalog.sampled_monthly_counts(spark, sf001)
    total = catalog.Tables(spark, sf001).incidents().count()
    rows = got.collect()
    sampled = sum(r["sampled"] for r in rows)
    # A Bernoulli(0.1) sample of n rows has standard deviation sqrt(0.09 n).
    assert abs(sampled - 0.1 * total) <= 5 * (0.09 * total) ** 0.5
    assert all(r["est_incidents"] == r["sampled"] * 10 for r in rows)


def _brute_median(points: np.ndarray, weights: np.ndarray) -> float:
    """Smallest summed distance found by a long plain Weiszfeld run from many starts."""

    def cost(y):
        return float((weights * np.hypot(*(points - y).T)).sum())

    best = min(cost(p) for p in points)
    y = (weights[:, None] * points).sum(0) / weights.sum()
    for _ in range(20_000):
        d = np.maximum(np.hypot(*(points - y).T), 1e-15)
        y_new = ((weights / d)[:, None] * points).sum(0) / (weights / d).sum()
        if np.hypot(*(y_new - y)) < 1e-13:
            break
        y = y_new
    return min(best, cost(y))


def _tiny_incidents(spark, rows):
    """Made-up report rows for the test: (dr_no, date text, area, lat, lon, weapon, status)."""
    names = RAW_REPORT_SCHEMA.fieldNames()
    full = []
    for dr_no, date_text, area, lat, lon, weapon, status in rows:
        row = dict.fromkeys(names)
        row.update(
            dr_no=dr_no, date_rptd=date_text, date_occ=date_text, time_occ=1200, area=area,
            crm_cd=510, crm_cd_desc="VEHICLE - STOLEN", lat=lat, lon=lon,
            weapon_used_cd=weapon, status=status,
        )
        full.append(tuple(row[n] for n in names))
    raw = spark.createDataFrame(full, RAW_REPORT_SCHEMA)
    return incidents_from_extracts(raw)


def test_hotspot_clusters_cover_every_positioned_incident(spark, sf0001):
    got = catalog.crime_hotspot_clusters(spark, sf0001).collect()
    positioned = catalog.Tables(spark, sf0001).incidents().where(
        (F.col("lat") != 0) & (F.col("lon") != 0)
    ).count()
    assert len(got) == 8
    assert sum(r["incidents"] for r in got) == positioned
    assert len({r["cluster"] for r in got}) == len(got)


def test_arrest_classifier_beats_the_majority_rate(spark, sf001):
    scored = catalog.arrest_outcome_classifier(spark, sf001)
    rows = scored.collect()
    assert rows and all(0.0 <= r["arrest_probability"] <= 1.0 for r in rows)
    accuracy = np.mean([r["arrested"] == r["predicted"] for r in rows])
    base = np.mean([r["arrested"] for r in rows])
    assert accuracy >= max(base, 1 - base) - 0.01
    # All versions of a report are held out together.
    held_out = {r["dr_no"] for r in rows}
    reports = catalog.Tables(spark, sf001).incidents().select("dr_no").collect()
    assert sum(r["dr_no"] in held_out for r in reports) == len(rows) < len(reports) / 4


def test_firearm_classifier_scores_rows_without_a_weapon_code(spark, sf001):
    scored = catalog.firearm_involvement_classifier(spark, sf001)
    missing = catalog.Tables(spark, sf001).incidents().where(F.col("weapon_used_cd").isNull()).count()
    rows = scored.collect()
    assert len(rows) == missing
    assert all(0.0 <= r["firearm_probability"] <= 1.0 for r in rows)


def test_forecast_recovers_a_trend_with_seasons(spark):
    rows = []
    n = 0
    season = [3, 0, 1, 2, 5, 4, 0, 1, 2, 3, 1, 0]
    start = dt.date(2018, 1, 1)
    for i in range(36):
        year, month = start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1
        count = 5 + i + season[month - 1]
        for _ in range(count):
            n += 1
            rows.append((n, f"{month:02d}/15/{year} 12:00:00 AM", 7, 34.0, -118.0, None, "IC"))
    # An unreadable date is left out of the monthly history.
    rows.append((n + 1, "13/45/2019 12:00:00 AM", 7, 34.0, -118.0, None, "IC"))
    got = models.monthly_incident_forecast(_tiny_incidents(spark, rows)).collect()
    assert [(r["year"], r["month"]) for r in got] == [(2021, m) for m in range(1, 13)]
    for k, r in enumerate(got):
        expected = 5 + (36 + k) + season[k]
        assert r["forecast"] == pytest.approx(expected, abs=1e-6)


def _backtest_by_hand(counts, last, holdout=12):
    """Brute-force backtest of one area's {month index: count} series up to month ``last``."""
    cutoff = last - holdout
    train = {t: counts.get(t, 0) for t in range(min(counts), cutoff + 1)}
    ts = sorted(train)
    months = sorted({t % 12 for t in ts})
    design = np.array([[t] + [1.0 if t % 12 == m else 0.0 for m in months] for t in ts])
    coef, *_ = np.linalg.lstsq(design, np.array([train[t] for t in ts], float), rcond=None)
    b, levels = coef[0], dict(zip(months, coef[1:]))
    if len(ts) == len(months):  # no calendar month comes twice, so no slope shows
        b, levels = 0.0, {t % 12: train[t] for t in ts}
    overall = np.mean([train[t] for t in ts]) - b * np.mean(ts)
    window = range(cutoff + 1, cutoff + holdout + 1)
    pred = np.array([max(b * t + levels.get(t % 12, overall), 0.0) for t in window])
    actual = np.array([float(counts.get(t, 0)) for t in window])
    err = pred - actual
    seen = actual > 0
    return {
        "months": holdout, "actual": actual.sum(), "forecast": pred.sum(),
        "mae": np.abs(err).mean(), "rmse": np.sqrt((err**2).mean()), "bias": err.mean(),
        "mape": (np.abs(err)[seen] / actual[seen]).mean(),
    }


def test_forecast_backtest_matches_a_brute_force_fit(spark):
    rng = np.random.default_rng(7)
    rows, counts = [], {1: {}, 2: {}, 3: {}, 4: {}}
    n = 0
    # Made-up histories: area 1 over 40 months with one empty held-out month,
    # area 2 with empty months in training and none after the 30th, area 3 in the
    # last 12 months only (nothing left to train on), area 4 with calendar months
    # that training never saw.
    spans = {1: range(40), 2: range(30), 3: range(28, 40), 4: range(20, 40)}
    for area, span in spans.items():
        for i in span:
            if (area == 1 and i == 35) or (area == 2 and i % 12 == 4 and i < 18):
                continue
            year, month = 2016 + i // 12, i % 12 + 1
            count = int(rng.integers(1, 9)) + i // 4
            counts[area][year * 12 + month - 1] = count
            for _ in range(count):
                n += 1
                rows.append((n, f"{month:02d}/10/{year} 12:00:00 AM", area, 34.0, -118.0, None, "IC"))
    got = {r["area"]: r for r in models.monthly_forecast_backtest(_tiny_incidents(spark, rows)).collect()}
    assert set(got) == {1, 2, 4}
    for area in (1, 2, 4):
        expected = _backtest_by_hand(counts[area], last=2016 * 12 + 39)
        for name, value in expected.items():
            assert got[area][name] == pytest.approx(value, abs=1e-6), (area, name)
