"""The search through cells against measuring every site."""

from __future__ import annotations

import random

from blotter.operators.nearest import nearest_site


def test_cells_find_the_same_site_as_comparing_all(spark):
    rng = random.Random(6)
    spread = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    city = [(34 + round(rng.gauss(0, 0.1), 3), -118 + round(rng.gauss(0, 0.1), 3)) for _ in range(1200)]
    sites = [(k, f"s{k}", k % 5, lon, lat) for k, (lat, lon) in enumerate(spread + city + [(90.0, 0.0), (0.0, 180.0), (34.0, -118.0)] * 2)]
    sites += [(9000, "mobile", None, None, None)]
    near = [(34 + rng.gauss(0, 0.2), -118 + rng.gauss(0, 0.2)) for _ in range(400)]
    points = near + city[:50] * 3 + spread[:20] + [(89.9, 77.0), (0.1, -179.9), (-89.0, 1.0), (None, 3.0), (0.0, 0.0)]
    places = spark.createDataFrame([(k, *p) for k, p in enumerate(points)], "n int, lat double, lon double")
    stations = spark.createDataFrame(sites, "fid int, division string, prec int, x double, y double")
    wanted = {r.n: r for r in nearest_site(places, stations).collect()}
    got = {r.n: r for r in nearest_site(places, stations, max_sites=10).collect()}
    assert got == wanted and len(got) == len(points)


def test_fifty_thousand_sites(spark):
    sites = spark.range(50_000).selectExpr(
        "cast(id as int) as fid", "'d' as division", "1 as prec", "-118 + (id % 250) / 1000 as x", "34 + floor(id / 250) / 1000 as y"
    )
    sites = sites.selectExpr("fid", "division", "prec", "cast(x as double) as x", "cast(y as double) as y")
    points = spark.range(500).selectExpr("id", "34 + (id * 7 % 200) / 1000D + 0.0001D as lat", "-118 + (id * 13 % 250) / 1000D as lon")
    for row in nearest_site(points, sites).collect():
        assert row.fid == row.id * 7 % 200 * 250 + row.id * 13 % 250
