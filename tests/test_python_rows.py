"""Arrow-batched Python row operators and the ad hoc CSV readers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.operators.python_rows import (
    filter_rows_by_function,
    map_rows_to_pairs,
    sum_by_key,
)
from blotter.plans import dayparts
from blotter.sources.lookups import read_csv_inferred, read_csv_strings


def _numpy_haversine(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    h = np.minimum(h, 1.0)
    return pd.Series(2 * 6371.4 * np.arctan2(np.sqrt(h), np.sqrt(1 - h)))


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_python_predicate_keeps_the_same_rows_as_where(spark, request, which):
    incidents = catalog.Tables(spark, request.getfixturevalue(which)).incidents()
    by_python = filter_rows_by_function(
        incidents, lambda p: p.fillna("").eq("STREET"), ["premis_desc"]
    )
    assert by_python.count() == incidents.where(F.col("premis_desc") == "STREET").count()


def _day_part_pairs(batch: pd.DataFrame) -> pd.DataFrame:
    t = batch["time_occ"]
    label = np.select(
        [(t >= 500) & (t < 1200), (t >= 1200) & (t < 1700), (t >= 1700) & (t < 2100)],
        ["Morning", "Afternoon", "Evening"],
        default="Night",
    )
    return pd.DataFrame({"key": label, "value": np.ones(len(batch), dtype="int64")})


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_pairs_summed_by_key_match_the_day_part_report(spark, request, which):
    incidents = catalog.Tables(spark, request.getfixturevalue(which)).incidents()
    street = incidents.where(F.col("premis_desc") == "STREET")
    pairs = map_rows_to_pairs(street, _day_part_pairs, ["time_occ"])
    got = {r["key"]: r["value"] for r in sum_by_key(pairs).collect()}
    expected = {r["part_of_day"]: r["crime_count"] for r in dayparts.street_crime_by_daypart(incidents).collect()}
    assert got == expected


def test_csv_readers_infer_or_keep_text(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    # Made-up rows for the test.
    path.write_text("zip,lat,community\n90001,33.97,Los Angeles (South)\n90002,,Watts\n")
    inferred = read_csv_inferred(spark, str(path))
    types = dict(inferred.dtypes)
    assert types["zip"] == "int" and types["lat"] == "double" and types["community"] == "string"
    assert inferred.count() == 2
    text = read_csv_strings(spark, str(path))
    assert set(dict(text.dtypes).values()) == {"string"}
    assert text.where(F.col("lat").isNull()).count() == 1
