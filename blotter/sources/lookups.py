"""Readers of the three lookup tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import GEOCODE_SCHEMA, INCOME_SCHEMA, STATION_SCHEMA


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.options(header=True).csv(path)
    raise ValueError(f"unsupported lookup format: {fmt}")


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Police stations: fid, division, location, prec (area served), x (lon), y (lat)."""
    return _read(spark, path, STATION_SCHEMA, fmt)


def read_geocodes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reverse-geocoding points as text: lat, lon, zipcode."""
    return _read(spark, path, GEOCODE_SCHEMA, fmt)


def read_incomes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Median household income text per ZIP: zip_code, community, estimated_median_income."""
    return _read(spark, path, INCOME_SCHEMA, fmt)


def read_csv_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV files with a header, column types inferred from the data.

    Inference reads the files once before the real read, so prefer the
    declared-schema readers above for large inputs; this is for ad hoc
    files whose layout is not known in advance.
    """
    return spark.read.options(header=True, inferSchema=True).csv(path)


def read_csv_strings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV files with a header, every column read as text."""
    return spark.read.options(header=True, inferSchema=False).csv(path)
