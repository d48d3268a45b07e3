"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import fresh_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and return it read back.

    Cuts the lineage: a lost executor costs a re-read of finished files, not
    a second run of the steps before. Works for tables without rows.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def from_files(df: DataFrame) -> DataFrame:
    """``df``, written and read back unless its rows already know their place in a file."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return saved(df, "rows")
    return df


def file_block(rows: int) -> Column:
    """Names the run of ``rows`` rows of one file that a row lies in, however the file is split."""
    return F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / rows))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A lookup that the caller already holds as a list, marked for broadcast."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def text_hash(*columns: Column | str) -> tuple[Column, Column]:
    """A 128-bit hash of the columns as two longs, for exact-equality keys."""
    return F.xxhash64(*columns), F.xxhash64(F.lit(7919), *columns)


def chunk_pairs(members: DataFrame, group: list[str], id_col: str, chunk: int) -> DataFrame:
    """Lets all members of a group meet in pairs without meeting in one task.

    Groups of more than ``chunk`` rows are cut into chunks, and each pair of
    chunks becomes a cell of its own. Adds ``own``, the row's chunk, and
    ``low`` and ``high``, the two chunks of the cell; in a cell of different
    chunks only pairs across them are still to be compared.
    """
    crowded = members.groupBy(*group).agg(F.count("*").alias("_n")).where(F.col("_n") > chunk)
    chunks = F.coalesce(F.ceil(F.col("_n") / chunk), F.lit(1)).cast("int")
    cut = members.join(crowded, group, "left").withColumn("_chunks", chunks)
    cut = cut.withColumn("own", F.pmod(F.xxhash64(id_col), F.col("_chunks")).cast("int"))
    met = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
    return (
        met.withColumn("low", F.least("own", "_other"))
        .withColumn("high", F.greatest("own", "_other"))
        .drop("_n", "_chunks", "_other")
    )
