"""CSV files whose quoted text may hold line breaks, read by many tasks.

Spark can split a CSV file over tasks only if each line is a record. Here the
files are split into lines all the same, and what belongs together is found
from the quote characters: a line with an odd number of them opens or closes a
text that goes on over the line break. Only such lines and those between them
are gathered into records; all others are parsed where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.operators.joins import broadcast_if_small
from blotter.session import fresh_path


def read_csv_records(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """The records of CSV files with a header line each, columns matched by position.

    Text keeps its blanks, backslashes, doubled quotes and line breaks. Empty
    text is read as NULL, and so is what does not fit a column's type. Lines end
    in a line feed, with or without a carriage return before it.
    """
    lines = _saved_lines(spark, path)
    blocks = lines.groupBy("file", "block").agg(
        F.min("n").alias("first"), F.max("n").alias("last"), F.sum("odd").alias("odd")
    )
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = F.coalesce(F.sum("odd").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("file", "block", "first", "last", earlier.alias("earlier"), F.row_number().over(in_file).alias("nth"))
    members = _continued_lines(lines, blocks)

    headers = blocks.where("nth = 1").select(F.col("first").alias("start"))
    placed = lines.join(broadcast_if_small(members), "n", "left")
    single = placed.where("start is null").select(F.col("n").alias("start"), "value")
    pieces = F.array_sort(F.collect_list(F.struct("block", "n", "value")))
    joined = (
        placed.where("start is not null")
        .groupBy("start")
        .agg(F.array_join(F.transform(pieces, lambda p: p.value), "\n").alias("value"))
    )
    records = single.unionByName(joined).join(F.broadcast(headers), "start", "left_anti")  # one row per file
    text = F.regexp_replace("value", "\r$", "")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parsed = records.where(text != "").select(F.from_csv(text, fields, {"escape": '"', "multiLine": "true"}).alias("r"))
    return parsed.select(
        *(
            (F.nullif(F.col("r")[f.name], F.lit("")) if f.dataType == T.StringType() else F.col("r")[f.name]).alias(f.name)
            for f in schema
        )
    )


def _saved_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line with its file, the part of the file that a task read, and its number.

    Written once: how files are split may change between two reads, and with it
    the numbers.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"),
        (quotes % 2).alias("odd"),
        "value",
    )
    out = fresh_path(spark, "staging", "csv-lines")
    lines.write.parquet(out)
    return spark.read.schema(lines.schema).parquet(out)


def _continued_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(n, start)`` for each line of a record of several lines; ``start`` is its first line.

    Every second line with an odd number of quotes closes what the one before it
    opened. Numbers are gapless within a block, so the lines between follow from
    the two ends, also where a record runs over whole blocks.
    """
    within = F.row_number().over(Window.partitionBy("file", "block").orderBy("n"))
    odd = lines.where("odd = 1").select("file", "block", "n").withColumn("k", within)
    odd = odd.join(blocks.select("file", "block", "earlier"), ["file", "block"])
    pair = F.floor((F.col("earlier") + F.col("k") - 1) / 2)
    ends = odd.groupBy("file", pair.alias("pair")).agg(
        F.min(F.struct("block", "n")).alias("opens"), F.max(F.struct("block", "n")).alias("closes")
    )
    crossed = ends.join(blocks.withColumnRenamed("file", "_file"), (F.col("file") == F.col("_file")) & F.expr("block between opens.block and closes.block"))
    low = F.when(F.col("block") == F.col("opens.block"), F.col("opens.n")).otherwise(F.col("first"))
    high = F.when(F.col("block") == F.col("closes.block"), F.col("closes.n")).otherwise(F.col("last"))
    return crossed.select(F.explode(F.sequence(low, high)).alias("n"), F.col("opens.n").alias("start"))
