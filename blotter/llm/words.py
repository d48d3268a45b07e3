"""Words and word shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
NO_WORD = r"[^\p{L}\p{N}]+"


def words(text: Column | str) -> Column:
    """Lower-case runs of letters and digits; NULL has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def with_shingles(df: DataFrame, text: str, name: str = "shingles", size: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the hashes of all runs of ``size`` words; shorter texts get an empty list."""
    hashed = df.withColumn("_words", F.transform(words(text), lambda w: F.xxhash64(w)))
    runs = F.transform(
        "_words", lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, size)))
    )
    whole = F.slice(runs, 1, F.greatest(F.size("_words") - (size - 1), F.lit(0)))
    return hashed.withColumn(name, whole).drop("_words")
