"""Finds benchmark items inside training documents.

A short item inside a long document has a tiny Jaccard similarity to it, so
the usual signatures of both sides never agree. What matters is containment:
which share of the item's shingles the document holds. Each item therefore
gets a MinHash sketch, its smallest shingle hashes, and a document is searched
for those. Sketch sizes go by the item's size: a document that contains the
asked share of an item cannot avoid a sketch of that many hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import saved
from blotter.llm.words import with_shingles
from blotter.operators.joins import broadcast_if_small


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    containment: float = 0.8,
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment``.

    Returns ``doc_id``, ``item_id``, ``shared`` and ``item_shingles`` (distinct
    runs of five words that both have, and that the item has) and their ratio
    ``containment``. The search finds every such pair. Items under five words
    and NULL or short texts match nothing; rows with a NULL id are passed over;
    rows that repeat an id count as one text made of all of them.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    known = (
        with_shingles(items.where("item_id is not null"), "text")
        .select("item_id", F.explode("shingles").alias("shingle"))
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_set("shingle")).alias("shingles"))
        .withColumn("item_shingles", F.size("shingles"))
    )
    known = saved(known, "benchmark-items")
    sketches = _sketches(known, containment)
    cutoffs = sketches.groupBy("size_class").agg(F.max("shingle").alias("top"))
    top = cutoffs.agg(F.max("top")).first()[0]

    # Shingles above every sketch of every size class cannot start a match.
    searched = with_shingles(documents.where("doc_id is not null"), "text").select(
        "doc_id", F.explode(F.filter("shingles", lambda s: s <= F.lit(top).cast("long"))).alias("shingle")
    )
    candidates = saved(
        searched.join(broadcast_if_small(sketches.select("shingle", "item_id")), "shingle")
        .select("doc_id", "item_id")
        .distinct(),
        "benchmark-candidates",
    )
    return _verified(documents, known, candidates, containment)


def _sketches(known: DataFrame, containment: float) -> DataFrame:
    """The smallest hashes of each item, as many as its size class needs.

    A document that lacks none of these can still miss as many shingles as the
    threshold allows, so one more than that number is enough. The class covers
    sizes up to its next power of two.
    """
    size_class = F.ceil(F.log2("item_shingles"))
    spare = F.floor(F.pow(F.lit(2.0), size_class) * (1 - containment) + 1e-9).cast("int") + 1
    return known.select(
        "item_id",
        size_class.cast("int").alias("size_class"),
        F.explode(F.slice("shingles", 1, F.least(spare, F.col("item_shingles")))).alias("shingle"),
    )


def _verified(documents: DataFrame, known: DataFrame, candidates: DataFrame, containment: float) -> DataFrame:
    """Candidates whose full shingle sets confirm the share."""
    suspects = documents.join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    wanted = known.select("item_id", "item_shingles", F.explode("shingles").alias("shingle"))
    shared = (
        with_shingles(suspects, "text")
        .select("doc_id", F.explode(F.array_distinct("shingles")).alias("shingle"))
        .join(broadcast_if_small(wanted), "shingle")
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg(F.countDistinct("shingle").alias("shared"))
    )
    ratio = F.col("shared") / F.col("item_shingles")
    return (
        shared.where(ratio >= containment - 1e-9)
        .join(candidates, ["doc_id", "item_id"], "left_semi")
        .select("doc_id", "item_id", "shared", "item_shingles", ratio.alias("containment"))
    )
