"""Runnable corpus jobs: each takes ``(spark, tables_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_table
from blotter.llm.decontamination import contained_items
from blotter.llm.embedding_links import link_embeddings
from blotter.llm.fluency import fluent_documents
from blotter.llm.licences import scan_licences
from blotter.llm.line_dedup import drop_repeated_lines
from blotter.llm.merge_dropout import default_vocabulary, encode_with_dropout
from blotter.llm.merkle_manifest import build_manifest, fold_proof, prove_rows, row_digest
from blotter.llm.near_documents import near_copies
from blotter.llm.sharding import shuffle_into_shards
from blotter.llm.token_records import read_token_records, write_token_records
from blotter.llm.url_rules import PAGE_RULES, judge_urls, site_rule

# Sites whose pages are wanted or unwanted; the longest fitting rule decides.
SITE_RULES = [
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
]

TRAINING_SHARDS = 40
END_OF_DOCUMENT = 2  # the token that closes each document


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share."""
    return contained_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with each repeated or nearly repeated line left in one place only."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their address: host, path, deciding rule and verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + PAGE_RULES).select("page_id", "judged.*")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subword numbers of every document with a tenth of the merges skipped."""
    documents = read_table(spark, tables_dir, "documents")
    return encode_with_dropout(documents, default_vocabulary()).withColumnRenamed("id", "doc_id")


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that people marked as good and harmless."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that read like trusted text, with their perplexity and its limit."""
    documents = read_table(spark, tables_dir, "documents")
    return fluent_documents(documents, trusted_ids(spark, tables_dir)).withColumnRenamed("id", "doc_id")


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies of every document, and which one of it to keep."""
    return near_copies(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("component").alias("component_id"), "kept"
    )


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups among embeddings of one label that point almost the same way."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept"
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices per document: places of the base phrases, labels and a score."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licences(documents).select("doc_id", "licences.*")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document, as a uniform random shuffle.

    The documents move as a whole; of each arrived text its size and checksum are shown.
    """
    text = F.coalesce("row.text", F.lit(""))
    return shuffle_into_shards(read_table(spark, tables_dir, "documents"), "doc_id", TRAINING_SHARDS).select(
        "row.doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the token stream, as read back from its record files."""
    documents = read_table(spark, tables_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    records = read_token_records(write_token_records(documents, vocabulary, END_OF_DOCUMENT))
    return records.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def verify_documents(documents: DataFrame, presented: str) -> DataFrame:
    """Proves every document's place in the dataset with the text in column ``presented``.

    The proofs are those of the documents as they are, so they fail where
    ``presented`` differs from ``text``.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    differs = ~F.col(presented).eqNullSafe(F.col("text"))
    hashed = documents.select(
        "source",
        "doc_id",
        row_digest(*fields, "text").alias("leaf"),
        F.when(differs, row_digest(*fields, presented)).alias("presented_leaf"),
    )
    manifest = build_manifest(hashed, group="source", order="doc_id", digest="leaf")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    folded = fold_proof(F.coalesce("row.presented_leaf", "digest"), "proof")
    return prove_rows(manifest).select(
        F.col("id").alias("doc_id"),
        F.col("digest").alias("leaf"),
        F.col("group_root").alias("subroot"),
        F.lit(manifest.root).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root"),
        (folded == F.lit(manifest.root)).alias("verified"),
    )
