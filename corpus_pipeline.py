"""Prepares a corpus for training: languages, near copies, repeated passages, benchmark leaks, word pieces.

Each stage takes the documents that the stage before kept and is written out, so
a stage that fails can be run again from its predecessor's table.  Columns that
``documents`` doesn't have are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm import decontamination, language_id, near_duplicates, repeated_passages, word_pieces
from starlens.llm.common import short_batches, stored, table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that are null or without a letter, which have no language, and fill in a missing ``lang``."""
    short_batches(spark)
    found = language_id.language_of(spark, language_id.fit(docs), F.col("text"))["lang"]
    judged = docs.select(*COLUMNS, found.alias("found")).filter(F.col("found") != language_id.UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", "found")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group with 80 percent of their five-word groups in common.

    Of rows that repeat an id and its text, one stays."""
    short_batches(spark)
    found = near_duplicates.near_duplicates(docs, 5, 80)
    copies = found.filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.select(*COLUMNS).join(copies, "doc_id", "left_anti")
    return kept.withColumn("key", F.xxhash64("text")).dropDuplicates(["doc_id", "key"]).drop("key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere; a document goes if nothing is left of it."""
    short_batches(spark)
    found = repeated_passages.cut_repeats(docs.select(*COLUMNS))
    # A cut can fall inside a character; what is left of one is dropped.
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit("")))
    return found.withColumn("text", text).filter(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark, also with other values."""
    leaks = decontamination.contamination(docs, table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(leaks, "doc_id", "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's piece ids and the text that they decode to; a null text has no ids and becomes empty."""
    short_batches(spark)
    coded = word_pieces.encode_and_decode(F.col("text"), word_pieces.model_path()).alias("coded")
    return docs.select("doc_id", "lang", "source", coded).select("doc_id", "lang", "source", "coded.ids", "coded.text")


STAGES = [
    ("language ID", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``, each written as Parquet and read by the next."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
