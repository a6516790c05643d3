"""From raw documents to packed training sequences, in five stages.

Documents without a recognisable language go first, then lines that repeat across documents, documents that
are near copies of an earlier one, and documents that hold benchmark items. What is left is tokenised and
packed. Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jaccard import near_duplicate_sets
from tessera.llm.languages import UNKNOWN, identify_languages, learn_profiles
from tessera.llm.leaks import find_items
from tessera.llm.lines import remove_repeated_lines
from tessera.llm.packing import pack_documents
from tessera.llm.steps import join_stored, read, setting, stored

#: Text handed to a Python worker at once. Workers outlive their stage and keep what a batch took, beside the later stages.
BATCH_BYTES = 2 << 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, for which no language can be told."""
    return identify_languages(docs, learn_profiles(docs)).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which nothing else is left."""
    cleaned = remove_repeated_lines(docs)
    left = cleaned.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most of its five-word shingles."""
    copies = stored(near_duplicate_sets(docs).where("doc_id <> component_id").select("doc_id"), "copies")
    return join_stored(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = stored(find_items(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return join_stored(docs, leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4,096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
