"""Binary files stored as a table of fixed-size chunks, and reassembled from it.

Large files become many rows of at most ``chunk_size`` bytes, so no single row or task has to hold a
whole file while it is stored, moved or filtered; reassembly orders a file's chunks by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_SCHEMA = "file_name string, length bigint, chunk_no int, data binary"


def read_blob_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files matching ``pattern`` as ``file_name, length, content`` (one row per file).

    Spark's file sources skip zero-length files, so empty files do not appear.
    """
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "length", "content")


def to_chunks(files: DataFrame, chunk_size: int = 255 * 1024) -> DataFrame:
    """One row per chunk of each file's ``content``: ``file_name, length, chunk_no, data``."""
    n = F.greatest(F.lit(1), F.ceil(F.col("length") / F.lit(chunk_size))).cast("int")
    exploded = files.select("file_name", "length", "content", F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk_no"))
    return exploded.select(
        "file_name",
        "length",
        "chunk_no",
        F.substring("content", F.col("chunk_no") * F.lit(chunk_size) + 1, chunk_size).alias("data"),
    )


def write_blobs(files: DataFrame, path: str, chunk_size: int = 255 * 1024) -> None:
    """Store files as a Parquet table of chunks."""
    to_chunks(files, chunk_size).write.mode("errorifexists").parquet(path)


def from_chunks(chunks: DataFrame) -> DataFrame:
    """Reassemble ``file_name, length, content`` from a chunk table (chunks in number order)."""
    ordered = chunks.groupBy("file_name", "length").agg(F.array_sort(F.collect_list(F.struct("chunk_no", "data"))).alias("c"))
    content = F.aggregate("c", F.lit(b"").cast("binary"), lambda acc, x: F.concat(acc, x["data"]))
    return ordered.select("file_name", "length", content.alias("content"))


def read_blobs(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Files of a chunk table, optionally only the named ones (the filter reaches the scan)."""
    chunks = spark.read.parquet(path)
    if names is not None:
        chunks = chunks.where(F.col("file_name").isin(names))
    return from_chunks(chunks)
