"""Helpers shared by the streaming jobs: table streams, runs to completion, versioned table sinks.

Every streaming job takes a ``trigger`` (a ``DataStreamWriter.trigger`` keyword dict) and a checkpoint
folder. Production runs use a processing-time trigger and run until stopped; tests and one-off replays
use ``{"availableNow": True}``, which processes everything available and stops. A restart with the
same checkpoint resumes after the last committed batch, so nothing is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.session import table_path
from tessera.sources import pointers

REPLAY = {"availableNow": True}


def read_table_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table ``name`` (``<source_dir>/<name>.parquet`` or a folder of parts).

    The schema is taken from the table when the stream starts; new files appearing under the table's
    path are picked up by later micro-batches.
    """
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory():
        return reader.parquet(path)
    # A single-file table: stream its folder, filtered to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def start(writer, trigger: dict, checkpoint: str, path: str | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    return w.start(path) if path is not None else w.start()


def run(writer, trigger: dict, checkpoint: str, path: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Start a query and wait until it has processed the input available now.

    A replay trigger then stops; a continuous trigger keeps the query running (it stays reachable
    through ``spark.streams``), so the caller can read a current result either way.
    """
    q = start(writer, trigger, checkpoint, path)
    if trigger.get("availableNow") or trigger.get("once"):
        q.awaitTermination(timeout_s)
    else:
        q.processAllAvailable()
    return q


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Write a complete version of a table for one micro-batch and make it current.

    The version folder is named by the batch id and overwritten if the batch is replayed after a
    failure, so a replay never adds rows twice; the version is published only after the write.
    """
    version = f"v{batch_id:012d}"
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{version}")
    pointers.publish(df.sparkSession, table, version)


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The current version of a table written by :func:`write_version` (None before the first batch)."""
    version = pointers.current(spark, table)
    if version is None:
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(f"{table.rstrip('/')}/{version}")


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append one micro-batch to a table, idempotently: the batch's folder is replaced on replay.

    A ``batch`` column in ``df`` is dropped (the folder name carries it)."""
    df.drop("batch").write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")


def read_latest(spark: SparkSession, table: str, keys: list[str], up_to: int | None = None) -> DataFrame:
    """Merge-on-read view of a table written with :func:`append_batch` from update-mode output:
    for each key, the row of the latest micro-batch (not after ``up_to``, if given)."""
    from pyspark.sql import functions as F

    rows = spark.read.parquet(table)
    if up_to is not None:
        rows = rows.where(F.col("batch") <= up_to)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(F.col("batch"), *[F.col(v) for v in values])).alias("_m"))
    return latest.select(*keys, *[F.col(f"_m.{v}").alias(v) for v in values])
