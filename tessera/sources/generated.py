"""Generated rows: number sequences in batch, and a rate-limited unbounded sequence as a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_sequence(
    spark: SparkSession,
    start: int,
    end: int | None = None,
    rows_per_second: int | None = None,
    timestamp: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Numbers ``start, start+1, ...`` as column ``value``.

    With ``end`` the sequence is bounded (a batch DataFrame split over ``partitions``). Without it the
    sequence is unbounded: a stream emitting ``rows_per_second`` numbers per second. ``timestamp`` (an
    expression over ``value``) becomes the ``ts`` column; by default a stream carries its generation
    time and a batch has no time column.
    """
    if end is not None:
        df = spark.range(start, end, numPartitions=partitions).select(F.col("id").alias("value"))
        return df.withColumn("ts", timestamp) if timestamp is not None else df
    stream = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", rows_per_second or 1)
        .load()
        .select((F.col("value") + F.lit(start)).alias("value"), F.col("timestamp").alias("ts"))
    )
    return stream.withColumn("ts", timestamp) if timestamp is not None else stream
