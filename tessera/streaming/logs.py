"""Streaming jobs over the game message log: deduplication, replay into a keyed log, bounded reads,
and an idempotent table of parsed plays with a rejects table."""

from __future__ import annotations

import math
import threading
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.instants import millis_to_timestamp
from tessera.functions.payloads import decode_payloads, encode_payloads
from tessera.plans.game import bad_payloads, parse_plays, with_play_fields
from tessera.session import ship_package, work_dir
from tessera.sources import messages as msg
from tessera.streaming import runtime as rt


def dedupe_by_id(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the log and drop redelivered messages, however late they or the first deliveries come."""
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    output = output or work_dir(spark, "deduped_messages")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = msg.first_deliveries(batch, output + "/ids", batch_id)
        rt.append_batch(fresh.select("msg_id", "publish_ts", "payload"), output + "/data", batch_id)

    rt.run(log.writeStream.foreachBatch(write_batch), trigger, output + "/_checkpoint")
    return spark.read.parquet(output + "/data").select("msg_id", "publish_ts", "payload")


def republish_plays(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream valid plays, once each, into a second message log whose attributes carry event time and id.

    Later jobs take both from the attributes ``timestamp_ms`` and ``msg_id`` without parsing the payload. The log is a
    folder of batches; a batch that is replayed after a failure replaces its own messages.
    """
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    output = output or work_dir(spark, "republished_plays")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = msg.first_deliveries(batch, output + "/ids", batch_id)
        plays = with_play_fields(fresh, "attributes").where("valid")
        attributes = msg.with_attributes(plays, {"timestamp_ms": F.col("event_ms"), "msg_id": F.col("msg_id")})
        rt.append_batch(plays.select("payload", attributes.alias("attributes")), output + "/messages", batch_id)

    rt.run(log.writeStream.foreachBatch(write_batch), trigger, output + "/_checkpoint")
    return spark.read.parquet(output + "/messages").select("payload", "attributes")


def dedupe_by_id_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch form of :func:`dedupe_by_id`."""
    log = spark.read.parquet(f"{source_dir}/game_messages.parquet")
    return msg.dedupe_messages(log).select("msg_id", "publish_ts", "payload")


def message_event_times(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Event time and id of each message from its attributes; unusable timestamps are quarantined."""
    log = spark.read.parquet(f"{source_dir}/game_messages.parquet")
    good, bad = msg.event_times(log)
    quarantine = quarantine or work_dir(spark, "message_quarantine")
    bad.write.mode("errorifexists").parquet(quarantine)
    return good


def binary_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays from binary messages of two encodings as typed rows, and each as Avro for readers that know only that.

    A message that can't be read keeps its row, with null in the play's columns.
    """
    ship_package(spark)
    log = spark.read.parquet(f"{source_dir}/binary_messages.parquet")
    schema = "user string, team string, score int, event_ms bigint"
    own = [decode_payloads(F.when(F.col("encoding") == e, F.col("payload")), e, schema) for e in ("avro", "protobuf")]
    plays = log.select("msg_id", "encoding", F.coalesce(*own).alias("play"))
    event_ts = millis_to_timestamp(F.col("play.event_ms")).alias("event_ts")
    avro = encode_payloads(F.col("play"), "avro", schema).alias("avro")
    return plays.select("msg_id", "encoding", "play.user", "play.team", "play.score", event_ts, avro)


def to_keyed_records(log: DataFrame) -> DataFrame:
    """Log records ``key`` (message id as decimal text), ``value`` (payload), ``record_ts`` (publish time)."""
    return log.select(F.col("msg_id").cast("string").alias("key"), F.col("payload").alias("value"), F.col("publish_ts").alias("record_ts"))


def replay_message_log(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Copy the message log, read as a stream, into a keyed log sink; restarts resume from the checkpoint.

    With ``sink_format="kafka"`` and ``sink_options`` naming the brokers and topic the records go to a
    Kafka topic (key, value, timestamp); the default file log keeps the same columns.
    """
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    records = to_keyed_records(log)
    output = output or work_dir(spark, "replayed_log")
    writer = records.writeStream.format(sink_format).outputMode("append")
    for k, v in (sink_options or {}).items():
        writer = writer.option(k, v)
    target = None if sink_format == "kafka" else output + "/data"
    rt.run(writer, trigger, output + "/_checkpoint", target)
    return spark.read.parquet(output + "/data") if target else records


def bounded_message_read(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    max_records: int = 10_000,
    max_seconds: float | None = None,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Read at most ``max_records`` records from the message stream, or for ``max_seconds``, then stop the stream.

    ``max_files_per_trigger`` files are read at a time, and none once the limit is reached. Time is looked at between
    these batches. Records count once they are written, so a restart with the same ``output`` keeps to the same limit.
    """
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger).select("msg_id", "publish_ts", "payload")
    output = output or work_dir(spark, "bounded_read")
    ends = time.monotonic() + max_seconds if max_seconds is not None else math.inf
    done = threading.Event()
    rt.append_batch(spark.createDataFrame([], log.schema), output + "/data", -1)  # so that there is a table to read

    def written(up_to: int) -> int:
        return spark.read.parquet(output + "/data").where(F.col("batch") <= up_to).count()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        left = max_records - written(batch_id - 1)
        if left <= 0 or time.monotonic() >= ends:
            done.set()
            raise InterruptedError("the read has reached its limit")  # this batch stays unread
        rt.append_batch(batch.limit(left), output + "/data", batch_id)
        if written(batch_id) >= max_records or time.monotonic() >= ends:
            done.set()

    query = rt.start(log.writeStream.foreachBatch(write_batch), rt.REPLAY, output + "/_checkpoint")
    try:
        while not (query.awaitTermination(0.2) or done.is_set()):
            pass
    except StreamingQueryException:
        if not done.is_set():
            raise
    query.stop()
    return spark.read.parquet(output + "/data").drop("batch")


def stream_plays_to_table(
    spark: SparkSession,
    source_dir: str,
    output: str | None = None,
    trigger: dict = rt.REPLAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream parsed plays into a table keyed by message id; bad payloads go to a rejects table.

    Redeliveries are dropped by id; each micro-batch is written to
    its own batch folder (replaced when the batch is replayed), so a restart inserts nothing twice.
    """
    log = rt.read_table_stream(spark, source_dir, "game_messages", max_files_per_trigger)
    output = output or work_dir(spark, "plays_table")
    table, rejects = output + "/plays", output + "/rejects"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = msg.first_deliveries(batch, output + "/ids", batch_id).persist()
        try:
            plays = parse_plays(batch).select("msg_id", "user", "team", "score", "event_ts")
            rt.append_batch(plays, table, batch_id)
            rt.append_batch(bad_payloads(batch).select("msg_id", "payload", "reason"), rejects, batch_id)
        finally:
            batch.unpersist()

    rt.run(log.writeStream.foreachBatch(write_batch), trigger, output + "/_checkpoint")
    return spark.read.parquet(table).select("msg_id", "user", "team", "score", "event_ts")
