"""Message logs (``payload`` + ``attributes`` + broker ids and times), in batch or as streams.

Event time and record ids usually travel as message attributes. :func:`event_times` reads them with
column expressions, so the same code serves a batch table and a stream; messages without a usable
timestamp go to a quarantine output with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.instants import millis_to_timestamp


def attribute(name: str, attrs: str = "attributes") -> Column:
    """Value of the first attribute with key exactly ``name`` (null when absent or the list is null)."""
    return F.get(F.filter(F.col(attrs), lambda a: a["key"] == F.lit(name)), 0)["value"]


def parse_long(text: Column) -> Column:
    """A base-10 64-bit integer (optional sign), or null when the text is not one."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def event_times(messages: DataFrame, attr: str = "timestamp_ms") -> tuple[DataFrame, DataFrame]:
    """Split messages into ``(msg_id, event_ts, payload)`` rows and quarantined rows with a reason."""
    raw = attribute(attr)
    ms = parse_long(raw)
    tagged = messages.select(
        "msg_id",
        "payload",
        "publish_ts",
        raw.alias("_raw"),
        millis_to_timestamp(ms).alias("event_ts"),
        F.when(F.col("attributes").isNull(), "no attributes")
        .when(raw.isNull(), f"no {attr} attribute")
        .when(ms.isNull(), f"{attr} is not a 64-bit integer")
        .alias("reason"),
    )
    good = tagged.where(F.col("reason").isNull()).select("msg_id", "event_ts", "payload")
    bad = tagged.where(F.col("reason").isNotNull()).select("msg_id", "publish_ts", "payload", F.col("_raw").alias("raw_value"), "reason")
    return good, bad


def dedupe_messages(messages: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """One row per message id (batch). Redelivered copies are identical, so any survivor is exact."""
    return messages.dropDuplicates([id_col])


def first_deliveries(batch: DataFrame, ids: str, batch_id: int, id_col: str = "msg_id", ts_col: str = "publish_ts") -> DataFrame:
    """Messages of a micro-batch whose id no earlier batch has brought, one each.

    A redelivered message keeps its publish time, so ids are kept in files by publish hour under ``ids``, and a batch
    is compared with those of its own hours only, whatever order messages arrive in. No stream state grows;
    folders of hours that are no longer redelivered can be archived at any time. A replayed batch replaces its files.
    """
    spark, hour = batch.sparkSession, F.date_format(ts_col, "yyyyMMddHH").alias("hour")
    fresh = batch.dropDuplicates([id_col])
    if batch_id:
        hours = [r["hour"] for r in batch.select(hour).distinct().collect()]
        known = spark.read.schema(f"{id_col} {dict(batch.dtypes)[id_col]}, batch long, hour string").parquet(ids)
        known = known.where((F.col("batch") < batch_id) & F.col("hour").isin(hours)).select(id_col)
        fresh = fresh.join(known, id_col, "left_anti")
    fresh.select(id_col, hour).repartition("hour").write.mode("overwrite").partitionBy("hour").parquet(f"{ids}/batch={batch_id}")
    return fresh


def with_attributes(messages: DataFrame, new: dict[str, Column]) -> Column:
    """The messages' attributes with some set anew, as a list of key and value with each key once, ascending.

    Of a repeated key the first entry counts; entries without a key are dropped.
    """
    own = F.coalesce("attributes", F.array().cast(messages.schema["attributes"].dataType))
    own = F.filter(own, lambda a: a["key"].isNotNull() & ~a["key"].isin(*new))
    first = F.filter(own, lambda a, i: F.array_position(F.transform(own, lambda b: b["key"]), a["key"]) == i + 1)
    added = [F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in new.items()]
    return F.array_sort(F.concat(first, F.array(*added)))
