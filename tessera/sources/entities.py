"""A keyed entity store on Parquet snapshots: upserts, deletes, mutation logs, key-range scans.

Layout of a store folder::

    <store>/snapshots/<id>/   one complete Parquet snapshot per write
    <store>/_current/         append-only pointers; the greatest names the live snapshot

An entity is a row with key columns ``key_namespace`` (null: the default namespace), ``key_kind`` and
``key_name``, plus property columns. A write builds the complete new snapshot (old entities whose key is
not written, plus the written ones) with an anti join and a union, and only then publishes a pointer to
it, so readers never see a half-written store and a failed write leaves the old snapshot live. Writing
the same rows again yields the same content, so upserts are idempotent.

Property columns carry ``{"indexed": false}`` field metadata when written unindexed; Parquet keeps
Spark field metadata, so the flag survives the round trip.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import pointers

KEY_COLUMNS = ["key_namespace", "key_kind", "key_name"]


def current_snapshot(spark: SparkSession, store: str) -> str | None:
    name = pointers.current(spark, store)
    return None if name is None else store.rstrip("/") + "/snapshots/" + name


def read_entities(
    spark: SparkSession,
    store: str,
    namespace: str | None = None,
    kind: str | None = None,
    any_namespace: bool = False,
) -> DataFrame | None:
    """Entities of the live snapshot, optionally restricted to a namespace (null = default) and kind."""
    snap = current_snapshot(spark, store)
    if snap is None:
        return None
    df = spark.read.parquet(snap)
    if not any_namespace:
        df = df.where(F.col("key_namespace").eqNullSafe(F.lit(namespace).cast("string")))
    if kind is not None:
        df = df.where(F.col("key_kind") == kind)
    return df


def _unindexed(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.name in KEY_COLUMNS:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).alias(f.name, metadata={**(f.metadata or {}), "indexed": False}))
    return df.select(*cols)


def _key_match(a: DataFrame, b: DataFrame):
    cond = None
    for k in KEY_COLUMNS:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    return cond


def write_snapshot(spark: SparkSession, store: str, entities: DataFrame) -> str:
    snapshot_id = uuid.uuid4().hex
    path = store.rstrip("/") + "/snapshots/" + snapshot_id
    entities.write.mode("errorifexists").parquet(path)
    pointers.publish(spark, store, snapshot_id)
    return path


def upsert_entities(spark: SparkSession, store: str, entities: DataFrame, indexed: bool = False) -> DataFrame:
    """Replace (or create) the entities with the given keys; all other entities are kept.

    Rows with an incomplete key (null kind or name) are rejected with an error. When several rows share
    a key, one of them is stored.
    """
    checked = entities.withColumn(
        "key_name",
        F.when(F.col("key_name").isNull() | F.col("key_kind").isNull(), F.raise_error(F.lit("entity key is incomplete"))).otherwise(
            F.col("key_name")
        ),
    )
    incoming = checked.dropDuplicates(KEY_COLUMNS)
    if not indexed:
        incoming = _unindexed(incoming)
    old = read_entities(spark, store, any_namespace=True)
    if old is not None:
        written = incoming.select(*KEY_COLUMNS)
        kept = old.join(written, _key_match(old, written), "left_anti")
        incoming = kept.unionByName(incoming, allowMissingColumns=True)
    path = write_snapshot(spark, store, incoming)
    return spark.read.parquet(path)


def delete_entities(spark: SparkSession, store: str, keys: DataFrame) -> DataFrame:
    """Remove the entities whose keys are listed (absent keys are ignored)."""
    old = read_entities(spark, store, any_namespace=True)
    if old is None:
        raise ValueError(f"no entity store at {store}")
    k = keys.select(*KEY_COLUMNS)
    kept = old.join(k, _key_match(old, k), "left_anti")
    path = write_snapshot(spark, store, kept)
    return spark.read.parquet(path)


def latest_mutations(mutations: DataFrame) -> DataFrame:
    """Last mutation per entity key of a log with ``seq, namespace, kind, key_name, op, properties``.

    A partial/final ``max(struct(seq, ...))`` per key, so a key changed thousands of times costs one
    pre-aggregated row per input partition.
    """
    valid = mutations.where(F.col("key_name").isNotNull() & F.lower("op").isin("upsert", "delete"))
    last = valid.groupBy("namespace", "kind", "key_name").agg(
        F.max(F.struct(F.col("seq"), F.lower("op").alias("op"), F.col("properties"))).alias("_m")
    )
    return last.select("namespace", "kind", "key_name", F.col("_m.seq").alias("last_seq"), F.col("_m.op").alias("op"), F.col("_m.properties").alias("properties"))


def rejected_mutations(mutations: DataFrame) -> DataFrame:
    """Mutations that cannot be applied, with a reason (incomplete key or unknown operation)."""
    reason = F.when(F.col("key_name").isNull(), "incomplete key: key_name is null").when(
        ~F.lower("op").isin("upsert", "delete"), F.concat(F.lit("unknown operation: "), F.col("op"))
    )
    return mutations.withColumn("reason", reason).where(F.col("reason").isNotNull())


def apply_mutation_log(spark: SparkSession, store: str, mutations: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Apply a log of upserts and deletes (in ``seq`` order) to the store; return the live entities.

    Entities touched by the log take their last mutation: kept with its properties when it is an
    upsert, removed when it is a delete. Entities not in the log are kept. Rejected mutations go to
    ``quarantine``. Applying the same log again yields the same store.
    """
    if quarantine:
        rejected_mutations(mutations).write.mode("errorifexists").parquet(quarantine)
    last = latest_mutations(mutations).select(
        F.col("namespace").alias("key_namespace"),
        F.col("kind").alias("key_kind"),
        "key_name",
        "op",
        "properties",
        "last_seq",
    )
    old = read_entities(spark, store, any_namespace=True)
    if old is not None:
        # The store and the log meet in one keyed max by sequence number: an entity already stored
        # from a later mutation than any in the log is kept, so replaying an old log changes nothing.
        stored = old.select(*KEY_COLUMNS, F.lit("upsert").alias("op"), "properties", "last_seq")
        both = stored.unionByName(last).groupBy(*KEY_COLUMNS).agg(
            F.max(F.struct("last_seq", "op", "properties")).alias("_m")
        )
        last = both.select(*KEY_COLUMNS, "_m.op", "_m.properties", "_m.last_seq")
    merged = last.where(F.col("op") == "upsert").drop("op")
    path = write_snapshot(spark, store, merged)
    return spark.read.parquet(path)


def scan_key_range(df: DataFrame, start: str | None, end: str | None, key: str = "key_name", predicate=None) -> DataFrame:
    """Rows with ``start <= key < end`` (either bound optional) that satisfy an optional row filter."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(key) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(key) < F.lit(end))
    if predicate is not None:
        cond = cond & predicate
    return df.where(cond)


def entity_schema(properties: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType(), k == "key_namespace") for k in KEY_COLUMNS] + list(properties.fields)
    )
