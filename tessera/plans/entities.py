"""Loading tables and JSON lines into the keyed entity store, and querying the store.

Each loader builds entity rows with column expressions (key columns plus typed properties) and hands
them to :func:`tessera.sources.entities.upsert_entities`, which writes a complete new snapshot and
switches to it. Rows with a null key are quarantined instead of stored.

Loader parameters (source, key column, kind, namespace) are plain arguments, so a scheduler can bind
them when it launches the job (a parameterised template).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import text as tx
from tessera.functions.schema import all_text, coerce_by_schema, table_field_types
from tessera.plans.text import format_counts, parse_count_lines
from tessera.session import table_path, work_dir
from tessera.sources import entities as es
from tessera.sources.files import write_text


@dataclass(frozen=True)
class LoadParams:
    """Launch-time parameters of an entity load."""

    key_column: str
    kind: str
    namespace: str | None = None


def to_entities(df: DataFrame, params: LoadParams) -> DataFrame:
    """Entity rows: key columns from the parameters and ``key_column``, every column as a property."""
    return df.select(
        F.lit(params.namespace).cast("string").alias("key_namespace"),
        F.lit(params.kind).alias("key_kind"),
        F.col(params.key_column).cast("string").alias("key_name"),
        *[F.col(c) for c in df.columns],
    )


def load_entities(
    spark: SparkSession, rows: DataFrame, params: LoadParams, store: str, quarantine: str | None = None
) -> DataFrame:
    """Upsert one entity per row into ``store``; return the stored entities of that kind and namespace.

    Rows whose key column is null are written to ``quarantine`` (when given) and not stored.
    """
    if quarantine:
        rows.where(F.col(params.key_column).isNull()).write.mode("errorifexists").parquet(quarantine)
    good = rows.where(F.col(params.key_column).isNotNull())
    es.upsert_entities(spark, store, to_entities(good, params), indexed=False)
    return es.read_entities(spark, store, params.namespace, params.kind)


def table_to_entities(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    params: LoadParams = LoadParams("global_event_id", "NewsEvent", "archive"),
    table: str = "news_events",
) -> DataFrame:
    """Load a table into the entity store: one entity per row, properties keep the column types."""
    store = store or work_dir(spark, "entity_store")
    rows = spark.read.parquet(table_path(source_dir, table))
    return load_entities(spark, rows, params, store)


def table_to_entities_late_schema(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    params: LoadParams = LoadParams("rev_id", "Revision", None),
    table: str = "wiki_revisions",
) -> DataFrame:
    """Entity load whose property types are read from the source schema when the job starts.

    The field types are looked up from the table's schema at run time and applied with
    :func:`coerce_by_schema` in its 64-bit variant, so a new source column needs no job change.
    """
    store = store or work_dir(spark, "entity_store")
    rows = spark.read.parquet(table_path(source_dir, table))
    types = table_field_types(rows.schema)
    typed = rows.select(
        *[
            F.col(c).cast("bigint").alias(c) if t == "INTEGER" else F.col(c).cast("double").alias(c) if t == "FLOAT" else F.col(c)
            for c, t in types.items()
        ]
    )
    return load_entities(spark, typed, params, store)


def table_to_string_entities(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    params: LoadParams = LoadParams("global_event_id", "NewsEventText", "archive"),
    table: str = "news_events",
) -> DataFrame:
    """Entity load in which every property is stored as text (integers in plain decimal)."""
    store = store or work_dir(spark, "entity_store")
    rows = all_text(spark.read.parquet(table_path(source_dir, table)))
    return load_entities(spark, rows, params, store)


# Declared schema of the JSON lines loaded by json_to_entities: field -> table field type.
TAGGED_SCHEMA = {"label": "STRING", "rank": "INTEGER", "score": "FLOAT", "active": "BOOLEAN", "tags": "STRING"}


def json_lines_to_entities(
    spark: SparkSession,
    lines: DataFrame,
    field_types: dict[str, str],
    params: LoadParams,
    store: str,
    order_col: str | None = None,
) -> DataFrame:
    """Type JSON object lines (column ``line``) by a declared schema and upsert them as entities.

    Each field is read as text (nested values as their JSON text) and retyped by its declared type;
    fields not in the schema are dropped. When several lines share a key, the one with the greatest
    ``order_col`` survives (any one without it).
    """
    fields = F.from_json("line", "map<string,string>")
    extra = [order_col] if order_col else []
    texts = lines.select(*extra, *[fields.getItem(f).alias(f) for f in field_types])
    if order_col:
        others = [f for f in field_types if f != params.key_column]
        best = (
            texts.where(F.col(params.key_column).isNotNull())
            .groupBy(params.key_column)
            .agg(F.max(F.struct(F.col(order_col), *[F.col(f) for f in others])).alias("_m"))
        )
        texts = best.select(*[F.col(f) if f == params.key_column else F.col(f"_m.{f}").alias(f) for f in field_types])
    typed = coerce_by_schema(texts.select(*field_types), field_types)
    return load_entities(spark, typed, params, store)


def json_to_entities(
    spark: SparkSession,
    source_dir: str,
    store: str | None = None,
    params: LoadParams = LoadParams("label", "Tagged", "import"),
) -> DataFrame:
    """Load the JSON property lines of the mutation log as ``Tagged`` entities keyed by label."""
    store = store or work_dir(spark, "entity_store")
    log = spark.read.parquet(table_path(source_dir, "entity_mutations"))
    lines = log.where(F.col("properties").isNotNull()).select(F.col("properties").alias("line"), "seq")
    return json_lines_to_entities(spark, lines, TAGGED_SCHEMA, params, store, order_col="seq")


# ---------------------------------------------------------------------------------------------------
# The mutation log


def read_mutations(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "entity_mutations"))


def entity_store_state(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Apply the upsert/delete log to an entity store and return the resulting entities."""
    store = store or work_dir(spark, "entity_store")
    out = es.apply_mutation_log(spark, store, read_mutations(spark, source_dir), quarantine=store.rstrip("/") + "/rejected")
    return out.select(
        F.col("key_namespace").alias("namespace"), F.col("key_kind").alias("kind"), "key_name", "properties", "last_seq"
    )


PROPERTY_FIELDS = "label STRING, rank BIGINT, score DOUBLE, active BOOLEAN"  # typed view of entity properties


def with_next(changes: DataFrame, keys: list[str], order: str, value: str, out: str, width: int = 100_000) -> DataFrame:
    """Add ``value`` of the next row of the same key, by a unique whole number ``order``; null at a key's end.

    Rows are compared within stretches of ``width`` numbers, and the last one of a stretch takes the first value of the key's next
    stretch, so a key with very many rows is not one task. Keys may be null.
    """
    changes = changes.withColumn("_stretch", F.floor(F.col(order) / width))
    inside = Window.partitionBy(*keys, "_stretch").orderBy(order)
    firsts = changes.groupBy(*keys, "_stretch").agg(F.min(F.struct(order, value))[value].alias("_first"))
    later = firsts.withColumn("_later", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_stretch"))).alias("later")
    same = [F.col(f"own.{k}").eqNullSafe(F.col(f"later.{k}")) for k in [*keys, "_stretch"]]
    rows = changes.withColumn("_next", F.lead(value).over(inside)).alias("own").join(later, same)
    return rows.select(*(f"own.{c}" for c in changes.columns if c != "_stretch"), F.coalesce("own._next", "later._later").alias(out))


def entity_version_history(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Every version of every entity with the time it was valid, as a typed table.

    An upsert starts a version, and the entity's next change ends it. Changes that can't be applied, such as those without a
    complete key, go to ``<output>/rejected``.
    """
    log = read_mutations(spark, source_dir)
    output = output or work_dir(spark, "entity_history")
    es.rejected_mutations(log).write.mode("errorifexists").parquet(output + "/rejected")
    valid = log.where(F.col("key_name").isNotNull() & F.lower("op").isin("upsert", "delete"))
    versions = with_next(valid, ["namespace", "kind", "key_name"], "seq", "commit_ts", "valid_to").where(F.lower("op") == "upsert")
    versions = versions.withColumn("p", F.from_json("properties", PROPERTY_FIELDS + ", tags ARRAY<STRING>"))
    history = versions.select("namespace", "kind", "key_name", "seq", F.col("commit_ts").alias("valid_from"), "valid_to", "p.*")
    history.write.mode("errorifexists").parquet(output + "/versions")
    return spark.read.parquet(output + "/versions")


def entity_store_diff(spark: SparkSession, source_dir: str, start: str = "2025-02-01", end: str = "2025-03-01") -> DataFrame:
    """What changed in the entity store between two instants (UTC), for exports that carry only the differences.

    ``change`` is ``added``, ``removed`` or ``changed``; for the last, ``changed_properties`` names what differs as typed
    values. Entities that came and went in between, or were written anew with equal values, have no row. Both states
    come from one grouping of the log, so keys that change thousands of times shuffle one row per input partition.
    """
    log = read_mutations(spark, source_dir).where(F.col("key_name").isNotNull() & F.lower("op").isin("upsert", "delete"))
    change = F.struct("seq", F.lower("op").alias("op"), "properties")

    def state_at(instant: str) -> Column:
        until = F.lit(datetime.fromisoformat(instant).replace(tzinfo=timezone.utc))
        return F.max(F.when(F.col("commit_ts") <= until, change))

    both = log.groupBy("namespace", "kind", "key_name").agg(state_at(start).alias("old"), state_at(end).alias("new"))
    both = both.where("not old.seq <=> new.seq")
    fields = PROPERTY_FIELDS + ", tags ARRAY<STRING>"
    for side in ("old", "new"):
        both = both.withColumn(f"{side}_there", F.coalesce(F.col(f"{side}.op") == "upsert", F.lit(False)))
        both = both.withColumn(f"{side}_values", F.from_json(f"{side}.properties", fields))
    names = sorted(both.schema["new_values"].dataType.names)
    differs = [F.when(~F.col(f"old_values.{n}").eqNullSafe(F.col(f"new_values.{n}")), n) for n in names]
    found = both.withColumn("differing", F.array_compact(F.array(*differs)))
    kind_of = F.when(F.expr("new_there and not old_there"), "added").when(F.expr("old_there and not new_there"), "removed")
    kind_of = kind_of.when(F.expr("old_there and new_there and size(differing) > 0"), "changed")
    found = found.withColumn("change", kind_of).where("change is not null")
    listed = F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>"))
    return found.select("namespace", "kind", "key_name", "change", listed.alias("changed_properties"))


def key_column_losses(df: DataFrame) -> DataFrame:
    """For each column of a table, how many rows a load with it as the key would reject (null) or overwrite (repeated).

    A column can be the key without loss exactly if ``lost_rows`` is 0. Each column is counted from a scan of its own,
    which reads that column alone from a columnar file, so values are compared in their own type.
    """

    def of(column: str) -> DataFrame:
        values = df.groupBy(F.col("`" + column.replace("`", "``") + "`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        there = F.col("value").isNotNull()
        counts = values.agg(
            F.coalesce(F.sum(F.when(~there, F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.coalesce(F.max(F.when(there, F.col("n"))), F.lit(0)).alias("most_frequent"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("all_rows"),
        )
        lost = (F.col("all_rows") - F.col("distinct_values")).alias("lost_rows")
        return counts.select(F.lit(column).alias("column_name"), "nulls", "distinct_values", "most_frequent", lost)

    return reduce(DataFrame.union, map(of, df.columns))


def key_column_report(spark: SparkSession, source_dir: str, table: str = "wiki_revisions") -> DataFrame:
    """Which columns of a table could be its entity key, and what each would cost; see :func:`key_column_losses`."""
    return key_column_losses(spark.read.parquet(table_path(source_dir, table)))


def entity_kind_query(
    spark: SparkSession, source_dir: str, namespace: str = "prod", kind: str = "Player", min_rank: int = 500000
) -> DataFrame:
    """Entities of one namespace and kind whose ``rank`` property exceeds ``min_rank``."""
    store = work_dir(spark, "entity_store")
    es.apply_mutation_log(spark, store, read_mutations(spark, source_dir))
    ents = es.read_entities(spark, store, namespace, kind)
    props = F.from_json("properties", PROPERTY_FIELDS)
    out = ents.select("key_name", props.alias("p")).where(F.col("p.rank") > min_rank)
    return out.select("key_name", F.col("p.rank").alias("rank"), F.col("p.label").alias("label"))


def entity_range_scan(
    spark: SparkSession, source_dir: str, start: str = "article-", end: str = "article."
) -> DataFrame:
    """Entities in any namespace and kind with ``start <= key_name < end`` whose ``active`` is true."""
    store = work_dir(spark, "entity_store")
    es.apply_mutation_log(spark, store, read_mutations(spark, source_dir))
    ents = es.read_entities(spark, store, any_namespace=True)
    active = F.from_json("properties", PROPERTY_FIELDS)["active"]
    out = es.scan_key_range(ents, start, end, predicate=F.coalesce(active, F.lit(False)))
    return out.select(F.col("key_namespace").alias("namespace"), F.col("key_kind").alias("kind"), "key_name", "last_seq")


def word_count_entities(
    spark: SparkSession, source_dir: str, store: str | None = None, output: str | None = None
) -> DataFrame:
    """Store text lines as ``Line`` entities under one ancestor, read them back by ancestor, count words."""
    store = store or work_dir(spark, "entity_store")
    lines = spark.read.parquet(table_path(source_dir, "text_lines"))
    ancestor = F.struct(F.lit("Corpus").alias("kind"), F.lit("shelf").alias("name"))
    ents = lines.select(
        F.lit(None).cast("string").alias("key_namespace"),
        F.lit("Line").alias("key_kind"),
        F.concat_ws("#", "uri", F.col("line_no").cast("string")).alias("key_name"),
        ancestor.alias("key_ancestor"),
        "uri",
        "line_no",
        "line",
    )
    es.upsert_entities(spark, store, ents)
    stored = es.read_entities(spark, store, None, "Line").where(
        (F.col("key_ancestor.kind") == "Corpus") & (F.col("key_ancestor.name") == "shelf")
    )
    words = stored.select(F.explode(tx.ascii_words("line")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    output = output or work_dir(spark, "word_count_entities")
    write_text(format_counts(counts), output)
    return parse_count_lines(spark.read.text(output))
