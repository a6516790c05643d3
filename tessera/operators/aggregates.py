"""Keyed and global aggregations beyond a plain ``groupBy().agg()``.

Everything here is expressed with built-in aggregates and window functions, so Spark plans a partial
(map-side) aggregation before every shuffle and keeps per-key state bounded:

* top-k uses ``row_number() <= k``, which Spark executes with a partial per-partition group limit
  before the shuffle, so no key ever collects more than ``k`` rows per task;
* batching and sorted lists of a hot key are split over salt or time sub-groups first.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_dir


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reuse(df: DataFrame) -> DataFrame:
    """Keep an intermediate that several branches of one plan read, so it is computed once.

    Catalyst does not always recognise the branches as the same subplan (rewrites differ per
    branch), so the input would otherwise be scanned and parsed once per branch. Use it on aggregated
    intermediates, which are far smaller than their input; re-reading raw rows is cheaper than
    materializing them. Blocks are kept in memory and on local disk; a lost executor's blocks are
    recomputed from lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def empty_safe_globally(df: DataFrame, **aggs: Column) -> DataFrame:
    """Global aggregation that always returns one row, even on empty input.

    Sums of an empty input are 0 and means NaN (instead of SQL's null), matching combine semantics.
    Pass ready-made aggregate columns; use :func:`sum0` and :func:`mean_nan` for those defaults.
    """
    return df.agg(*[c.alias(n) for n, c in aggs.items()])


def sum0(c) -> Column:
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def mean_nan(c) -> Column:
    return F.coalesce(F.avg(_col(c)), F.lit(float("nan")))


TYPE_LIMITS = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1), "double": (float("-inf"), float("inf"))}


def min_or_limit(c, dtype: str = "bigint") -> Column:
    """Minimum, or the type's greatest value for an empty input (so minima combine without nulls)."""
    return F.coalesce(F.min(_col(c)), F.lit(TYPE_LIMITS[dtype][1]).cast(dtype))


def max_or_limit(c, dtype: str = "bigint") -> Column:
    """Maximum, or the type's least value for an empty input."""
    return F.coalesce(F.max(_col(c)), F.lit(TYPE_LIMITS[dtype][0]).cast(dtype))


def count_per_element(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Number of occurrences of each distinct row (or of each distinct combination of ``cols``)."""
    cols = cols or df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key under ``order`` (ties must be broken by the caller's order).

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a key with
    millions of rows still ships at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def top_list_per_key(
    df: DataFrame, keys: list[str], order: list[Column], k: int, fields: list[str], out: str
) -> DataFrame:
    """One row per key with an array of the top ``k`` rows (as structs of ``fields``) in ``order``."""
    ranked = top_per_key(df, keys, order, k)
    return ranked.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_rank").alias("r"), *[F.col(f) for f in fields]))),
            lambda x: F.struct(*[x[f].alias(f) for f in fields]),
        ).alias(out)
    )


def top_globally(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (a bounded heap per partition, then one merge)."""
    return df.orderBy(*order).limit(k)


def latest_per_key(df: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """Per key, the greatest ``ts`` and the ``value`` of a row at that time (ties: the greatest value)."""
    return df.groupBy(*keys).agg(F.max(F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))).alias("_m")).select(
        *keys, F.col("_m.t").alias(ts), F.col("_m.v").alias(value)
    )


def approx_unique(c, sample_size: int = 1024) -> Column:
    """Approximate distinct count, exact below ``sample_size`` distinct values.

    Uses a theta sketch with ``2^ceil(log2(sample_size))`` nominal entries: it keeps every value until
    that many are seen, and its relative standard error is about ``1/sqrt(sample_size)``, within the
    ``2/sqrt(sample_size)`` bound of a KMV sample of the same size.
    """
    if sample_size < 16:
        raise ValueError("sample_size must be at least 16")
    lg = max(4, math.ceil(math.log2(sample_size)))
    return F.theta_sketch_estimate(F.theta_sketch_agg(_col(c), lg)).cast("double")


def approx_quantiles(c, n: int, accuracy: int = 10_000) -> Column:
    """``n`` values: exact minimum, ``n - 2`` interior quantiles, exact maximum (ascending array).

    Interior values come from ``percentile_approx`` with relative rank error ``1/accuracy``.
    """
    if n < 2:
        raise ValueError("n must be at least 2")
    interior = [i / (n - 1) for i in range(1, n - 1)]
    parts = [F.array(F.min(_col(c)))]
    if interior:
        parts.append(F.percentile_approx(_col(c), interior, accuracy))
    parts.append(F.array(F.max(_col(c))))
    return F.concat(*parts)


def group_into_batches(
    df: DataFrame,
    keys: list[str],
    size: int,
    order: list[str],
    fields: list[str],
    out: str = "batch",
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Split each key's rows into batches of exactly ``size`` rows, except one smaller batch per key.

    Keys are first counted (a partial/final aggregate). A key gets ``ceil(count / rows_per_task)``
    salt sub-groups, chosen by a hash of the row, so a hot key is spread over many tasks while an
    ordinary key keeps one. Rows are numbered inside each sub-group in parallel, sub-group sizes are
    turned into per-key offsets, and the position ``offset + row number`` decides the batch. Every
    batch is collected from at most ``size`` rows, so no task ever holds a whole hot key.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    per_key = per_key.withColumn("_salts", F.greatest(F.lit(1), F.ceil(F.col("_cnt") / F.lit(rows_per_task))).cast("long"))
    salted = df.join(per_key.drop("_cnt"), keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_salts"))
    )
    counts = salted.groupBy(*keys, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    wk = Window.partitionBy(*keys).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(wk), F.lit(0))).drop("_n")
    ws = Window.partitionBy(*keys, "_salt").orderBy(*order)
    numbered = salted.withColumn("_rn", F.row_number().over(ws) - 1)
    placed = numbered.join(offsets, [*keys, "_salt"])
    placed = placed.withColumn("_batch", F.floor((F.col("_off") + F.col("_rn")) / F.lit(size)))
    return placed.groupBy(*keys, "_batch").agg(F.collect_list(F.struct(*[F.col(f) for f in fields])).alias(out))


def sample_fixed_per_key(df: DataFrame, keys: list[str], n: int, seed: int) -> DataFrame:
    """Uniform sample of ``min(n, rows)`` rows per key, without replacement, repeatable by ``seed``."""
    keyed = df.withColumn("_u", F.rand(seed))
    return top_per_key(keyed, keys, [F.col("_u")], n).drop("_u", "_rank")


def sample_fixed(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Uniform sample of ``min(n, rows)`` rows without replacement, repeatable by ``seed``."""
    return df.withColumn("_u", F.rand(seed)).orderBy("_u").limit(n).drop("_u")


def sample_by_key_hash(df: DataFrame, key: str, fraction: float, buckets: int = 1_000_000) -> DataFrame:
    """Keep every row of a fixed pseudo-random ``fraction`` of keys (all rows of a key or none)."""
    h = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    return df.where(h < F.lit(int(round(fraction * buckets))))


def sorted_values(
    df: DataFrame,
    keys: list[str],
    sort_fields: list[str],
    fields: list[str],
    out: str,
    chunk_col: Column,
) -> DataFrame:
    """One row per key with all of its rows as an array sorted by ``sort_fields``.

    ``chunk_col`` must be monotone in the sort order (for example the hour of a timestamp). Rows are
    sorted per ``(key, chunk)`` in parallel; the per-key step only concatenates pre-sorted chunks in
    chunk order, so the sort work of a hot key is spread over many tasks.
    """
    struct_fields = [*sort_fields, *[f for f in fields if f not in sort_fields]]
    chunked = df.withColumn("_chunk", chunk_col)
    per_chunk = chunked.groupBy(*keys, "_chunk").agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in struct_fields]))).alias("_part")
    )
    joined = per_chunk.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_chunk"), F.col("_part")))).alias("_parts")
    )
    return joined.select(
        *keys,
        F.transform(
            F.flatten(F.transform("_parts", lambda p: p["_part"])),
            lambda x: F.struct(*[x[f].alias(f) for f in fields]),
        ).alias(out),
    )


def combine_fanout(df: DataFrame, keys: list[str], fanout: int, partial: dict, final: dict) -> DataFrame:
    """Two-stage keyed aggregation with a salted intermediate key (hot-key fan-out).

    ``partial``: name -> aggregate over input rows; ``final``: name -> aggregate over partial rows.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(fanout))
    mid = df.withColumn("_salt", salt).groupBy(*keys, "_salt").agg(*[c.alias(n) for n, c in partial.items()])
    return mid.groupBy(*keys).agg(*[c.alias(n) for n, c in final.items()])


def dense_index(df: DataFrame, order: list[str], buckets: int = 256) -> DataFrame:
    """Number the rows ``0 .. n-1`` (column ``idx``) without moving them through one task.

    Rows are spread over ``buckets`` hash buckets; each bucket numbers its rows by ``order`` in
    parallel, and a running sum over the per-bucket counts (``buckets`` rows) gives each bucket's
    offset. The numbering is repeatable for the same input.
    """
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1)
    return numbered.join(F.broadcast(offsets), "_bucket").select(
        *df.columns, (F.col("_off") + F.col("_rn")).cast("bigint").alias("idx")
    )


def ordered_index(df: DataFrame, column: str) -> DataFrame:
    """Number the distinct values of a column ``0 .. n-1`` in their order (column ``idx``); nulls have no number.

    Values are sorted by range partitions, each of which numbers its own after the sizes of those before.
    """
    spark = df.sparkSession
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    values = values.repartitionByRange(column).withColumn("_part", F.spark_partition_id())
    path = work_dir(spark, "ordered_values")
    values.write.parquet(path)
    values = spark.read.schema(values.schema).parquet(path)
    before, total = [], 0
    for part, n in sorted(values.groupBy("_part").agg(F.count(F.lit(1))).collect()):  # a row per partition
        before.append((part, total))
        total += n
    offsets = F.broadcast(spark.createDataFrame(before, "_part int, _before long"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return values.join(offsets, "_part").select(column, (F.col("_before") + place).alias("idx"))


def text_quantiles(df: DataFrame, column: str, parts: int) -> list[str]:
    """``parts + 1`` values that cut a text column into ranges of equally many rows, from the least to the greatest.

    Exact for texts of any kind, which Spark's numeric sketches can't order: values are counted, sorted by range
    partitions, and ranked by the sizes of the partitions before, so no task holds more than its own range, however often one
    value occurs. Nulls don't count; an empty column gives an empty list.
    """
    spark = df.sparkSession
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id())
    path = work_dir(spark, "value_counts")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    before, total = [], 0
    for part, n in sorted(counts.groupBy("part").agg(F.sum("n")).collect()):  # a row per partition
        before.append((part, total))
        total += n
    if not total:
        return []
    offsets = F.broadcast(spark.createDataFrame(before, "part int, before long"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranked = counts.join(offsets, "part").select("value", end.alias("end"))
    ranks = [min(total - 1, i * total // parts) for i in range(parts + 1)]
    return list(ranked.agg(*(F.min(F.when(F.col("end") > r, F.col("value"))) for r in ranks)).first())
