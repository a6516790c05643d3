"""Building blocks shared by the operators: stored steps, size-checked joins, dense ranks and linked groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_dir

BROADCAST_BYTES = 16 << 20
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run a block with another value of a session setting, and restore the one before."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back.

    Later steps read the files instead of repeating the work, and a lost executor costs no recomputation.
    The step's shuffle files are removed as soon as it is written; otherwise those of all steps would fill the disks.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with setting(spark, REMOVE_SHUFFLES, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def planned_bytes(df: DataFrame) -> int:
    """Spark's size estimate of a table read from files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_stored(big: DataFrame, small: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with a stored table, which is broadcast if its files are small, and shuffled like ``big`` if not."""
    return big.join(F.broadcast(small) if planned_bytes(small) <= BROADCAST_BYTES else small, on, how)


def dense_rank_in(df: DataFrame, key: str, order: list[str], rank: str, rows_per_task: int = 50_000) -> DataFrame:
    """Number the rows of each ``key`` from 0 without a gap (column ``rank``), splitting keys of any size.

    Rows of a key are spread over buckets by a hash of ``order``; a bucket's rows are numbered in their own
    task, after the sizes of the key's earlier buckets. ``df`` should be a stored table, as it is read twice.
    """
    n = max(1, -(-df.count() // rows_per_task))
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(n)))
    sizes = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (
        bucketed.withColumn("_row", F.row_number().over(inside))
        .join(offsets, [key, "_bucket"])
        .withColumn(rank, F.col("_before") + F.col("_row") - 1)
        .drop("_bucket", "_before", "_row")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node reachable, for every node but the smallest of each
    component itself. Alternates large-star and small-star steps, which need few passes whatever the
    component's size and shape; each pass is stored, so no plan grows and no group is gathered.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    current, seen = stored(pairs.distinct(), "links"), None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")


def linked_groups(
    keyed: DataFrame, about: DataFrame, near: Callable[[str, str], str], confirm: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Components of the links between nodes that share a key, without comparing all pairs of a key.

    ``keyed`` is a stored table of ``key`` and ``node`` (repeats allowed), ``about`` one of ``node`` and a
    struct ``facts``. Of two nodes that share a key, ``near`` gives the SQL condition on their facts that a
    link needs, and ``confirm`` takes distinct pairs (``a``, ``b``) and keeps those that are linked. First
    every node is compared with one node of each of its keys, another for each key, which joins a large group
    of alike rows in one step. Then only nodes of a key that are still in different components are compared, so no
    link that could join two components is lost. Returns ``node`` and ``component`` like :func:`components`.
    """
    turned = F.col("node").bitwiseXOR(F.xxhash64("key"))  # orders the nodes of each key in another way
    leaders = keyed.groupBy("key").agg(F.min(turned).alias("lead"), F.max(turned).alias("last")).where("lead < last")
    leaders = leaders.select("key", F.col("lead").bitwiseXOR(F.xxhash64("key")).alias("lead"))
    shared = stored(
        keyed.join(leaders, "key").where("node <> lead").select("key", "node", "lead").distinct(), "shared-keys"
    )
    pairs = shared.select(F.least("lead", "node").alias("a"), F.greatest("lead", "node").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(about.select(F.col("node").alias(side), F.col("facts").alias(f"{side}_facts")), side)
    links = stored(confirm(stored(pairs.where(near("a_facts", "b_facts")).select("a", "b"), "near-pairs")), "links")
    groups = components(links)
    placed = shared.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("group"))
    mixed = (
        placed.groupBy("key", "group")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "group")).alias("most"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
        .select("key", F.col("most.group").alias("main"))
    )
    members = stored(placed.join(mixed, "key").join(about, "node"), "mixed-keys")
    # by a fixed number of partitions: a few rows here make many comparisons, so they aren't merged by their bytes
    members = members.repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
    strays = members.where("group <> main").selectExpr("key", "node as x", "group as x_group", "facts as x_facts")
    apart = strays.join(
        members, (strays["key"] == members["key"]) & F.expr("x_group <> group") & F.expr(near("x_facts", "facts"))
    )
    pairs = stored(apart.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct(), "near-pairs")
    if pairs.isEmpty():
        return groups
    return components(confirm(pairs).union(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
