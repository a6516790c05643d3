"""Row routing: numbered partitions, tagged multi-outputs, keyed de-duplication, grouping into lists.

Routing evaluates the routing expression once, on a persisted frame, then each output is a filter of
it; outputs may have different columns. Out-of-range partition numbers fail the job rather than
silently dropping rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition(df: DataFrame, n: int, index: Column, storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> list[DataFrame]:
    """Split ``df`` into ``n`` outputs by ``index`` (0-based); an index outside [0, n) is an error."""
    checked = F.when((index >= 0) & (index < n), index.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("partition index out of range [0, %d): " % n), index.cast("string")))
    )
    tagged = df.withColumn("_part", checked).persist(storage)
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(n)]


def multi_output(
    df: DataFrame, tag: Column, outputs: dict[str, list[Column] | None], storage: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> dict[str, DataFrame]:
    """Route rows to named outputs by ``tag``; each output may project its own columns (None: all)."""
    tagged = df.withColumn("_tag", tag).persist(storage)
    out = {}
    for name, cols in outputs.items():
        part = tagged.where(F.col("_tag") == name).drop("_tag")
        out[name] = part.select(*cols) if cols else part
    return out


def distinct_by(df: DataFrame, keys: list[str], prefer: list[Column] | None = None) -> DataFrame:
    """One row per key. With ``prefer`` the survivor is the first row in that order (repeatable);
    without it any row survives."""
    if not prefer:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys]
    order = [F.struct(*[p for p in prefer]).alias("_o")]
    best = df.select(*keys, *order, F.struct(*others).alias("_v")).groupBy(*keys).agg(
        F.min_by("_v", "_o").alias("_v")
    )
    return best.select(*keys, "_v.*")


def group_by_key(df: DataFrame, keys: list[str], values: list[str], out: str = "values") -> DataFrame:
    """All values of each key as one list of structs (null values kept inside the structs).

    Use only where the consumer needs the whole group at once; keyed aggregations should use
    ``groupBy().agg()`` so Spark can pre-aggregate before the shuffle.
    """
    return df.groupBy(*keys).agg(F.collect_list(F.struct(*[F.col(v) for v in values])).alias(out))


def to_dict(df: DataFrame, key: str, value: str) -> DataFrame:
    """One map of key to value over the whole input (one value survives per key)."""
    dedup = df.dropDuplicates([key])
    return dedup.agg(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value)))).alias("map"))
