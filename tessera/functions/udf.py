"""User code on the Arrow path: per-partition functions with lifecycle hooks, Python combiners, and
splitting one row's work into ranges.

Column expressions stay the first choice; these run Python over Arrow batches only where a user
function cannot be written as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package


def par_do(
    df: DataFrame,
    process: Callable[[pd.DataFrame, Any], pd.DataFrame],
    schema: str,
    setup: Callable[[], Any] | None = None,
    teardown: Callable[[Any], None] | None = None,
    start_bundle: Callable[[Any], None] | None = None,
    finish_bundle: Callable[[Any], pd.DataFrame | None] | None = None,
) -> DataFrame:
    """Run ``process(batch, context)`` over Arrow batches of each partition, with lifecycle hooks.

    ``setup`` runs once per partition task and returns a context (a client, a model ...);
    ``start_bundle``/``finish_bundle`` wrap the partition (a bundle); ``finish_bundle`` may emit a
    last frame; ``teardown`` runs even when processing fails.
    """

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = setup() if setup else None
        try:
            if start_bundle:
                start_bundle(ctx)
            for batch in batches:
                out = process(batch, ctx)
                if out is not None and len(out):
                    yield out
            if finish_bundle:
                last = finish_bundle(ctx)
                if last is not None and len(last):
                    yield last
        finally:
            if teardown:
                teardown(ctx)

    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class CombineFn:
    """A mergeable aggregation written in Python.

    ``create()`` -> accumulator; ``add(acc, values: pd.DataFrame)`` -> accumulator;
    ``merge(accs: list)`` -> accumulator; ``extract(acc)`` -> dict of output columns.
    Accumulators travel between stages as pickled bytes, so any Python value works.
    """

    create: Callable[[], Any]
    add: Callable[[Any, pd.DataFrame], Any]
    merge: Callable[[list], Any]
    extract: Callable[[Any], dict]


def combine_per_key(df: DataFrame, keys: list[str], fn: CombineFn, out_schema: str) -> DataFrame:
    """Aggregate per key with a Python :class:`CombineFn` in two stages.

    Stage one builds one accumulator per key inside every input partition (``mapInPandas``), so only
    accumulators are shuffled; stage two merges the accumulators of each key (``applyInPandas``) and
    extracts the result. A hot key costs one accumulator per partition, never its rows.
    """
    import pickle

    ship_package(df.sparkSession)
    key_fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for batch in batches:
            for k, group in batch.groupby(keys, dropna=False, sort=False):
                k = k if isinstance(k, tuple) else (k,)
                accs[k] = fn.add(accs[k] if k in accs else fn.create(), group)
        if accs:
            rows = [dict(zip(keys, k), _acc=pickle.dumps(a)) for k, a in accs.items()]
            yield pd.DataFrame(rows)

    def final(group: pd.DataFrame) -> pd.DataFrame:
        acc = fn.merge([pickle.loads(b) for b in group["_acc"]])
        out = {k: [group[k].iloc[0]] for k in keys}
        out.update({c: [v] for c, v in fn.extract(acc).items()})
        return pd.DataFrame(out)

    accs = df.mapInPandas(partial, f"{key_fields}, _acc binary")
    return accs.groupBy(*keys).applyInPandas(final, out_schema)


def expand_ranges(df: DataFrame, start: str, end: str, chunk: int, partitions: int | None = None) -> DataFrame:
    """Split each row's half-open range ``[start, end)`` into chunks of at most ``chunk`` (splittable
    work): one row per chunk with ``chunk_start``/``chunk_end``, redistributed over ``partitions``."""
    starts = F.sequence(F.col(start), F.col(end) - 1, F.lit(chunk).cast("bigint"))
    out = df.withColumn("chunk_start", F.explode(F.when(F.col(end) > F.col(start), starts))).withColumn(
        "chunk_end", F.least(F.col("chunk_start") + F.lit(chunk), F.col(end))
    )
    return out.repartition(partitions) if partitions else out
