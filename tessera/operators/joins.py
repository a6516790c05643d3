"""Keyed joins, co-grouping and side inputs.

Keys compare null-safely (two null keys are equal), as keys of a keyed collection do. Outer joins take
explicit fillers for the missing side and use a presence flag, so real nulls in a present side survive.

Side inputs are small DataFrames joined to the main input. :func:`broadcast_if_small` broadcasts a
side only after counting its rows against a bound; above the bound the join stays a shuffle join (and
adaptive execution may still pick a broadcast from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(side: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``side`` only when it has at most ``max_rows`` rows (checked by counting)."""
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    left_fill: dict | None = None,
    right_fill: dict | None = None,
) -> DataFrame:
    """Join on ``keys`` (null-safe) with fillers for a missing side in outer joins.

    Output: the keys, then the left value columns, then the right value columns. ``left_fill`` and
    ``right_fill`` map value columns to the value used when that side has no row for the key; columns
    without a filler stay null. A present side's own nulls are kept.
    """
    lv = [c for c in left.columns if c not in keys]
    rv = [c for c in right.columns if c not in keys]
    clash = set(lv) & set(rv)
    if clash:
        raise ValueError(f"value columns on both sides: {sorted(clash)}")
    lt = left.withColumn("_lp", F.lit(True))
    rt = right.withColumn("_rp", F.lit(True))
    j = lt.join(rt, _null_safe_on(lt, rt, keys), how)
    if how in ("full", "outer", "full_outer"):
        key_cols = [F.when(lt["_lp"].isNotNull(), lt[k]).otherwise(rt[k]).alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        key_cols = [rt[k].alias(k) for k in keys]
    else:
        key_cols = [lt[k].alias(k) for k in keys]

    def filled(df_side, cols, present, fill):
        out = []
        for c in cols:
            if fill and c in fill:
                out.append(F.when(present.isNull(), F.lit(fill[c])).otherwise(df_side[c]).alias(c))
            else:
                out.append(df_side[c].alias(c))
        return out

    return j.select(*key_cols, *filled(lt, lv, lt["_lp"], left_fill), *filled(rt, rv, rt["_rp"], right_fill))


def co_group(inputs: dict[str, DataFrame], keys: list[str]) -> DataFrame:
    """Co-group several keyed inputs: one row per key with one array column per input.

    Each array holds the input's rows for the key as structs of its value columns (empty when the key
    is absent from that input). Implemented as a tagged union and one grouping, so all inputs shuffle
    once on the key together.
    """
    tagged = None
    for tag, df in inputs.items():
        vals = [c for c in df.columns if c not in keys]
        t = df.select(*keys, F.lit(tag).alias("_tag"), F.struct(*vals).alias(f"_v_{tag}"))
        tagged = t if tagged is None else tagged.unionByName(t, allowMissingColumns=True)
    aggs = [F.collect_list(F.col(f"_v_{tag}")).alias(tag) for tag in inputs]
    return tagged.groupBy(*keys).agg(*aggs)


def co_group_only(list_col: str, default=None) -> Column:
    """The single value of a co-grouped list; an error when it holds more than one, ``default`` when empty."""
    c = F.col(list_col)
    return F.when(F.size(c) > 1, F.raise_error(F.lit(f"more than one value in {list_col}"))).when(
        F.size(c) == 1, F.get(c, 0)
    ).otherwise(F.lit(default))


def side_singleton(side: DataFrame, column: str, default=None) -> Column:
    """A scalar from a one-row side input as a column (a scalar subquery).

    Many rows are an error; an empty side gives ``default`` (an error when no default is given).
    """
    n = F.count(F.lit(1))
    value = F.when(n > 1, F.raise_error(F.lit("side input has more than one row"))).when(n == 1, F.first(column))
    if default is None:
        value = value.otherwise(F.raise_error(F.lit("side input is empty and has no default")))
    else:
        value = value.otherwise(F.lit(default))
    return side.select(value.alias(column)).scalar()


def unique_map_side(side: DataFrame, key: str, value: str) -> DataFrame:
    """A key/value side input that fails the job when a key has more than one value."""
    return side.groupBy(key).agg(
        F.when(F.count(F.lit(1)) > 1, F.raise_error(F.concat(F.lit("duplicate key in side input: "), F.col(key).cast("string"))))
        .otherwise(F.first(value))
        .alias(value)
    )


def multimap_side(side: DataFrame, key: str, value: str) -> DataFrame:
    """A key to list-of-values side input."""
    return side.groupBy(key).agg(F.collect_list(value).alias(value))


def side_filter(main: DataFrame, side: DataFrame, keys: list[str], keep: bool = True) -> DataFrame:
    """Keep (``keep=True``) or drop main rows whose key is present in ``side``."""
    return main.join(side.select(*keys).distinct(), keys, "left_semi" if keep else "left_anti")
