"""Assignment of documents to storage shards by a weighted hash tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number from a hash of the document's key and
the child's name, scaled by the child's weight, and the lowest draw wins. A child's draw depends on nothing
else, so a change of weights moves documents only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import dense_rank_in, read, stored

RACKS_PER_REGION, SHARDS_PER_RACK = 2, 2

Tree = dict  # name -> subtree, or (shard number, weight)


def shard_tree(shards: int) -> Tree:
    """Shards of weight 1, two to a rack and two racks to a region; a full tree grows by a new region."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // SHARDS_PER_RACK
        region = tree.setdefault(f"region-{rack // RACKS_PER_REGION}", {})
        region.setdefault(f"rack-{rack}", {})[f"shard-{s}"] = (s, 1.0)
    return tree


def weight(node: Tree | tuple[int, float]) -> float:
    return node[1] if isinstance(node, tuple) else sum(weight(child) for child in node.values())


def place(key: Column, node: Tree | tuple[int, float]) -> Column:
    """The shard number that ``key`` reaches from ``node``; children of weight 0 get nothing."""
    if isinstance(node, tuple):
        return F.lit(node[0])
    children = {name: child for name, child in node.items() if weight(child) > 0}
    if len(children) == 1:
        return place(key, next(iter(children.values())))
    draws = []
    for name, child in sorted(children.items()):
        # 52 bits of the hash as a number between 0 and 1, never 0 or 1 themselves
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight(child))).alias("draw"), F.lit(name).alias("name")))
    won = F.array_min(F.array(*draws))["name"]
    chosen = F.lit(None).cast("int")
    for name, child in children.items():
        chosen = F.when(won == name, place(key, child)).otherwise(chosen)
    return chosen


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard of ``tree``, and in one of ``grown``, the tree planned next.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``, ``slot`` (the
    place in the shard, from 0 without a gap) and ``grown_shard``. Only the id decides the shard, so rows
    that repeat an id share it; a null id is placed like any other value. A null text has size 1 and
    checksum 0.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        place(key, tree).alias("shard"),
        place(key, grown).alias("grown_shard"),
    )
    return dense_rank_in(stored(placed, "shards"), "shard", ["doc_id", "size", "text_crc32"], "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards, and where each would lie with a ninth."""
    placed = assign_shards(read(spark, folder, "documents"), shard_tree(8), shard_tree(9))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
