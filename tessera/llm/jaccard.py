"""Near-duplicate documents by the Jaccard similarity of their word shingles: a parity-sketch join.

Each document is a set of hashed shingles. Documents of one size band are cut into the same number of
blocks by shingle hash, one more than the differences that two similar documents of the band can have, so
similar documents agree in at least one whole block. A block is sketched by XOR-ing its shingles' hashes,
and equal sketches meet in an equi-join. A second sketch toggles one of 1,024 bits per shingle: the Hamming
distance of two such sketches never exceeds the number of differing shingles, which rules out most pairs
before the sets themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.steps import join_stored, linked_groups, read, stored
from tessera.session import ship_package

SKETCH_BITS = 1024
#: Blocks sketched per document and band. Each block of a pair at the threshold agrees with probability
#: 1/e, so longer documents, which have more blocks, miss such a pair with probability (1 - 1/e) ** 40 = 1e-8.
MOST_BLOCKS = 40
#: Up to this many differences, one more block is cut and two blocks must agree, as small blocks say little.
PAIRED_DIFFERENCES = 6


@cache
def size_bands(similar: int, of: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and the most shingles in which a similar pair can differ.

    Sizes of similar sets are in the same band or in adjacent ones. The differences of band k hold for pairs
    whose smaller set is in band k.
    """
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * of // similar)))
    most = [(of - similar) * ((b - 1) + (b - 1) * of // similar) // (of + similar) for b in starts[1:]]
    return np.array(starts), np.array(most)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each document's shingles of ``words`` words (fewer words: all as one)."""
    hashes, _, _, first = texts.words(data, offsets)
    shingles = texts.runs(hashes, words)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(texts.distinct(np.sort(shingles[a : b - words + 1])))
        else:
            out.append(texts.runs(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def digest(mixed: np.ndarray) -> int:
    """One signed 64-bit value that names a set, from its mixed hashes."""
    value = (int(np.bitwise_xor.reduce(mixed)) * 31 + int(mixed.sum())) & 0xFFFFFFFFFFFFFFFF
    return value - (1 << 64) if value >> 63 else value


def block_keys(shingles: np.ndarray, mixed: np.ndarray, band: int, differences: int) -> np.ndarray:
    """Sketches of the blocks of one size band, each made distinct by its band and place."""
    paired = differences <= PAIRED_DIFFERENCES
    blocks = differences + (2 if paired and differences else 1)
    used = min(blocks, MOST_BLOCKS)
    width = (1 << 64) // blocks
    edges = np.searchsorted(shingles, np.array([i * width for i in range(1, used)] + [min(used * width, (1 << 64) - 1)], np.uint64))
    if used == blocks:
        edges[-1] = len(shingles)
    starts = np.concatenate([[0], edges[:-1]])
    full = edges > starts
    sketch = np.zeros(used, dtype=np.uint64)
    if full.any():
        sketch[full] = np.bitwise_xor.reduceat(mixed[: edges[-1]], starts[full])
    keys = texts.mix(sketch + np.arange(1, used + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(band))
    if paired and differences:
        i, j = np.triu_indices(blocks, 1)
        return texts.mix(keys[i] + keys[j] * np.uint64(3))
    # with many blocks, some agree that hold at least two shingles
    return keys if blocks < 24 else keys[edges - starts >= 2]


def sketch_documents(batches: Iterator[pa.RecordBatch], words: int, similar: int, of: int) -> Iterator[pa.RecordBatch]:
    starts, most = size_bands(similar, of)
    for batch in batches:
        for row, end, data, offsets in texts.slices(batch.column(1)):
            sizes, nodes, bits, keys = [], [], [], []
            for s in shingle_sets(data, offsets, words):
                sizes.append(len(s))
                if not len(s):
                    nodes.append(None)
                    bits.append(np.zeros(0, np.int64))
                    keys.append(np.zeros(0, np.int64))
                    continue
                mixed = texts.mix(s)
                nodes.append(digest(mixed))
                odd = np.bincount((s & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
                bits.append(np.packbits(odd.astype(bool)).view(np.int64))
                band = int(np.searchsorted(starts, len(s), side="right")) - 1
                found = [block_keys(s, mixed, band, int(most[band]))]
                if band:
                    found.append(block_keys(s, mixed, band - 1, int(most[band - 1])))
                keys.append(np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, end - row),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    texts.lists(bits, pa.int64()),
                    texts.lists(keys, pa.int64()),
                ],
                ["doc_id", "n_shingles", "node", "bits", "keys"],
            )


def list_shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in texts.slices(batch.column(0)):
            sets = [s for s in shingle_sets(data, offsets, words) if len(s)]
            nodes = [digest(texts.mix(s)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), texts.lists([s.view(np.int64) for s in sets], pa.int64())], ["node", "shingles"]
            )


def near_duplicate_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similar: int = 80, of: int = 100
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similar / of``.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the
    smallest id reachable over links, its own included). Words are runs of characters other than ASCII white
    space, with A-Z lower-cased; a text of fewer than ``words`` words is one shingle. A null text or one
    without words is linked with nothing. Rows that repeat a text are copies and share a component. Ids must
    be integers; a row with a null id keeps a null ``component_id``. Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = stored(
        docs.mapInArrow(
            lambda batches: sketch_documents(batches, words, similar, of),
            "doc_id long, n_shingles long, node long, bits array<long>, keys array<long>",
        ),
        "sketches",
    )
    nodes = stored(
        sketched.where("node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("rep"), F.first(F.struct(F.col("n_shingles").alias("n"), "bits")).alias("facts")),
        "sets",
    )

    def near(a: str, b: str) -> str:
        differing = " + ".join(f"bit_count({a}.bits[{i}] ^ {b}.bits[{i}])" for i in range(SKETCH_BITS // 64))
        return (
            f"least({a}.n, {b}.n) * {of} >= greatest({a}.n, {b}.n) * {similar}"
            f" and ({differing}) * {of + similar} <= {of - similar} * ({a}.n + {b}.n)"
        )

    def confirm(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = stored(nodes.join(ends, "node", "left_semi").select(F.col("rep").alias("doc_id")), "near-documents")
        sets = stored(
            join_stored(docs, wanted, "doc_id", "left_semi")
            .select("text")
            .mapInArrow(lambda batches: list_shingles(batches, words), "node long, shingles array<long>")
            .dropDuplicates(["node"]),
            "near-sets",
        )
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        both = both.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        shared = F.size(F.array_intersect("x", "y"))
        return both.where(shared * (of + similar) >= similar * (F.size("x") + F.size("y"))).select("a", "b")

    groups = linked_groups(sketched.select(F.explode("keys").alias("key"), "node"), nodes, near, confirm)
    grouped = nodes.join(groups, "node", "left").select("node", "rep", F.coalesce("component", "node").alias("group"))
    first = grouped.groupBy("group").agg(F.min("rep").alias("component_id"))
    named = stored(grouped.join(first, "group").select("node", "component_id"), "components")
    joined = sketched.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return near_duplicate_sets(read(spark, folder, "documents"), words=4, similar=85)
