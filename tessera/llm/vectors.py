"""Near-duplicate vectors by cosine similarity: balanced binary codes in a multi-index of Hamming tables.

Iterative quantisation learns rotations of the vectors for which the signs of the rotated values make
balanced bits that keep angles. The bits are cut into substrings, each with its own table; vectors that agree
in a substring meet in its bucket. Their whole codes rule out most pairs, and the vectors themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.steps import components, read, stored
from tessera.session import ship_package

TRAINING_VECTORS = 8192
ROTATIONS = 6
BLOCK = 1024  # members of a bucket that are compared at once; larger buckets are compared block by block


def learn_codes(sample: np.ndarray, rotations: int = ROTATIONS, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean of unit vectors and projections whose signs are their code bits (at most 64 per rotation).

    One vector alone teaches nothing, so its projections are the axes themselves.
    """
    mean = sample.mean(axis=0)
    if len(sample) < 2:
        return mean, np.eye(len(mean))
    _, axes = np.linalg.eigh(np.cov(sample - mean, rowvar=False).reshape(sample.shape[1], -1))
    axes = axes[:, ::-1][:, :64]
    reduced, found = (sample - mean) @ axes, []
    for seed in range(rotations):
        turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
            turn = (left @ right).T
        found.append(axes @ turn)
    return mean, np.concatenate(found, axis=1)


def unit_rows(column: pa.Array) -> np.ndarray:
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square is too large or small
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def encode(batches: Iterator[pa.RecordBatch], mean: np.ndarray, projections: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each vector's id and the 16-bit substrings of its code."""
    for batch in batches:
        if batch.num_rows:
            bits = (unit_rows(batch.column(1)) - mean) @ projections > 0
            bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 16)))
            code = np.packbits(bits, axis=1).view(np.uint16).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), texts.lists(list(code), pa.int32())], ["vec_id", "code"])


def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with the same value in the first column, from batches sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        groups = table.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist()]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield table.slice(a, b - a)
        rest = table.slice(edges[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _columns(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, codes, and which pairs of rows are to be compared: those of two blocks, or all within one."""
    code = np.stack(group["code"].to_numpy())
    block = group["block"].to_numpy()
    apart = block[:, None] != block[None, :]
    pairs = apart if apart.any() else ~np.eye(len(block), dtype=bool)
    return group["vec_id"].to_numpy(), code, pairs


def close_codes(batches: Iterator[pa.RecordBatch], allowed: float) -> Iterator[pa.RecordBatch]:
    """Rows whose whole code differs from that of another row of their group in few enough bits."""
    for group in by_group(batches):
        if group.num_rows > 1:
            _, code, pairs = _columns(group)
            away = sum(np.bitwise_count(c[:, None] ^ c[None, :]).astype(np.int16) for c in code.T)
            near = ((away <= allowed * code.shape[1] * 16) & pairs).any(axis=1)
            if near.any():
                yield from group.filter(pa.array(near)).combine_chunks().to_batches()


def count_links(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Per row, the vectors linked to it that no earlier table has found, and the least id it reaches here."""
    for group in by_group(batches):
        if group.num_rows < 2:
            continue
        ids, code, pairs = _columns(group)
        rows = unit_rows(group["embedding"].combine_chunks())
        linked = (rows @ rows.T >= similarity) & pairs
        table = int(group["table"][0].as_py())
        new = linked.copy()
        for c in code.T[:table]:
            new &= c[:, None] != c[None, :]
        least = ids.copy()
        while True:
            reached = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (reached == least).all():
                break
            least = reached
        some = linked.any(axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array((new @ group["copies"].to_numpy())[some]), pa.array(least[some])],
            ["vec_id", "links", "least"],
        )


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", similarity: float = 0.9, rotations: int = ROTATIONS
) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity``, and group those that links connect.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (smallest
    id that links reach, its own included) and ``kept`` (whether that is its own). Vectors that are null,
    zero, hold a null or a number that isn't finite, or differ in size from most others link with nothing.
    Equal vectors are compared once. Links are found with high probability, not with certainty; what is
    reported as a link always is one. The rotations are learned from at most ``TRAINING_VECTORS`` vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    size = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = usable.where(F.size("embedding") == size["size"])
    unique = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sample = unique.orderBy(F.xxhash64("first_id"), "first_id").limit(TRAINING_VECTORS).select("embedding").toArrow()
    mean, projections = learn_codes(unit_rows(sample["embedding"].combine_chunks()), rotations)

    codes = unique.select("first_id", "embedding").mapInArrow(
        lambda batches: encode(batches, mean, projections), "vec_id long, code array<int>"
    )
    placed = stored(codes, "codes").select("vec_id", "code", F.posexplode("code").alias("table", "value"))
    sizes = placed.groupBy("table", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    blocked = placed.join(sizes, ["table", "value"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    group = F.xxhash64("table", "value", F.least("block", "other"), F.greatest("block", "other")).alias("group")
    grouped = blocked.select(group, "table", "vec_id", "code", "block").repartition("group").sortWithinPartitions("group")
    # bits differ as often as angles do; half as many again, and a tenth of all, leave room for chance
    allowed = 1.5 * float(np.arccos(similarity) / np.pi) + 0.1
    near = stored(grouped.mapInArrow(lambda batches: close_codes(batches, allowed), grouped.schema), "near-codes")
    full = near.join(unique.withColumnRenamed("first_id", "vec_id"), "vec_id")
    full = full.select("group", "table", "vec_id", "code", "block", "embedding", "copies")
    links = stored(
        full.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(lambda batches: count_links(batches, similarity), "vec_id long, links long, least long"),
        "vector-links",
    )
    groups = components(links.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = (
        unique.join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    whole = vectors.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return whole.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more to each other, whatever their labels."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
