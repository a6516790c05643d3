"""Hard negatives for contrastive training: rows of other labels that score close to an anchor's positives.

Every vector is stored with a summary: the mean and deviation of each of its segments. For two vectors, the
products of the means, plus or minus the products of the deviations, bound the score. A few long segments rule out
rows first, shorter ones rule out more, and only what is left is scored exactly. Anchors go to the tasks in
portions of a fixed size, so each portion costs one pass over the rows and no pair leaves its task unless it may
be among the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.steps import stored
from tessera.llm.texts import lists
from tessera.llm.whitening import matrix_of, quantised, same_length
from tessera.session import ship_package

SEGMENTS = 16
ANCHORS_AT_ONCE = 20_000
BLOCK = 512, 4096  # anchors and rows that are compared at once
NONE = np.iinfo(np.int64).min


def summaries(rows: np.ndarray) -> np.ndarray:
    """Means and deviations of a vector's segments, both times the root of the segment's length, side by side."""
    width = -(-rows.shape[1] // SEGMENTS)
    parts = np.pad(rows, ((0, 0), (0, SEGMENTS * width - rows.shape[1]))).astype(float).reshape(len(rows), SEGMENTS, width)
    means = parts.mean(axis=2)
    return np.hstack([means * np.sqrt(width), np.linalg.norm(parts - means[:, :, None], axis=2)])


def merged(summary: np.ndarray, segments: int) -> np.ndarray:
    """The summary of fewer, longer segments."""
    means, deviations = summary[:, :SEGMENTS], summary[:, SEGMENTS:]
    means, deviations = (x.reshape(len(x), segments, -1) for x in (means, deviations))
    whole = means.sum(axis=2) / np.sqrt(means.shape[2])
    rest = (means**2 + deviations**2).sum(axis=2) - whole**2
    return np.hstack([whole, np.sqrt(np.maximum(rest, 0))])


def promising(anchors: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors and rows, by their summaries, may have a score from ``low`` to ``high`` (given per anchor)."""
    left, right = np.arange(len(anchors)), np.arange(len(rows))
    for segments in (SEGMENTS // 4, SEGMENTS):
        a, r = merged(anchors[left], segments), merged(rows[right], segments)
        middle, spread = a[:, :segments] @ r[:, :segments].T, a[:, segments:] @ r[:, segments:].T
        spread += 1 + 1e-9 * (np.abs(middle) + spread)  # for rounding
        may = (middle + spread >= low[left, None]) & (middle - spread <= high[left, None])
        left, right = left[may.any(axis=1)], right[may.any(axis=0)]
        if not len(left) or not len(right):
            break
    return left, right


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; floating-point arithmetic is exact, and faster, as long as they are small."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2.0**53:
        return a @ b.T
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64)


class Best:
    """The best scores that each of several searches has seen so far; what is below them can't be a result."""

    def __init__(self, searches: int, wanted: int):
        self.scores, self.wanted = np.full((searches, wanted), NONE), wanted

    def take(self, at: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Search and column of each score that may still count; columns stand in order of preference among equals."""
        width, k = scores.shape[1], min(self.wanted, scores.shape[1])
        floor = self.scores[at, 0]
        some = np.flatnonzero((scores.max(axis=1) >= floor) & (scores.max(axis=1) > NONE))
        at, scores, floor = at[some], scores[some], floor[some]
        if k < width:
            edge = np.partition(scores, width - k, axis=1)[:, width - k]
            above = scores > edge[:, None]
            ties = scores == edge[:, None]
            ties &= np.cumsum(ties, axis=1) <= (k - above.sum(axis=1))[:, None]
            keep = above | ties
        else:
            keep = np.ones(scores.shape, dtype=bool)
        keep &= (scores >= floor[:, None]) & (scores > NONE)
        top = np.sort(np.where(keep, scores, NONE), axis=1)[:, width - k :]
        self.scores[at] = np.sort(np.hstack([self.scores[at], top]), axis=1)[:, -self.wanted :]
        row, column = np.nonzero(keep)
        return some[row], column


def search(
    spark_rows: DataFrame, anchors: DataFrame, portions: int, wanted: int, windows: int, same_label: bool, limits: Callable
) -> DataFrame:
    """The best rows for each anchor and score window: ``anchor_id``, ``window``, ``rank``, ``vec_id``, ``score``.

    ``limits`` gives the lowest and highest score of each window from the anchors' column ``scores``.
    """
    found = None
    for portion in range(portions):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        own = {"id": table["vec_id"].to_numpy(), "label": table["label"].to_numpy()}
        own |= {name: matrix_of(table[name].combine_chunks()) for name in ("x", "summary")}
        own["low"], own["high"] = limits(table["scores"].to_pylist())
        shared = spark_rows.sparkSession.sparkContext.broadcast(own)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            best = Best(len(own["id"]) * windows, wanted)
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK[1]):
                    yield from compare(batch.slice(at, BLOCK[1]), own, best)

        def compare(part: pa.RecordBatch, own: dict, best: Best) -> Iterator[pa.RecordBatch]:
            ids, labels = part.column(0).to_numpy(), part.column(1).to_numpy()
            order = np.lexsort([ids, labels]) if same_label else np.argsort(ids, kind="stable")
            ids, labels, x, summary = ids[order], labels[order], matrix_of(part.column(2))[order], matrix_of(part.column(3))[order]
            for label in np.unique(labels) if same_label else [None]:
                rows = np.flatnonzero(labels == label) if same_label else np.arange(len(ids))
                mine = np.flatnonzero(own["label"] == label) if same_label else np.arange(len(own["id"]))
                for begin in range(0, len(mine), BLOCK[0]):
                    a = mine[begin : begin + BLOCK[0]]
                    floors = best.scores[a[:, None] * windows + np.arange(windows), 0]
                    low = np.maximum(own["low"][a], floors)
                    usable = own["low"][a] <= own["high"][a]
                    left, right = promising(
                        own["summary"][a],
                        summary[rows],
                        np.where(usable, low, np.inf).min(axis=1),
                        np.where(usable, own["high"][a], -np.inf).max(axis=1),
                    )
                    if not len(left) or not len(right):
                        continue
                    a, r = a[left], rows[right]
                    scores = exact_scores(own["x"][a], x[r])
                    barred = own["id"][a][:, None] == ids[r] if same_label else own["label"][a][:, None] == labels[r]
                    scores[barred] = NONE
                    for w in range(windows):
                        inside = (scores >= own["low"][a, w, None]) & (scores <= own["high"][a, w, None])
                        some = np.where(inside, scores, NONE)
                        row, column = best.take(a * windows + w, some)
                        if len(row):
                            values = [own["id"][a][row], np.full(len(row), w), ids[r][column], some[row, column]]
                            yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["anchor_id", "window", "vec_id", "score"])

        some = spark_rows.mapInArrow(scan, "anchor_id long, window long, vec_id long, score long")
        place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
        some = stored(some.withColumn("rank", place).where(F.col("rank") <= wanted), "best-scores")
        found = some if found is None else found.unionByName(some)
    if found is None:
        return spark_rows.sparkSession.createDataFrame([], "anchor_id long, window long, vec_id long, score long, rank int")
    return found


def mine_hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    shares: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a score window.

    Scores are inner products of ``floor(scale * c)``; equal ones are ordered by id. A negative must score from
    ``shares[0]`` to ``shares[1]`` percent of the positive. ``anchor`` is a condition on the columns of ``vectors``.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; no row where no negative fits. Rows without an id or label, and vectors that are null
    or hold a null or non-finite number, take no part. A vector shorter than others counts as ending in zeros.
    Of anchors with one id, the one with the smallest label and vector counts; other rows that repeat an id
    are candidates each, but never for their own id. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).cast("long").alias("label"),
        quantised(F.col(vector_col), scale).alias("x"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    rows = same_length(rows.where("vec_id is not null and label is not null and x is not null"), "x")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = lists(list(summaries(matrix_of(batch.column(2)))), pa.float64())
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], found, batch.column(3)], names)

    names = ["vec_id", "label", "x", "summary", "anchor"]
    rows = stored(rows.mapInArrow(summarise, "vec_id long, label long, x array<long>, summary array<double>, anchor boolean"), "summaries")
    first = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "x", "summary")).alias("own"))
    anchors = stored(first.select("vec_id", "own.*"), "anchors")
    portions = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    rows = rows.select("vec_id", "label", "x", "summary")

    def any_score(scores: list) -> tuple[np.ndarray, np.ndarray]:
        return np.full((len(scores), 1), NONE + 1), np.full((len(scores), 1), -(NONE + 1))

    def below_positives(scores: list) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.ones((len(scores), positives), np.int64), np.zeros((len(scores), positives), np.int64)
        for i, own in enumerate(scores):
            for best in own:
                low[i, best["rank"] - 1] = -(-shares[0] * best["score"] // 100)
                high[i, best["rank"] - 1] = shares[1] * best["score"] // 100
        return low, high

    none = F.array().cast("array<struct<rank:int,score:bigint>>")
    good = search(rows, anchors.withColumn("scores", none), portions, positives, 1, True, any_score)
    own = good.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("rank", "score")).alias("scores"))
    bad = search(rows, anchors.join(own, "vec_id"), portions, negatives, positives, False, below_positives)
    good = good.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return bad.join(good, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
