"""Finding benchmark items in documents: edit-distance search over item-sized windows of words.

A random walk over a window's words (the CGK embedding) turns edit distance into Hamming distance: similar
windows agree in most places of their walks. A few places sampled from the walk make a key; windows and items
that share any of several keys are compared in the same task, and the exact edit distance decides. Windows that share
too few word pairs with the items of their size are left out first, which loses none: an edit destroys at
most two pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.steps import read
from tessera.session import ship_package

SAMPLES, PLACES = 8, 2  # keys per walk, each of so many places
RECALL = 0.97  # of windows with as many edits as are allowed, so that some share a key
ITEMS_PER_PASS = 50_000
WINDOWS_AT_ONCE = 10_000
PAIRS_AT_ONCE = 5_000


def walk_keys(windows: np.ndarray, walks: int) -> np.ndarray:
    """Keys of windows of equal size, given as rows of word hashes; one column per sample of each walk."""
    size = windows.shape[1]
    keys = np.zeros((walks * SAMPLES, len(windows)), dtype=np.uint64)
    words = np.concatenate([windows, np.zeros((len(windows), 1), np.uint64)], axis=1).ravel()  # a walk ends on the zeros
    first = np.arange(len(windows)) * (size + 1)
    for walk in range(walks):
        draw = np.random.default_rng([size, walk])
        sampled = draw.integers(0, 2 * size, (SAMPLES, PLACES)).tolist()
        steps = draw.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        samples: list[list[int]] = [[] for _ in steps]
        for s, places in enumerate(sampled):
            for t in set(places):
                samples[t].append(walk * SAMPLES + s)
        at, last = first.copy(), first + size
        for step, own in zip(steps, samples):
            seen = texts.mix(words.take(at) + step)
            for s in own:
                keys[s] += seen
            at += (seen & np.uint64(1)).view(np.int64)
            np.minimum(at, last, out=at)
    return texts.mix(keys.T + np.arange(1, len(keys) + 1, dtype=np.uint64) + np.uint64(size << 20))


def walks_needed(size: int, edits: int, recall: float = RECALL, trials: int = 150) -> int:
    """How many walks find windows of ``size`` words with ``edits`` changes, tried on random windows.

    Half of the trials replace words, the others take some out and put new ones in elsewhere. Walks of changed windows
    drift apart, so long windows need more.
    """
    draw = np.random.default_rng([size, edits])
    whole = draw.integers(1, 1 << 63, (trials, size), dtype=np.uint64)
    changed = whole.copy()
    for i, row in enumerate(changed):
        new = draw.integers(1, 1 << 63, edits, dtype=np.uint64)
        if i % 2:
            row[draw.choice(size, edits, replace=False)] = new
        else:
            moved = edits // 2
            rest = np.delete(row, draw.choice(size, moved, replace=False))
            row[:] = np.insert(rest, draw.integers(0, len(rest) + 1, moved), new[:moved])
    walks = 3
    while True:
        met = (walk_keys(whole, walks) == walk_keys(changed, walks)).any(axis=1).mean()
        if met >= recall:
            return walks
        walks += max(1, walks // 3)


class Items:
    """Words, word pairs and keys of a bounded set of different texts, by size; what tasks need to find them."""

    def __init__(self, by_size: dict[int, np.ndarray], allowed: float):
        self.by_size = by_size  # a row of word hashes per text
        self.edits = {n: int(n * allowed + 1e-9) for n in by_size}
        self.walks = {n: walks_needed(n, self.edits[n]) for n in by_size}
        self.keys, self.owners = {}, {}  # all keys of a size in order, and the row of the text that each is from
        for n, own in by_size.items():
            made = walk_keys(own, self.walks[n])
            order = np.argsort(made, axis=None)
            self.keys[n], self.owners[n] = made.ravel()[order], order // made.shape[1]
        self.least = {n: n - 1 - 2 * self.edits[n] for n in by_size}
        pairs = {n: np.unique(np.concatenate([texts.runs(words, 2) for words in own])) for n, own in by_size.items()}
        self.pairs = np.unique(np.concatenate([*pairs.values()]))
        self.sizes = np.zeros((-(-len(pairs) // 64), len(self.pairs)), np.uint64)  # a bit for each size that has the pair
        for i, own in enumerate(pairs.values()):
            self.sizes[i // 64, np.searchsorted(self.pairs, own)] |= np.uint64(1 << i % 64)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.pairs >> np.uint64(44)] = True

    def in_size(self, i: int, place: np.ndarray) -> np.ndarray:
        """Which of these pairs stand in an item of the i-th size."""
        return (self.sizes[i // 64, place] >> np.uint64(i % 64)) & np.uint64(1) == 1

    def alike(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Windows with few enough edits of a text that shares a key: their rows, the texts' rows, and the edits."""
        size = windows.shape[1]
        keys, own = self.keys[size], self.by_size[size]
        made = walk_keys(windows, self.walks[size])
        begin = np.searchsorted(keys, made)
        window, column = np.nonzero(keys[np.minimum(begin, len(keys) - 1)] == made)
        begin, end = begin[window, column], np.searchsorted(keys, made[window, column], side="right")
        ends = np.cumsum(end - begin)
        done = 0
        while done < len(window):  # a key that many texts share makes many pairs, so not all are made at once
            upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + PAIRS_AT_ONCE, side="right")))
            n = end[done:upto] - begin[done:upto]
            place = np.arange(n.sum()) + np.repeat(begin[done:upto] - np.cumsum(n) + n, n)
            pair = np.unique(np.repeat(window[done:upto], n) * len(own) + self.owners[size][place])
            for part in np.split(pair, range(PAIRS_AT_ONCE, len(pair), PAIRS_AT_ONCE)):
                at, text = np.divmod(part, len(own))
                edits = edit_distances(windows[at], own[text])
                near = edits <= self.edits[size]
                yield at[near], text[near], edits[near]
            done = upto


def words_by_size(items: list[tuple[int, str]], least_words: int) -> dict[int, list[tuple[int, np.ndarray]]]:
    by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item_id, text in items:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        words = texts.words(data, np.array([0, len(data)]))[0]
        if len(words) >= max(2, least_words):
            by_size.setdefault(len(words), []).append((item_id, words))
    return by_size


def matching_windows(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """Windows that are like an item of their size: document, size and row of the item's text, edits and byte span."""
    most, fewest = max(items.keys), min(items.least.values())
    for batch in batches:
        for row, _, data, offsets in texts.slices(batch.column(1)):
            words, starts, ends, first = texts.words(data, offsets)
            pairs = texts.runs(words, 2)
            hits = np.flatnonzero(items.maybe[pairs >> np.uint64(44)])
            place = np.minimum(np.searchsorted(items.pairs, pairs[hits]), len(items.pairs) - 1)
            known = items.pairs[place] == pairs[hits]
            hits, place = hits[known], place[known]
            if len(hits) < fewest:
                continue
            # a window can only match if it starts within an item's length before enough known pairs
            full = np.flatnonzero(hits[fewest - 1 :] - hits[: len(hits) - fewest + 1] < most) if fewest > 1 else np.arange(len(hits))
            near = np.zeros(len(words) + 1, dtype=np.int32)
            np.add.at(near, np.maximum(hits[full] - most, 0), 1)
            np.add.at(near, hits[full] + 1, -1)
            candidates = np.flatnonzero(np.cumsum(near)[:-1])
            document = np.searchsorted(first, np.arange(len(words)), side="right") - 1
            for i, size in enumerate(items.keys):
                own = hits[items.in_size(i, place)]
                at = candidates[candidates + size <= len(words)]
                at = at[document[at] == document[at + size - 1]]
                at = at[np.searchsorted(own, at + size - 1) - np.searchsorted(own, at) >= items.least[size]]
                for part in np.split(at, range(WINDOWS_AT_ONCE, len(at), WINDOWS_AT_ONCE)) if len(at) else ():
                    for window, text, edits in items.alike(words[part[:, None] + np.arange(size)]):
                        begin = part[window]
                        d = document[begin]
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(pa.array(row + d)),
                                pa.array(np.full(len(text), size), pa.int32()),
                                pa.array(text, pa.int32()),
                                pa.array(edits, pa.int32()),
                                pa.array(starts[begin] - offsets[d], pa.int64()),
                                pa.array(ends[begin + size - 1] - offsets[d], pa.int64()),
                            ],
                            ["doc_id", "size", "text", "edits", "first_byte", "end_byte"],
                        )


def edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Edit distance of each row of ``a`` to the same row of ``b``; all have the same number of words."""
    steps = np.arange(b.shape[1] + 1, dtype=np.int32)
    row = np.tile(steps, (len(a), 1))
    for i in range(a.shape[1]):
        best = np.minimum(row[:, :-1] + (a[:, i : i + 1] != b), row[:, 1:] + 1)
        row = np.concatenate([np.full((len(a), 1), i + 1, np.int32), best], axis=1)
        row = np.minimum.accumulate(row - steps, axis=1) + steps
    return row[:, -1]


def find_items(
    docs: DataFrame,
    items: DataFrame,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_words: int = 5,
) -> DataFrame:
    """Which documents hold which items, whole or with a few words changed.

    A document holds an item if a window of as many words as the item has differs from it by an edit distance
    (in words) of at most ``1 - similarity`` of its words. Returns the closest window per document and item:
    ``doc_id``, ``item_id``, ``similarity``, ``first_byte`` and ``end_byte`` (its place in the UTF-8 text).
    Words lie between ASCII white space, with A-Z lower-cased. Null texts and items of fewer than
    ``least_words`` words (two at least) match nothing. Windows with as many changes as are allowed are found with a
    chance of about ``RECALL``, whatever their size, and others more surely. Rows that repeat a document id count as one document. Items are
    searched in passes of a bounded number, each over all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = spark.createDataFrame([], "doc_id long, item_id long, similarity double, first_byte long, end_byte long")
    best = F.max(F.struct((-F.col("edits")).alias("same"), (-F.col("first_byte")).alias("earliest"), "end_byte")).alias("best")
    for n in range(passes):
        own = words_by_size(items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).collect(), least_words)
        if not own:
            continue
        by_size, rows = {}, []
        for size, same in own.items():  # items with the same words are searched once
            by_size[size], text = np.unique(np.stack([words for _, words in same]), axis=0, return_inverse=True)
            rows += [(size, t, item_id) for t, (item_id, _) in zip(text.ravel().tolist(), same, strict=True)]
        index = Items(by_size, 1 - similarity)
        windows = docs.mapInArrow(
            lambda batches, index=index: matching_windows(batches, index),
            "doc_id long, size int, text int, edits int, first_byte long, end_byte long",
        )
        closest = windows.groupBy("doc_id", "size", "text").agg(best)
        listed = spark.createDataFrame(rows, "size int, text int, item_id long")
        likeness, begin = 1 + F.col("best.same") / F.col("size"), -F.col("best.earliest")
        found = found.union(closest.join(listed, ["size", "text"]).select("doc_id", "item_id", likeness, begin, "best.end_byte"))
    best = F.max(F.struct("similarity", (-F.col("first_byte")).alias("earliest"), "end_byte"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("_b")).select(
        "doc_id", "item_id", "_b.similarity", (-F.col("_b.earliest")).alias("first_byte"), "_b.end_byte"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
