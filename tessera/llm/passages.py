"""Removal of byte passages that stand in the corpus more than once, found with suffix arrays.

Every window of the passage length has an anchor: the place in it whose short string has the lowest hash.
Equal windows have equal anchors, so only texts around an anchor that recurs need comparing. Where their
surroundings are equal as a whole, all their windows are repeats. The others are gathered into shards by
anchor, and each shard's suffix array shows which of its windows stand in it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.steps import join_stored, read, stored
from tessera.llm.suffixes import shared_prefixes, suffix_array
from tessera.llm.vectors import by_group
from tessera.session import ship_package

ANCHOR_BYTES = 64
SHARD_BYTES = 1 << 20
#: Distinct surroundings of one anchor that a shard takes; beyond, their windows are counted by hash instead.
SHARD_MEMBERS = 1500
_PLACE = np.uint64((1 << 28) - 1)


def find_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same anchor: document, first window, end of the last one, and hashes.

    ``around`` is the hash of all bytes that the windows cover and of the anchor's place in them.
    """
    reach = length - ANCHOR_BYTES + 1
    for batch in batches:
        for row, _, data, offsets in texts.slices(batch.column(1)):
            if len(data) < length:
                continue
            hashes = texts.SpanHashes(data)
            places = np.arange(len(data) - ANCHOR_BYTES + 1)
            strings = hashes.of(places, places + ANCHOR_BYTES)
            least, span = (strings & ~_PLACE) | places.astype(np.uint64), 1
            while span * 2 <= reach:
                least, span = np.minimum(least[:-span], least[span:]), span * 2
            if span < reach:
                least = np.minimum(least[: -(reach - span)], least[reach - span :])
            starts = np.arange(len(least))
            document = np.searchsorted(offsets, starts, side="right") - 1
            inside = starts + length <= offsets[document + 1]
            starts, document, anchor = starts[inside], document[inside], (least[inside] & _PLACE).astype(np.int64)
            if not len(starts):
                continue
            new = np.flatnonzero((anchor[1:] != anchor[:-1]) | (document[1:] != document[:-1])) + 1
            first, last = np.append(0, new), np.append(new, len(starts)) - 1
            begin, end, anchor, document = starts[first], starts[last] + length, anchor[first], document[first]
            around = texts.mix(hashes.of(begin, end) + (anchor - begin).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row + document)),
                    pa.array((begin - offsets[document]).astype(np.int32)),
                    pa.array((end - offsets[document]).astype(np.int32)),
                    pa.array(strings[anchor].view(np.int64)),
                    pa.array(around.view(np.int64)),
                ],
                ["doc_id", "begin", "end", "anchor", "around"],
            )


def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted parts of each text."""
    for batch in batches:
        rows = []
        for text, parts in zip(batch.column(0), batch.column(1), strict=True):
            data = text.as_py().encode()
            rows += [(p["anchor"], p["around"], p["large"], data[p["begin"] : p["end"]]) for p in parts.as_py()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "around", "large", "bytes"]
        )


def _spans(starts: np.ndarray, length: int) -> list[dict]:
    """Byte spans covered by windows at sorted starts."""
    new = np.flatnonzero(np.diff(starts) > length) + 1
    return [{"begin": int(p[0]), "end": int(p[-1]) + length} for p in np.split(starts, new)] if len(starts) else []


SPANS = "around long, anchor long, spans array<struct<begin: int, end: int>>"
_SPANS_TYPE = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))


def sort_shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows in each part, from suffix arrays over runs of whole anchor groups."""

    def flush(groups: list[pa.Table]) -> pa.RecordBatch:
        table = pa.concat_tables(groups)
        parts = table["bytes"].to_pylist()
        edges = np.cumsum([0, *map(len, parts)])
        text = np.frombuffer(b"".join(parts), dtype=np.uint8)
        order = suffix_array(text, length)
        part = np.searchsorted(edges, order, side="right") - 1
        order = order[order + length <= edges[part + 1]]  # windows don't reach into the next part
        repeated = np.flatnonzero(shared_prefixes(text, order, length))
        cuts = np.searchsorted(repeated, edges)
        spans = [_spans(repeated[a:b] - e, length) for a, b, e in zip(cuts[:-1], cuts[1:], edges, strict=False)]
        return pa.RecordBatch.from_arrays(
            [table["around"].combine_chunks(), table["anchor"].combine_chunks(), pa.array(spans, _SPANS_TYPE)],
            ["around", "anchor", "spans"],
        )

    held, size = [], 0
    for group in by_group(batches):
        held.append(group)
        size += group["bytes"].nbytes
        if size >= SHARD_BYTES:
            yield flush(held)
            held, size = [], 0
    if held:
        yield flush(held)


def hash_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The hash of every window of each part."""
    for batch in batches:
        for around, anchor, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer(part, dtype=np.uint8)
            at = np.arange(len(data) - length + 1)
            own = texts.SpanHashes(data).of(at, at + length).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), around)), pa.array(np.full(len(at), anchor)), pa.array(at.astype(np.int32)), pa.array(own)],
                ["around", "anchor", "at", "window"],
            )


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its spans, and the merged spans."""
    for batch in batches:
        left, merged, sizes = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data, runs = (text.as_py() or "").encode(), []
            for s in sorted((s["begin"], s["end"]) for s in spans.as_py() or []):
                if runs and s[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], s[1])
                else:
                    runs.append(list(s))
            edges = [0, *(e for r in runs for e in r), len(data)]
            left.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            merged.append([{"begin": a, "end": b} for a, b in runs])
            sizes.append(len(data))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(merged, _SPANS_TYPE), pa.array(left, pa.binary())],
            ["doc_id", "n_bytes", "spans", "left"],
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    All occurrences go, the first included, whether in one document or several; matches never cross documents.
    Returns ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``spans`` (the removed runs, as ``begin`` and ``end``
    bytes) and ``left``, the remaining bytes, which may break a character at a cut. A null text is empty. Ids
    must be unique integers.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = stored(
        docs.mapInArrow(lambda b: find_anchors(b, length), "doc_id long, begin int, end int, anchor long, around long"), "anchors"
    )
    places = runs.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "begin", "end")).alias("one"))
    alike = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all")).where("`all` > 1")
    recurring = stored(places.join(alike, "anchor").select("anchor", "around", "n", "kinds", "one.*"), "recurring-anchors")

    part = F.struct("anchor", "around", (F.col("kinds") > SHARD_MEMBERS).alias("large"), "begin", "end")
    wanted = stored(recurring.where("kinds > 1").groupBy("doc_id").agg(F.collect_list(part).alias("parts")), "parts")
    parts = join_stored(docs, wanted, "doc_id", "inner").select("text", "parts")
    parts = stored(parts.mapInArrow(cut_parts, "anchor long, around long, large boolean, bytes binary"), "part-bytes")
    shards = parts.where("not large").select("anchor", "around", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    found = shards.mapInArrow(lambda b: sort_shards(b, length), SPANS)
    windows = parts.where("large").select("around", "anchor", "bytes").mapInArrow(
        lambda b: hash_windows(b, length), "around long, anchor long, at int, window long"
    )
    again = windows.groupBy("window").count().where("count > 1").select("window")
    counted = windows.join(again, "window").select(
        "around", "anchor", F.array(F.struct(F.col("at").alias("begin"), (F.col("at") + length).alias("end"))).alias("spans")
    )
    partly = stored(found.union(counted).where("size(spans) > 0"), "repeated-parts").select("around", "anchor", F.explode("spans").alias("s"))

    whole = recurring.where("n > 1").select("anchor", "around")
    spans = runs.join(whole, ["anchor", "around"], "left_semi").select("doc_id", "begin", "end")
    single = recurring.where("n = 1").join(partly, ["anchor", "around"])
    spans = spans.union(single.select("doc_id", F.col("begin") + F.col("s.begin"), F.col("begin") + F.col("s.end")))
    spans = stored(spans.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "spans")
    return join_stored(docs, spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut_spans, "doc_id long, n_bytes long, spans array<struct<begin: int, end: int>>, left binary"
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand in the corpus again."""
    left = remove_repeated_passages(read(spark, folder, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("left")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("left", 256).alias("kept_sha256"),
    )
