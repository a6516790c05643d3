"""Token ids of documents in binary files, each with a minimal perfect hash index of its documents.

A file is the ids of its documents in ascending order of document id, as little-endian unsigned numbers of 16 or 32
bits, and nothing else until the index at its end. The index gives every key its own place without a gap: levels of
bits, where a key takes the bit that it alone hashes to and goes on to the next level if it isn't alone. At a key's
place stand its fingerprint and where its ids begin, so a lookup takes the same time in a file of any size.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import texts
from tessera.llm.steps import read, stored
from tessera.llm.token_ids import shared_tokenizer
from tessera.session import ship_package, work_dir

END_ID = 2
FILE_BYTES = 16 << 20
_BACK = [pow(0x94D049BB133111EB, -1, 1 << 64), pow(0xBF58476D1CE4E5B9, -1, 1 << 64)]
_ONE = np.uint64(1)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """64 well-spread bits of each key; different keys have different ones."""
    return texts.mix(keys.astype(np.int64).view(np.uint64))


def keys_of(prints: np.ndarray) -> np.ndarray:
    """The keys that have these fingerprints."""
    x = prints ^ (prints >> np.uint64(31)) ^ (prints >> np.uint64(62))
    x = x * np.uint64(_BACK[0])
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(_BACK[1])
    return (x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))).view(np.int64)


def _bits(prints: np.ndarray, level: int, size: int) -> np.ndarray:
    return (texts.mix(prints + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def hash_levels(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the levels in bits, and all their bits in words of 64."""
    sizes, words = [], [np.zeros(0, np.uint64)]
    while len(prints):
        sizes.append(-(-2 * len(prints) // 64) * 64)
        at = _bits(prints, len(sizes), sizes[-1])
        alone = np.bincount(at, minlength=sizes[-1]) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        prints = prints[~alone[at]]
    return np.array(sizes, np.int64), np.concatenate(words)


class TokenFile:
    """Keyed access to one file, given as bytes or as a memory map; only what a lookup needs is read."""

    def __init__(self, data: bytes | np.ndarray):
        data = data if isinstance(data, np.ndarray) else np.frombuffer(data, np.uint8)
        width = 2 if data[-2] else 4  # the file ends in an end id, which is less than 256
        tail = len(data) - width
        index, self.documents, keys, levels = data[tail - 32 : tail].view("<i8").tolist()
        self.tokens = data[:index].view(f"<u{width}")
        parts, at = [], index
        for n in (levels, None, keys, keys, keys, self.documents + 1):
            n = int(parts[0].sum()) // 64 if n is None else n
            parts.append(data[at : at + 8 * n].view("<i8"))
            at += 8 * n
        self.sizes, words, prints, self.first, self.copies, self.starts = parts
        self.words, self.prints = words.view("<u8"), prints.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @staticmethod
    def index_of(keys: np.ndarray, lengths: np.ndarray, unkeyed: int, tokens_end: int) -> bytes:
        """The index for documents in the order of their keys, after ``unkeyed`` ones without a key."""
        own, first, copies = np.unique(keys, return_index=True, return_counts=True)
        prints = fingerprints(own)
        sizes, words = hash_levels(prints)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        file = TokenFile.__new__(TokenFile)
        file.sizes, file.words = sizes, words
        file.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        order = np.argsort(file.places(prints))
        end = np.array([tokens_end, len(lengths), len(own), len(sizes)])
        parts = (sizes, words, prints[order], first[order] + unkeyed, copies[order], starts, end)
        return b"".join(p.astype("<u8" if p.dtype == np.uint64 else "<i8").tobytes() for p in parts)

    def places(self, prints: np.ndarray) -> np.ndarray:
        """Each fingerprint's place in the index, or -1 if no level has it."""
        out, todo, base = np.full(len(prints), -1), np.arange(len(prints)), 0
        for level, size in enumerate(self.sizes.tolist(), 1):
            at = _bits(prints[todo], level, size) + base
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & _ONE == 1
            below = np.bitwise_count(word & ((_ONE << bit) - _ONE))
            out[todo[hit]] = (self.before[at >> 6] + below)[hit]
            todo, base = todo[~hit], base + size
        return out

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each key's first document in this file, and how many it has (0 if none)."""
        if not len(self.prints) or not len(keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        prints = fingerprints(np.asarray(keys))
        places = self.places(prints)
        known = (places >= 0) & (self.prints[places] == prints)
        return np.where(known, self.first[places], 0), np.where(known, self.copies[places], 0)

    def ids(self, row: int) -> np.ndarray:
        return self.tokens[self.starts[row] : self.starts[row + 1]]


def with_index(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Each document's ids as bytes, without the end id, and after the last one the index of them all."""
    tokenizer, kind = shared_tokenizer(definition, END_ID), pa.binary()
    keys, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        keys.append(batch.column(0).drop_null().to_numpy())
        for row, end, ids, offsets in tokenizer.encode(batch.column(1)):
            lengths.append(np.diff(offsets))
            keep = np.ones(len(ids), dtype=bool)
            keep[offsets[1:] - 1] = False
            data = pa.py_buffer(ids[keep].astype(f"<u{tokenizer.id_bytes}"))
            offsets = pa.py_buffer(((offsets - np.arange(len(offsets))) * tokenizer.id_bytes).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(kind, end - row, [None, offsets, data])], ["value"])
    keys, lengths = np.concatenate(keys), np.concatenate(lengths)
    if len(lengths):
        index = TokenFile.index_of(keys, lengths, len(lengths) - len(keys), int(lengths.sum()) * tokenizer.id_bytes)
        yield pa.RecordBatch.from_arrays([pa.array([index], kind)], ["value"])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", file_bytes: int = FILE_BYTES
) -> None:
    """Write the token ids of all texts to a new folder, in ascending order of document id over the files in turn.

    Each document's ids end in id 2; a null or empty text has only that one. Ids take 16 bits if the vocabulary allows.
    Documents without an id come first, and can't be looked up. Repeated ids stay side by side, in an
    order that follows from their texts. A file takes the documents of about ``file_bytes`` of text; one is read as
    a whole, so files must stay under 2 GB. A table without rows gives files without documents.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text()
    id_bytes = shared_tokenizer(definition, END_ID).id_bytes
    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    size = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("doc_id"), F.xxhash64("text"), F.col("text")]
    files = whole.repartitionByRange(max(1, -(-size // file_bytes)), *order[:2]).sortWithinPartitions(*order)
    content = files.mapInArrow(lambda batches: with_index(batches, definition), "value binary")
    # the writer ends each row with the end id, so nothing but ids stands between documents
    end = END_ID.to_bytes(id_bytes, "little").decode()
    content.select(F.col("value").cast("string")).write.option("lineSep", end).text(path)


def read_token_files(spark: SparkSession, path: str, keys: list[int] | None = None, with_ids: bool = False) -> DataFrame:
    """Documents of a folder of token files, found through the files' indexes: all, or those with the given keys.

    Returns ``doc_id``, ``file`` (its number), ``start`` (ids before the document in its file), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), and with ``with_ids`` the ``ids`` themselves.
    """
    ship_package(spark)
    wanted = None if keys is None else np.unique(np.array(keys, np.int64))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                file = TokenFile(np.frombuffer(content.as_buffer(), np.uint8))
                own = keys_of(file.prints.view("<u8")) if wanted is None else wanted
                first, copies = file.rows(own)
                rows = np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                own = pa.array(np.repeat(own, copies))
                if wanted is None and (unkeyed := file.documents - len(rows)):
                    rows, own = np.concatenate([np.arange(unkeyed), rows]), pa.concat_arrays([pa.nulls(unkeyed, pa.int64()), own])
                for at in range(0, len(rows), 10_000 if not with_ids else 100):
                    part = rows[at : at + (10_000 if not with_ids else 100)]
                    ids = [file.ids(row).astype("<u4") for row in part]
                    columns = [own.slice(at, len(part)), pa.array(np.full(len(part), number)), pa.array(file.starts[part])]
                    columns += [pa.array([len(i) for i in ids]), pa.array([zlib.crc32(i) for i in ids])]
                    columns += [texts.lists(ids, pa.int32())] * with_ids
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "file", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    schema = "doc_id long, file long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    return files.select(number, "content").mapInArrow(documents, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back, each with the number of ids in all documents before it."""
    path = work_dir(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = stored(read_token_files(spark, path), "read-back")
    sizes, before, total = found.groupBy("file").agg(F.sum("n_tokens")).collect(), [], 0
    for file, n in sorted(sizes):
        before.append((file, total))
        total += n
    offsets = F.broadcast(spark.createDataFrame(before, "file long, before long"))  # a row per file
    return found.join(offsets, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
