"""Packing of tokenised documents into sequences of a fixed length, planned from a histogram of lengths.

The best-fit plan is made over counts of lengths, so its size follows the sequence length and not the corpus.
Documents then take the planned slots by their rank among all pieces of the same length.
"""

from __future__ import annotations

import os
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.steps import dense_rank_in, read, stored
from tessera.session import ship_package

END_ID = 1
KEPT_WORDS = 600_000  # by each task; about 100 MB
TEXTS_AT_ONCE = 100
MARKS = string.punctuation.encode()  # at the end of a word they are tokens of their own


class WordTokenizer:
    """Token ids of texts, with the ids of a bounded number of words kept.

    For byte-pair tokenizers that drop white space, never join characters across it, split letters from
    punctuation and mark the end of a word in its last token: a text's ids are those of its words in turn, so
    a word that was seen before needn't be tokenised again.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known = Tokenizer.from_str(definition), {}
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or "</w>"
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Tokenise new words; plain ones many at a time, which is faster."""
        plain = [w for w in words if w.decode().isalpha()]
        rest = [w for w in words if not w.decode().isalpha()]
        for i in range(0, len(plain), 100):
            own = plain[i : i + 100]
            (ids,) = self.encode([b" ".join(own).decode()])
            cuts = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(cuts) == len(own):
                ids = ids.tobytes()
                self.known.update((w, ids[4 * a : 4 * b]) for w, a, b in zip(own, [0, *cuts], cuts, strict=False))
            else:
                rest += own
        self.known.update(zip(rest, (ids.tobytes() for ids in self.encode([w.decode() for w in rest])), strict=True))

    def ids(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = [text.encode().split() for text in texts]
        new = set().union(*split).difference(self.known)
        stems = {w: stem for w in new if (stem := w.rstrip(MARKS)) != w and stem.decode().isalpha()}
        own = new.difference(stems).union(stems.values(), (w[len(stem) :] for w, stem in stems.items())).difference(self.known)
        full = len(self.known) >= KEPT_WORDS
        self.learn(list(own))
        self.known.update((w, self.known[stem] + self.known[w[len(stem) :]]) for w, stem in stems.items())
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        if full:
            for w in own.union(stems):
                del self.known[w]
        return out


def cut_pieces(batches: Iterator[pa.RecordBatch], definition: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer, end = WordTokenizer(definition), np.array([END_ID], dtype="<u4").tobytes()
    for batch in batches:
        rows = []
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            found = tokenizer.ids([text or "" for text in part.column(1).to_pylist()])
            for doc_id, ids in zip(part.column(0).to_pylist(), found, strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    row = (doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own))
                    rows.append(row + (np.frombuffer(own, "<u4").astype(np.int32),) if with_ids else row)
        columns = list(zip(*rows, strict=True)) or [[]] * (6 if with_ids else 5)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=False)], names[: len(columns)]
        )


def plan_slots(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over counts: where the pieces of each length go, as runs of equal sequences.

    Pieces of ``length`` with ranks from ``rank`` on fill the sequences from ``sequence`` on, ``copies`` in
    each, starting at ``offset``. Sequences with the same room left are handled together, tightest first.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of sequences (first, how many)
    rooms: list[int] = []
    plan, sequences = [], 0

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(space: int, first: int, n: int) -> int:
            """Fill up to ``n`` sequences; returns how many stay as they were."""
            nonlocal rank, left
            most = space // length
            for copies, used in ((most, min(n, left // most)), (left % most, 1)):
                if n and copies and used and left:
                    copies = min(copies, left)
                    plan.append((length, rank, first, copies, capacity - space))
                    put(space - copies * length, first, used)
                    rank, left, first, n = rank + copies * used, left - copies * used, first + used, n - used
            return n

        for space in rooms[bisect_left(rooms, length) :]:
            if not left:
                break
            runs = room.pop(space)
            rooms.remove(space)
            for first, n in runs:
                unused = fill(space, first, n) if left else n
                put(space, first + n - unused, unused)
        if left:
            new = -(-left // (capacity // length))
            fill(capacity, sequences, new)
            sequences += new
    return pd.DataFrame(plan, columns=["length", "rank", "sequence", "copies", "offset"], dtype="int64")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, with_ids: bool = False
) -> DataFrame:
    """Tokenise documents and place them in as few sequences of ``capacity`` tokens as best fit finds.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``, and with
    ``with_ids`` the token ``ids`` themselves. Every document ends with id 1, so a null or empty text is one
    token; only documents longer than a sequence are cut. Rows that repeat an id are packed like others.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = stored(
        docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
            lambda batches: cut_pieces(batches, definition, capacity, with_ids), schema
        ),
        "pieces",
    )
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_slots(counts, capacity)
    known = {c: plan[c].to_numpy() for c in plan.columns}
    order = np.lexsort((known["rank"], known["length"]))
    known = {c: v[order] for c, v in known.items()}
    keys = (known["length"] << 44) + known["rank"]

    def slots(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), side="right") - 1
        later, copies = rank.to_numpy() - known["rank"][at], known["copies"][at]
        return pd.DataFrame(
            {
                "sequence_id": known["sequence"][at] + later // copies,
                "offset": known["offset"][at] + later % copies * length.to_numpy(),
            }
        )

    slot = F.pandas_udf(slots, "sequence_id long, offset long")
    ranked = dense_rank_in(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank")
    return ranked.withColumn("_slot", slot("length", "_rank")).select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
