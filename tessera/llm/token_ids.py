"""Token ids of text columns, with each distinct word tokenised once by each task.

For byte-pair tokenizers that drop white space and never join characters across it: a text's ids are those of its
words in turn. Words are found and looked up by hash for a slice of the column at once.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tessera.llm import texts

TABLE_BITS = 20
KEPT_WORDS = 1 << (TABLE_BITS - 1)
KEPT_IDS = 4_000_000
WORDS_AT_ONCE = 50


IS_MARK, IS_PLAIN = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
IS_MARK[list(string.punctuation.encode())] = True
IS_PLAIN[list((string.ascii_letters + string.digits).encode())] = True


def marks_apart(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Make the punctuation at the end of a word a word of its own, so that fewer distinct words are left.

    Only after a plain letter or digit, where tokenizers of this kind always start a new token.
    """
    last = np.maximum.accumulate(np.where(IS_MARK[data], -1, np.arange(len(data))))[ends - 1]
    cut = (last >= starts) & (last < ends - 1) & IS_PLAIN[data[last]]
    before = np.concatenate([[0], np.cumsum(cut)])
    at, tail = np.arange(len(starts)) + before[:-1], np.flatnonzero(cut)
    new_starts, new_ends = np.empty(len(starts) + len(tail), np.int64), np.empty(len(starts) + len(tail), np.int64)
    new_starts[at], new_ends[at] = starts, np.where(cut, last + 1, ends)
    new_starts[at[tail] + 1], new_ends[at[tail] + 1] = last[tail] + 1, ends[tail]
    return new_starts, new_ends, first + before[first]


class WordTable:
    """Token ids by word hash: an open-addressed table that starts anew when it is half full."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        size = 1 << TABLE_BITS
        self.hashes, self.begins, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64), np.zeros(size, np.int32)
        self.ids, self.used, self.words = np.zeros(1 << 16, np.uint32), 0, 0

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash stands in the table, or -1."""
        out, todo, at = np.full(len(hashes), -1), np.arange(len(hashes)), hashes & np.uint64(len(self.hashes) - 1)
        at = at.astype(np.int64)
        while len(todo):
            there = self.hashes[at]
            hit = there == hashes[todo]
            out[todo[hit]] = at[hit]
            on = ~hit & (there != 0)
            todo, at = todo[on], (at[on] + 1) & (len(self.hashes) - 1)
        return out

    def add(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Take in distinct new hashes; ``ids`` holds the words' ids in turn."""
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(end - len(self.ids), len(self.ids)), np.uint32)])
        self.ids[self.used : end] = ids
        begins = self.used + np.cumsum(lengths) - lengths
        self.used, self.words = end, self.words + len(hashes)
        todo, at = np.arange(len(hashes)), (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)
        while len(todo):
            free = self.hashes[at] == 0
            self.hashes[at[free]] = hashes[todo[free]]  # of several for one place, the last one stays
            won = self.hashes[at] == hashes[todo]
            self.begins[at[won]], self.lengths[at[won]] = begins[todo[won]], lengths[todo[won]]
            todo, at = todo[~won], (at[~won] + 1) & (len(self.hashes) - 1)


class TextTokenizer:
    """Tokenises whole columns; each text's ids are followed by ``end_id``."""

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id, self.table = Tokenizer.from_str(definition), end_id, WordTable()
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = [t.encode() for t in special.values()]
        self.mark_id, self.mark = next(iter(special.items()), (-1, "\n"))  # cuts a text wherever it stands
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or "</w>"
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    @property
    def id_bytes(self) -> int:
        """Bytes that the largest id needs, 2 or 4."""
        return 2 if len(self.ends) <= 1 << 16 else 4

    def joined(self, words: list[str], mark: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words in turn, and how many each has. They are tokenised as one text where its ids show the words' ends."""
        texts = [mark.join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        all_ids, all_lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i, found in enumerate(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            own, ids = words[i * WORDS_AT_ONCE : (i + 1) * WORDS_AT_ONCE], np.array(found.ids, np.uint32)
            if mark == " ":
                lengths = np.diff(np.flatnonzero(self.ends[ids]) + 1, prepend=0)
            else:
                cuts = np.flatnonzero(ids == self.mark_id)
                lengths = np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
                ids = np.delete(ids, cuts)
            if len(lengths) != len(own):  # a letter that becomes several signs, or a word with a special token in it
                found = [e.ids for e in self.tokenizer.encode_batch_fast(own, add_special_tokens=False)]
                ids, lengths = np.array([i for part in found for i in part], np.uint32), np.array([len(part) for part in found])
            all_ids.append(ids)
            all_lengths.append(lengths)
        return np.concatenate(all_ids), np.concatenate(all_lengths)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([w.isalpha() for w in words], dtype=bool)
        for kind, mark in ((plain, " "), (~plain, self.mark)):
            self.table.add(hashes[kind], *self.joined([words[i] for i in np.flatnonzero(kind)], mark))

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts without end ids, and each text's number of ids."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        whole = data.tobytes()
        starts, ends, first = texts.word_spans(data, offsets)
        if not any(t in whole for t in self.special):
            starts, ends, first = marks_apart(data, starts, ends, first)
        hashes = np.maximum(texts.SpanHashes(data).of(starts, ends), np.uint64(1))  # 0 marks a free place
        if self.table.words > KEPT_WORDS or self.table.used > KEPT_IDS:
            self.table.clear()
        places = self.table.places(hashes)
        missing = np.flatnonzero(places < 0)
        if self.table.words + len(missing) > len(self.table.hashes) * 3 // 4:  # so that the table never fills up
            self.table.clear()
            missing = np.arange(len(hashes))
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            at = missing[at]
            spans = zip(starts[at].tolist(), ends[at].tolist(), strict=True)
            self.learn(new, [whole[a:b].decode(errors="replace") for a, b in spans])
            places[missing] = self.table.places(hashes[missing])
        lengths = self.table.lengths[places].astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.table.ids[np.repeat(self.table.begins[places] - sums[:-1], lengths) + np.arange(sums[-1])]
        return ids, np.diff(sums[first])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of rows: first row, end row, their ids as unsigned 32-bit numbers, and each row's offsets in them.

        A null text counts as empty. A text longer than a slice is cut at white space while it is tokenised.
        """
        for row, end, data, offsets in texts.slices(column):
            cuts = [0]
            space = texts.IS_SPACE[data] if len(data) > 2 * texts.SLICE_BYTES else data[:0]
            while len(space) - cuts[-1] > 2 * texts.SLICE_BYTES:
                start = cuts[-1] + texts.SLICE_BYTES
                at = start + int(space[start:].argmax())
                if not space[at]:  # the rest is one word
                    break
                cuts.append(at)
            if len(cuts) > 1:
                parts = [self._slice(data[a:b], np.array([0, b - a])) for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)]
                ids = np.concatenate([p[0] for p in parts])
                lengths = np.array([len(ids)])
            else:
                ids, lengths = self._slice(data, offsets)
            stops = np.cumsum(lengths)
            ids = np.insert(ids, stops, np.uint32(self.end_id))
            yield row, end, ids, np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str, end_id: int) -> TextTokenizer:
    """One tokenizer for all tasks of a Python worker, so that later tasks find the words of earlier ones."""
    return TextTokenizer(definition, end_id)
