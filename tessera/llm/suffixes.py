"""Suffix arrays of byte strings by induced sorting, in array operations.

The sort looks at a bounded number of leading bytes, which is all that finding repeats of that length needs.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.texts import SpanHashes


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from an order of the leftmost-smaller ones, by one pass up and one down.

    ``smaller`` marks the suffixes that are smaller than the one after them. Each pass reads the buckets of
    first bytes in turn; whatever a bucket holds puts the suffixes one place before into their buckets.
    """
    n, order = len(text), np.full(len(text), -1, dtype=np.int64)
    sizes = np.bincount(text, minlength=257)
    ends = np.cumsum(sizes)
    heads, tails = ends - sizes, ends.copy()
    larger = np.bincount(text[~smaller], minlength=257)

    def put(found: np.ndarray, at: np.ndarray, step: int) -> None:
        bytes_ = text[found]
        by = np.argsort(bytes_, kind="stable")
        groups, first, counts = np.unique(bytes_[by], return_index=True, return_counts=True)
        within = np.arange(len(found)) - np.repeat(first, counts)
        order[np.repeat(at[groups], counts) + step * within - (step < 0)] = found[by]
        at[groups] += step * counts

    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    seeds_of = np.split(seeds, np.cumsum(np.bincount(text[seeds], minlength=257))[:-1])
    for b in range(257):
        if not sizes[b]:
            continue
        read = ends[b] - sizes[b]
        while read < heads[b]:  # a bucket may put suffixes into itself
            chunk, read = order[read : heads[b]], heads[b]
            before = chunk[chunk > 0] - 1
            put(before[~smaller[before]], heads, 1)
        before = seeds_of[b][seeds_of[b] > 0] - 1
        put(before[~smaller[before]], heads, 1)
    for b in range(256, -1, -1):
        if not sizes[b]:
            continue
        read = ends[b]
        while read > tails[b]:
            chunk, read = order[tails[b] : read][::-1], tails[b]
            before = chunk[chunk > 0] - 1
            put(before[smaller[before]], tails, -1)
        start = ends[b] - sizes[b]
        chunk = order[start : start + larger[b]][::-1]
        before = chunk[chunk > 0] - 1
        put(before[smaller[before]], tails, -1)
    order[0] = n - 1  # the end itself, which nothing follows
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth`` bytes."""
    text = np.append(text.astype(np.int64) + 1, 0)  # the end is smaller than any byte
    n = len(text)
    if n == 1:
        return np.zeros(0, np.int64)
    differs = np.flatnonzero(text[1:] != text[:-1])
    following = differs[np.searchsorted(differs, np.arange(n - 1))]
    smaller = np.append(text[following] < text[following + 1], True)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1  # leftmost-smaller suffixes
    # sort their substrings, up to and with the next seed, then name equal ones alike
    order = _induce(text, smaller, seeds)
    is_seed = np.zeros(n, dtype=bool)
    is_seed[seeds] = True
    ranked = order[is_seed[order]]
    stop = np.append(seeds[1:] + 1, n)
    place = np.searchsorted(seeds, ranked)
    named = SpanHashes(text.astype(np.uint16), np.random.default_rng(7).integers(0, 1 << 63, 258).astype(np.uint64)).of(ranked, stop[place])
    name = np.empty(len(seeds), dtype=np.int64)
    name[place] = np.cumsum(np.append(0, named[1:] != named[:-1]))
    # the shorter string of names is sorted by doubling the names that are compared at once
    span = 1
    while span < depth and name.max() + 1 < len(name):
        later = np.append(name[span:] + 1, np.zeros(min(span, len(name)), np.int64))[: len(name)]
        both = name * (len(name) + 1) + later
        by = np.argsort(both, kind="stable")
        name[by] = np.cumsum(np.append(0, both[by][1:] != both[by][:-1]))
        span *= 2
    return _induce(text, smaller, seeds[np.argsort(name, kind="stable")])[1:]


def shared_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each start, in text order, whether its first ``length`` bytes also stand at another start of ``order``.

    Starts that share a prefix are neighbours in the order, so each is compared with the one before it, and the
    answers are permuted back to text order.
    """
    hashes, out = SpanHashes(text), np.zeros(len(text), dtype=bool)
    order = order[order <= len(text) - length]
    prefixes = hashes.of(order, order + length)
    same = prefixes[1:] == prefixes[:-1]
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
