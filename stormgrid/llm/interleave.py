"""Repeated strings by merging Burrows-Wheeler transforms.

Every shard of strings has its suffixes sorted and its transform taken on its own.  A merge then only
has to find how the shards' suffixes interleave.  It starts with one shard after the other and goes
over the transforms again and again: each pass sorts one more leading symbol, without comparing
suffixes.  Where neighbours stop sharing their first symbols is noted on the way, which yields all
intervals of suffixes with a common prefix.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stormgrid.llm.text import ragged

SHARD_SYMBOLS = 1 << 20
END = 0


class Shard(NamedTuple):
    """Sorted suffixes of some strings, by position, and the symbol before each of them."""

    suffixes: np.ndarray
    transform: np.ndarray


def sort_shard(symbols: np.ndarray, begins: np.ndarray) -> Shard:
    """Sort the suffixes of strings that each end with ``END``; ``begins`` is where they start."""
    ends = np.r_[begins[1:], len(symbols)]
    left = np.repeat(ends, ends - begins) - np.arange(len(symbols))
    rank, step = symbols.astype(np.int64), 1
    while step < left.max():
        after = np.zeros(len(rank), np.int64)
        near = np.flatnonzero(left > step)
        after[near] = rank[near + step]
        rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1]
        step *= 2
    suffixes = np.argsort(rank, kind="stable")
    before = np.where(np.isin(np.arange(len(symbols)), begins), END, np.r_[END, symbols[:-1]]).astype(np.uint16)
    return Shard(suffixes, before[suffixes])


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards by the suffixes' first ``depth`` symbols.

    Returns each merged row's number in the shards laid end to end, and whether it begins an
    interval of rows that share their first ``depth`` symbols.  Suffixes that end earlier share none.
    """
    transforms = np.concatenate([s.transform for s in shards])
    owner = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.transform) for s in shards])
    interval = np.zeros(len(owner), np.int32)
    for _ in range(depth):
        rows = np.argsort(owner, kind="stable")
        symbols = np.empty_like(transforms)
        symbols[rows] = transforms
        order = np.argsort(symbols, kind="stable")
        owner, interval, symbols = owner[order], interval[order], symbols[order]
        first = np.ones(len(order), bool)
        first[1:] = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1]) | (symbols[1:] == END)
        interval = np.cumsum(first, dtype=np.int32)
    numbers = np.empty(len(owner), np.int64)
    numbers[np.argsort(owner, kind="stable")] = np.arange(len(owner))
    return numbers, first


def repeated_starts(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """String number and offset of every substring of ``length`` bytes that a smaller owner has too."""
    sizes = np.array([len(s) + 1 for s in strings])
    begins = np.cumsum(sizes) - sizes
    symbols = np.zeros(int(sizes.sum()), np.uint16)
    symbols[ragged(begins, sizes - 1)] = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + 1
    cuts = np.unique(np.searchsorted(begins, np.arange(0, len(symbols), SHARD_SYMBOLS)))
    cuts = np.r_[cuts[cuts < len(begins)], len(begins)]
    shards, suffixes = [], []
    for a, b in zip(cuts, cuts[1:]):
        at, end = begins[a], begins[b] if b < len(begins) else len(symbols)
        shards.append(sort_shard(symbols[at:end], begins[a:b] - at))
        suffixes.append(shards[-1].suffixes + at)
    rows, first = merge(shards, length)
    places = np.concatenate(suffixes)[rows]
    string = np.searchsorted(begins, places, "right") - 1
    starts = np.flatnonzero(first)
    least = np.repeat(np.minimum.reduceat(owners[string], starts), np.diff(np.r_[starts, len(first)]))
    later = np.sort(places[owners[string] > least])
    string = np.searchsorted(begins, later, "right") - 1
    return string, later - begins[string]
