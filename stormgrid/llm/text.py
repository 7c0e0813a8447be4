"""Vectorised word handling over Arrow text columns.

Texts are read as UTF-8 bytes in blocks of whole documents.  A word is a run of bytes with a value
in a 256-entry table; separators have the value 0.  Each word gets a 64-bit hash, so that later
steps compare and count integers instead of strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1 << 14
NOT_SPACE = bytes(sorted({*range(256)} - {*b"\t\n\x0b\x0c\r "}))
ALPHANUMERIC = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)


class Block(NamedTuple):
    """Consecutive rows: the first row's number, the texts' bytes, and where each text starts and ends."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word hashes, the byte each word starts at, and where each text's words start and end."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let a function over Arrow batches give back unused memory at its end.

    Python workers stay for later tasks, and Arrow keeps the memory of freed batches.  Idle workers would
    hold it while Spark needs it for sorts and joins.
    """

    @wraps(run)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return wrapped


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of at most ``BLOCK_ROWS`` texts and, but for single long texts,
    ``limit`` bytes; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = min(row + BLOCK_ROWS, max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def byte_values(word_bytes: bytes, fold_case: bool = True) -> np.ndarray:
    """A random 64-bit value for each byte that belongs to words, 0 for all others."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[np.setdiff1d(np.arange(256), np.frombuffer(word_bytes, np.uint8))] = 0
    return values


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers = np.stack([np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)]) for b in (_BASE, _INVERSE)])
    return _powers[:, :n]


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the values from each start up to the next one; zeros count for nothing."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(values))
    return mix(np.add.reduceat(values * up, starts) * down[starts])


def words(block: Block, values: np.ndarray) -> Words:
    """The words of a block's texts under a table from ``byte_values``; none crosses texts."""
    found = values[block.data]
    inside = found != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = block.offsets[:-1][block.offsets[:-1] < len(inside)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    return Words(hash_runs(found, starts), starts, np.searchsorted(starts, block.offsets))


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The text number of every word, from the texts' word offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of each given length, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
