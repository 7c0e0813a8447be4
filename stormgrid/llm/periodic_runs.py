"""Finds stretches of words that repeat with a fixed period, and keeps one period of each.

A run of period ``q`` equals itself moved by ``q`` words.  Periods are searched at dyadic scales.  At scale
``b`` the words are cut into overlapping blocks of ``b`` words, and each block is compared with all places
up to ``b`` words further on at once: the sums of squared differences between block and window are a
convolution, taken by a number-theoretic transform, so they are exact.  A sum of zero is an occurrence of
the block; its distance is the seed of a run, which is then extended word by word.

A block that is no shorter than the period, and lies in the run with its next occurrence, meets that
occurrence first.  So one seed a block is enough, and neighbouring blocks of a run have the same distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormgrid.llm.text import NOT_SPACE, Block, blocks, byte_values, ragged, rows_of, words

PRIME, ROOT = 15 * (1 << 27) + 1, 31  # the multiplicative group has a subgroup of every dyadic order up to 2^27
LEAST_WORDS, LEAST_PERIODS = 6, 4
CHUNK = 1 << 19  # numbers transformed together
VALUES = byte_values(NOT_SPACE, fold_case=False)


class Runs(NamedTuple):
    """First word, number of words and period of each run."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.r_[powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)]
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row, modulo ``PRIME``; row lengths are powers of two.

    Transformed rows are in bit-reversed order, which the inverse takes as it is.
    """
    prime, size = np.uint64(PRIME), rows.shape[1]
    halves = [1 << k for k in range(size.bit_length() - 1)]
    rows = rows.astype(np.uint64)
    for half in halves if inverse else halves[::-1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        one, two, roots = pairs[:, :, 0], pairs[:, :, 1], _roots(2 * half, inverse)
        if inverse:
            two = two * roots % prime
            pairs[:, :, 0], pairs[:, :, 1] = (one + two) % prime, (one + prime - two) % prime
        else:
            pairs[:, :, 0], pairs[:, :, 1] = (one + two) % prime, (one + prime - two) * roots % prime
    return rows * np.uint64(pow(size, -1, PRIME)) % prime if inverse else rows


def squared_differences(windows: np.ndarray) -> np.ndarray:
    """For each window of 2b numbers: how its first b differ from those 1 to b places further on.

    Returns the sums of squared differences modulo ``PRIME``, one column per distance.
    """
    prime, b = np.uint64(PRIME), windows.shape[1] // 2
    turned = np.zeros_like(windows)
    turned[:, :b] = windows[:, b - 1 :: -1]
    products = transform(transform(windows) * transform(turned) % prime, inverse=True)[:, b:]
    squares = np.cumsum(windows * windows % prime, 1)
    own, others = squares[:, b - 1 : b], squares[:, b:] - squares[:, :b]
    return (own + others + np.uint64(2) * (prime - products)) % prime


def _nearest_occurrences(windows: np.ndarray) -> np.ndarray:
    """The least distance at which each window's first half occurs again, or 0."""
    b = windows.shape[1] // 2
    zero = squared_differences(windows) == 0
    while True:
        distance = np.where(zero.any(1), zero.argmax(1) + 1, 0)
        rows = np.flatnonzero(distance)
        moved = np.take_along_axis(windows[rows], distance[rows, None] + np.arange(b), 1)
        wrong = rows[(moved != windows[rows, :b]).any(1)]  # a sum that is a multiple of the prime
        if not len(wrong):
            return distance
        zero[wrong, distance[wrong] - 1] = False


def _matches(numbers: np.ndarray, at: np.ndarray, step: int, distance: np.ndarray, left: np.ndarray) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal those ``distance`` further; ``left`` at most."""
    total, active = np.zeros(len(at), np.int64), np.arange(len(at))
    width = 16
    while len(active):
        offset = np.arange(width)
        place = at[active, None] + step * (total[active, None] + offset)
        inside = total[active, None] + offset < left[active, None]
        place = np.where(inside, place, 0)
        same = inside & (numbers[place] == numbers[np.where(inside, place + distance[active, None], 0)])
        more = np.where(same.all(1), width, same.argmin(1))
        total[active] += more
        active = active[more == width]
        width = min(2 * width, max(16, CHUNK // max(1, len(active))))
    return total


def _next_distance(numbers: np.ndarray) -> np.ndarray:
    """How many words further on each word occurs again; the number of words if it does not."""
    order = np.argsort(numbers, kind="stable")
    again = np.flatnonzero(numbers[order[1:]] == numbers[order[:-1]])
    distance = np.full(len(numbers), len(numbers))
    distance[order[again]] = order[again + 1] - order[again]
    return distance


def _runs_at_scale(numbers: np.ndarray, distances: np.ndarray, begins: np.ndarray, ends: np.ndarray, b: int) -> Runs:
    """Runs with a period above b / 2 and up to b; begins and ends bound the stretches to search.

    A block with a word that does not occur again within b words cannot do so either, and is left out.
    """
    step = b // 2
    count = np.maximum((ends - begins - b) // step + 1, 0)
    starts, stretch = ragged(np.zeros(len(count), np.int64), count), np.repeat(np.arange(len(count)), count)
    starts = begins[stretch] + starts * step
    far = np.r_[0, np.cumsum(distances > b)]
    near = np.flatnonzero(far[starts + b] == far[starts])
    starts, stretch = starts[near], stretch[near]
    distance = np.zeros(len(starts), np.int64)
    nothing = np.uint64(len(numbers))
    for i in range(0, len(starts), max(1, CHUNK // (2 * b))):
        part = slice(i, i + max(1, CHUNK // (2 * b)))
        places = starts[part, None] + np.arange(2 * b)
        inside = places < ends[stretch[part], None]
        distance[part] = _nearest_occurrences(np.where(inside, numbers[np.where(inside, places, 0)], nothing))
    seeds = np.flatnonzero((distance > step) | ((b == 2) & (distance > 0)))
    starts, distance, stretch = starts[seeds], distance[seeds], stretch[seeds]
    new = np.ones(len(seeds), bool)
    new[1:] = (starts[1:] != starts[:-1] + step) | (distance[1:] != distance[:-1])
    first = np.flatnonzero(new)
    last = np.r_[first, len(seeds)][1:] - 1
    begin, end, q, stretch = starts[first], starts[last] + b, distance[first], stretch[first]
    before = _matches(numbers, begin - 1, -1, q, begin - begins[stretch])
    after = _matches(numbers, end, 1, q, ends[stretch] - end - q)
    return Runs(begin - before, end + after + q - begin + before, q)


def find_runs(hashes: np.ndarray, offsets: np.ndarray) -> Runs:
    """All runs of at least 6 words and 4 periods in texts laid end to end, by their words' hashes.

    ``offsets`` says where each text's words start and end.  Every word of such a run occurs four times
    in its text, so only stretches of such words are searched.  The runs ascend by start, then period.
    """
    _, word = np.unique(hashes, return_inverse=True)
    own = rows_of(offsets) * (int(word.max(initial=0)) + 1) + word
    _, numbers, times = np.unique(own, return_inverse=True, return_counts=True)
    often = np.r_[False, times[numbers] >= LEAST_PERIODS, False]
    edges = np.zeros(len(often), bool)
    edges[offsets[:-1] + 1] = True
    begins = np.flatnonzero(often[1:] & (~often[:-1] | edges[1:]))
    ends = np.flatnonzero(often[:-1] & (~often[1:] | edges[1:]))
    distances, numbers = _next_distance(numbers), numbers.astype(np.uint64)
    found, b = [], 2
    while True:
        wide = ends - begins >= max(LEAST_WORDS, LEAST_PERIODS * (b // 2 + 1) if b > 2 else 0)
        begins, ends = begins[wide], ends[wide]
        if not len(begins):
            break
        found.append(_runs_at_scale(numbers, distances, begins, ends, b))
        b *= 2
    starts, lengths, periods = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ())))
    long = np.flatnonzero(lengths >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods))
    long = long[np.lexsort((periods[long], starts[long]))]
    return Runs(starts[long], lengths[long], periods[long])


def _collapse(block: Block, starts: np.ndarray, offsets: np.ndarray, runs: Runs) -> list[str]:
    """Each text's words joined by one space, without those after a run's first period."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, runs.starts + runs.periods, 1)
    np.add.at(change, runs.starts + runs.lengths, -1)
    kept = np.cumsum(change)[:-1] == 0
    lengths = np.add.reduceat(VALUES[block.data] != 0, starts, dtype=np.int64)[kept] if len(starts) else np.zeros(0, np.int64)
    data = np.r_[block.data, np.uint8(0)][ragged(starts[kept], lengths + 1)]
    ends = np.r_[0, np.cumsum(lengths + 1)]
    data[ends[1:] - 1] = ord(" ")
    raw, text = data.tobytes(), ends[np.r_[0, np.cumsum(kept)][offsets]].tolist()
    return [raw[a : max(a, b - 1)].decode() for a, b in zip(text, text[1:])]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``runs`` and ``collapsed`` for every document, from its whole text.

    Words are separated by ASCII white space.  ``runs`` lists start (a word number from 0), length and
    period, in words, of every stretch of at least 6 words and 4 periods that cannot be made longer.
    ``collapsed`` is the text with only the first period of each run, its words joined by one space.  A
    null or empty text has no runs and an empty ``collapsed``.  Rows with null or repeated ids are
    treated like any other, and other columns are ignored.  Memory grows with the longest text only.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block, VALUES)
                runs = find_runs(found.hashes, found.offsets)
                text = np.searchsorted(found.offsets, runs.starts, "right") - 1
                columns = [pa.array(c) for c in (runs.starts - found.offsets[text], runs.lengths, runs.periods)]
                limits = np.searchsorted(text, np.arange(len(found.offsets))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(limits), pa.StructArray.from_arrays(columns, fields=list(kind.value_type)))
                texts = _collapse(block, found.starts, found.offsets, runs)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[block.row : block.row + len(texts)], lists, pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
