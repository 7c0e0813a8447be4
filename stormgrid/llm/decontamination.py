"""Finds benchmark phrases in a corpus through a stored positional inverted index.

The index is split by documents: each row holds a block of documents with, for every word in it, the
ascending positions where it stands.  A search takes windows of consecutive benchmark words.  It starts from the
positions of a window's rarest word in the whole corpus and keeps those where the next rarer words
follow at the right distance, until all words of the window are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stormgrid.llm.filters import drop_rows
from stormgrid.llm.text import ALPHANUMERIC, blocks, byte_values, ragged, releasing, rows_of, words
from stormgrid.session import cut_lineage

VALUES = byte_values(ALPHANUMERIC)
WINDOW = 10
WORDS_AT_ONCE = 1 << 20  # words of benchmark items that travel to the tasks together, about 170 bytes each
INDEX = "doc_ids array<bigint>, ends binary, terms binary, counts binary, positions binary"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
FOUND = pa.schema([("block", pa.int64()), ("nth", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", SPANS), ("items", pa.list_(pa.int64())), ("near_items", pa.list_(pa.int64()))])


def build_index(docs: DataFrame) -> DataFrame:
    """Store the word positions of all documents, and return the stored index.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, without regard to
    the case of A to Z.  A null text has no words; rows with null or repeated ids are kept.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = words(block, VALUES)
                order = np.argsort(found.hashes, kind="stable")
                ranked = found.hashes[order]
                first = np.flatnonzero(np.r_[len(ranked) > 0, ranked[1:] != ranked[:-1]][: len(ranked)])
                own = batch.column("doc_id")[block.row : block.row + len(found.offsets) - 1]
                counts = np.diff(np.r_[first, len(ranked)])
                parts = [found.offsets[1:].astype("<u4"), ranked[first], counts.astype("<u4"), order.astype("<u4")]
                yield pa.RecordBatch.from_arrays([pa.array([own.to_pylist()], pa.list_(pa.int64())), *(pa.array([p.tobytes()]) for p in parts)], ["doc_ids", "ends", "terms", "counts", "positions"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, INDEX)
    return cut_lineage(rows.withColumn("block", F.monotonically_increasing_id()), "word-index")


class Windows(NamedTuple):
    """Windows of equal length: their items, and their words as rows of hashes."""

    items: np.ndarray
    terms: np.ndarray


def windows(texts: list[str | None], size: int = WINDOW) -> list[Windows]:
    """All windows of ``size`` consecutive words; a shorter text is one window."""
    out: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for block in blocks(pa.array(texts, pa.string())):
        found = words(block, VALUES)
        for i, (a, b) in enumerate(zip(found.offsets, found.offsets[1:])):
            if b > a:
                own = np.lib.stride_tricks.sliding_window_view(found.hashes[a:b], min(size, b - a))
                out.setdefault(own.shape[1], []).append((np.full(len(own), block.row + i), own))
    return [Windows(*map(np.concatenate, zip(*parts))) for parts in out.values()]


def _parts(text: str, size: int, limit: int) -> Iterator[str]:
    """A text in parts of about ``limit`` words that together have the same windows."""
    if len(text) < 2 * limit:
        yield text
        return
    found = re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text)
    for start in range(0, max(len(found) - size + 1, 1), limit):
        yield " ".join(found[start : start + limit + size - 1])


def groups(items: Iterable[tuple[int, str | None]], size: int, limit: int) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in groups of about ``limit`` words at most; longer items are spread over several.

    There is at least one group, which is empty if there are no items.
    """
    group: list[tuple[int, str]] = []
    words_in = 0
    for item, text in items:
        for part in _parts(text or "", size, limit):
            most = min(len(part) // 2 + 1, limit)  # a word takes a character and a separator at least
            if group and words_in + most > limit:
                yield group
                group, words_in = [], 0
            group.append((item, part))
            words_in += most
    yield group


class _Postings:
    """One block of the index, searchable by word and position."""

    def __init__(self, row: dict) -> None:
        self.ends = np.frombuffer(row["ends"], "<u4").astype(np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(row["positions"], "<u4").astype(np.int64)
        self.keys = np.repeat(np.arange(len(self.terms)) << 32, self.counts) | self.positions

    def rows(self, terms: np.ndarray) -> np.ndarray:
        """Where each word stands in the block's word list, or -1."""
        if not len(self.terms):
            return np.full(terms.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def find(self, rows: np.ndarray, order: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers and first positions where all words stand within ``slack`` of their places."""
        number = np.flatnonzero((rows >= 0).all(1))
        anchor = rows[number, order[number, 0]]
        number = np.repeat(number, self.counts[anchor])
        first = self.positions[ragged(self.starts[anchor], self.counts[anchor])] - order[number, 0]
        for step in range(1, rows.shape[1]):
            place = order[number, step]
            term = rows[number, place] << 32
            wanted = first + place
            at = np.searchsorted(self.keys, term | np.maximum(wanted - slack, 0))
            fits = (at < len(self.keys)) & (wanted + slack >= 0)
            fits[fits] = self.keys[at[fits]] <= (term | np.maximum(wanted + slack, 0))[fits]
            number, first = number[fits], first[fits]
        last = first + rows.shape[1] - 1
        same = (first >= 0) & (last < (self.ends[-1] if len(self.ends) else 0))
        same[same] = np.searchsorted(self.ends, first[same], "right") == np.searchsorted(self.ends, last[same], "right")
        return number[same], first[same]


def _covered(spans: np.ndarray) -> np.ndarray:
    """Union of (start, end) spans, as ascending spans that do not touch."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[first, 0], reach[np.r_[np.flatnonzero(first)[1:] - 1, len(spans) - 1]]], 1)


def _search(index: DataFrame, queries: Broadcast, slack: int) -> DataFrame:
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                postings = _Postings(row)
                starts = np.r_[0, postings.ends[:-1]]
                exact, near = [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)]
                for (items, terms), order in queries.value:
                    rows = postings.rows(terms)
                    number, first = postings.find(rows, order, 0)
                    exact.append(np.stack([first, first + terms.shape[1], items[number]], 1))
                    if slack:
                        number, first = postings.find(rows, order, slack)
                        near.append(np.stack([first, items[number]], 1))
                exact, near = np.concatenate(exact), np.concatenate(near)
                n = len(row["doc_ids"])
                spans, items, around = [[] for _ in range(n)], [[] for _ in range(n)], [[] for _ in range(n)]
                doc = np.searchsorted(postings.ends, exact[:, 0], "right")
                for i in np.unique(doc):
                    own = exact[doc == i]
                    spans[i] = [{"start": int(a - starts[i]), "end": int(b - starts[i])} for a, b in _covered(own[:, :2])]
                    items[i] = np.unique(own[:, 2]).tolist()
                doc = np.searchsorted(postings.ends, near[:, 0], "right")
                for i in np.unique(doc):
                    around[i] = np.setdiff1d(near[doc == i, 1], items[i]).tolist()
                columns = [[row["block"]] * n, np.arange(n), row["doc_ids"], postings.ends - starts, spans, items, around]
                yield pa.RecordBatch.from_pydict(dict(zip(FOUND.names, columns)), FOUND)

    return index.mapInArrow(run, from_arrow_schema(FOUND))


def _word_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the sorted words stands in the corpus."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
                _, here, there = np.intersect1d(terms, np.frombuffer(own, np.uint64), True, True)
                total[here] += np.frombuffer(counts, "<u4")[there]
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    found = index.select("terms", "counts").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(terms), np.int64)
    out[found["term"]] = found["n"]
    return out


def find_benchmarks(index: DataFrame, benchmark: DataFrame, size: int = WINDOW, slack: int = 2) -> DataFrame:
    """Search all benchmark items (``item_id``, ``text``) in an index from ``build_index``.

    Returns for every document ``doc_id``, ``n_words``, ``spans`` (word ranges inside exact phrase
    matches of a window; they may overlap), ``items`` (ids matched exactly) and ``near_items`` (ids of
    which a window matches only if each word may stand up to ``slack`` words off its place).  Items
    without words or id match nothing.  Items travel to the tasks in groups of ``WORDS_AT_ONCE`` words, one
    search for each group, whatever the number and length of the items.
    """
    found = []
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("bigint"), "text").toLocalIterator()
    for group in groups(items, size, WORDS_AT_ONCE):
        keys = np.array([item for item, _ in group], np.int64)
        own = windows([text for _, text in group], size)
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.terms.ravel() for w in own)]))
        counts = _word_counts(index, terms)
        queries = [(Windows(keys[w.items], w.terms), np.argsort(counts[np.searchsorted(terms, w.terms)], 1, "stable")) for w in own]
        found.append(_search(index, index.sparkSession.sparkContext.broadcast(queries), slack))
    together = reduce(DataFrame.union, found).groupBy("block", "nth").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")),
    )
    exact = F.array_distinct("items")
    return together.select("doc_id", "n_words", "spans", exact.alias("items"), F.array_except("near_items", exact).alias("near_items"))


def words_hit(spans: str = "spans") -> Column:
    """Number of words in any of the spans."""
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1))))).cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows in which no benchmark window occurs, whatever their ids; all columns stay as they are."""
    return drop_rows(docs, lambda rows: find_benchmarks(build_index(rows), benchmark, slack=0).where(F.size("items") > 0))
