"""Packs tokenized documents into fixed-length training sequences without changing their order."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stormgrid.llm.text import releasing
from stormgrid.llm.tokens import encoder

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
SENTENCE_END = re.compile(r"[.!?…]+[\"')\]]*(</w>)?$")
SENTENCE_CUT, WORD_CUT, INNER_CUT = 24, 48, 80  # what a cut is worth in tokens of padding
WORD_STEP = 32  # tokens between the word ends that are offered as cuts, and between cuts inside words
LOOKAHEAD = 16  # sequences that are chosen together


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cut a token stream at some of the given places, at least total cost.

    ``places`` ascend from 0 to the stream's end and are at most ``window`` apart.  A window costs
    its padding plus the penalty of the place it ends at.  cost(i) = penalty(i) + the least
    cost(j) + window - (place(i) - place(j)) over places j within one window before i; a monotone
    queue keeps the candidates j, so each place enters and leaves it once.
    """
    places_, penalties_ = places.tolist(), penalties.tolist()
    before = [0] * len(places_)
    queue = deque([(0, 0, 0)])  # cost + place, place, number
    for i in range(1, len(places_)):
        place = places_[i]
        while queue[0][1] < place - window:
            queue.popleft()
        least, _, before[i] = queue[0]
        key = least + window + penalties_[i]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, i))
    cuts, i = [], len(places_) - 1
    while i:
        cuts.append(places_[i])
        i = before[i]
    return [0, *reversed(cuts)]


class _Stream:
    """Documents waiting to be packed; the first may have lost a part to earlier sequences."""

    def __init__(self, window: int, sentence_end: np.ndarray, word_end: np.ndarray, partition: int) -> None:
        self.window, self.sentence_end, self.word_end = window, sentence_end, word_end
        self.sequence = partition << 32
        self.ids, self.taken = np.zeros(0, np.uint32), 0
        self.keys: pa.Array = pa.array([], pa.int64())
        self.sizes = np.zeros(0, np.int64)

    def add(self, keys: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.keys, self.ids, self.sizes = pa.concat_arrays([self.keys, keys]), np.r_[self.ids, ids], np.r_[self.sizes, sizes]

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pack what waits, but for an unfilled last sequence unless no more documents follow."""
        total = len(self.ids)
        ends = np.cumsum(self.sizes) - self.taken
        begins = ends - self.sizes
        cost = np.full(total + 1, -1, np.int64)
        cost[::WORD_STEP] = INNER_CUT
        words = np.flatnonzero(self.word_end[self.ids]) + 1
        cost[words[:-1][np.diff(words // WORD_STEP) > 0]] = WORD_CUT
        cost[1:][self.sentence_end[self.ids]] = SENTENCE_CUT
        cost[ends] = cost[0] = 0
        places = np.flatnonzero(cost >= 0)
        cuts = np.array(choose_cuts(places, cost[places], self.window))
        stop = total if last else int(cuts[-2])
        cuts = cuts[cuts < stop]
        starts = np.union1d(cuts, begins[(begins > 0) & (begins < stop)])
        lengths = np.diff(np.r_[starts, stop])
        doc = np.searchsorted(begins, starts, "right") - 1
        sequence = np.searchsorted(cuts, starts, "right") - 1
        raw = self.ids[:stop].astype("<u4").tobytes()
        pieces = [raw[4 * a : 4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist())]
        columns = [self.keys.take(pa.array(doc)), starts - begins[doc], lengths, self.sizes[doc], self.sequence + sequence, starts - cuts[sequence]]
        self.sequence += len(cuts)
        left = int(np.searchsorted(ends, stop, "right"))
        self.taken = int(stop - begins[left]) if left < len(begins) else 0
        self.ids, self.keys, self.sizes = self.ids[stop:], self.keys[left:], self.sizes[left:]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), pa.array(pieces, pa.binary())], names)


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 4096) -> DataFrame:
    """Cut the documents' token stream into sequences of at most ``window`` ids, in the given order.

    Returns one row per piece of a document: where it starts in the document, its length, the
    document's number of tokens, the sequence and the offset there, and the ids as little-endian
    unsigned 32-bit integers.  Sequences end at documents or sentences, but
    between or inside words where that would leave more padding than such a cut is worth.  Each partition
    is packed as a stream of its own and has at most one unfilled last sequence.  ``end_id`` closes each document; a null or empty text has that id alone.
    Null or repeated ``doc_id`` values are kept as they are.  Other columns are ignored.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        vocabulary = own.tokenizer.get_vocab()
        sentence_end = np.zeros(max(*vocabulary.values(), end_id) + 1, bool)
        sentence_end[[i for piece, i in vocabulary.items() if SENTENCE_END.match(piece)]] = True
        word_end = np.zeros(len(sentence_end), bool)
        word_end[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        stream = _Stream(window, sentence_end, word_end, TaskContext.get().partitionId())
        for batch in batches:
            for row, ids, ends in own.encode(batch.column("text")):
                closed = np.insert(ids, ends[1:], end_id)
                stream.add(batch.column("doc_id")[row : row + len(ends) - 1], closed, np.diff(ends) + 1)
                if len(stream.ids) > LOOKAHEAD * window:
                    yield stream.pack(last=False)
        if len(stream.ids):
            yield stream.pack(last=True)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, PIECES)
