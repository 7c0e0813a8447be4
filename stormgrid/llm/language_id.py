"""Language identification by unigram pieces, summed over all segmentations of a word.

Every language has a probability for each piece of a fixed public vocabulary.  The probability of a
word is the sum, over all ways to cut it into pieces, of the product of their probabilities; a
forward pass over the word adds these up.  A text's score is that of all its words.  Training counts
how often each piece is expected in each language's words, with forward and backward passes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stormgrid.llm.text import blocks, byte_values, hash_runs, mix, powers, releasing, words

LETTERS = b"abcdefghijklmnopqrstuvwxyz'" + bytes(range(128, 256))
VALUES = byte_values(LETTERS + b" ", fold_case=False)
WORD_VALUES = np.where(np.arange(256) == ord(" "), np.uint64(0), VALUES)
LONG_PART = 48  # bytes; longer words are cut where that changes nothing, longer parts are rescaled on the way
FLOOR = 1e-6
TRAINING_DOCS = 2_000  # about, for each language
ROUNDS = 2
MAX_KEPT_WORDS = 200_000
UNKNOWN = "und"
MARKED = np.uint64((1 << 20) - 1)


class Pieces:
    """A vocabulary by the hashes of its pieces, and the bytes of the longest one."""

    def __init__(self, hashes: np.ndarray, longest: int) -> None:
        self.hashes, self.longest = np.unique(hashes), longest
        self.marks = np.zeros(1 << 20, bool)  # most byte runs are no piece, and are told apart by their last bits
        self.marks[self.hashes & MARKED] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with the given hashes; the last number means none."""
        found = np.full(len(hashes), len(self))
        near = np.flatnonzero(self.marks[hashes & MARKED])
        number = np.minimum(np.searchsorted(self.hashes, hashes[near]), len(self) - 1)
        same = self.hashes[number] == hashes[near]
        found[near[same]] = number[same]
        return found


class Model(NamedTuple):
    """Languages, pieces, and each piece's probability in every language."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray

    @property
    def padded(self) -> np.ndarray:
        """The probabilities, with a row of zeros at the end for byte runs that are no piece."""
        return np.vstack([self.chances, np.zeros(len(self.languages))])


def vocabulary(path: str) -> Pieces:
    """The vocabulary's lower-case pieces of letters, and every single letter byte."""
    pieces = SentencePieceProcessor(model_file=path)
    texts = {pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())}
    wanted = re.compile(rb" ?[a-z'\x80-\xff]*")
    texts = {t for t in texts if t and wanted.fullmatch(t)} | {bytes([b]) for b in LETTERS + b" "}
    return Pieces(np.array([hash_runs(VALUES[np.frombuffer(t, np.uint8)], np.zeros(1, np.int64))[0] for t in texts]), max(map(len, texts)))


def split_word(word: bytes, model: Model) -> list[bytes]:
    """A word with a space for its start, in parts whose probabilities multiply to that of the word.

    Long words are cut only where no piece of the vocabulary crosses.  Every segmentation of the word is
    then one of each part, so nothing is left out of the sum.
    """
    word = b" " + word
    if len(word) <= LONG_PART:
        return [word]
    up, down = powers(len(word))
    sums = np.r_[np.uint64(0), np.cumsum(VALUES[np.frombuffer(word, np.uint8)] * up)]
    crossed = np.zeros(len(word) + 1, np.int64)
    for length in range(2, min(model.pieces.longest, len(word)) + 1):
        held = np.flatnonzero(model.pieces.find(mix((sums[length:] - sums[:-length]) * down[: len(sums) - length])) < len(model.pieces))
        crossed[held + 1] += 1
        crossed[held + length] -= 1
    cuts = np.flatnonzero(np.cumsum(crossed) == 0)
    parts, begin = [], 0
    while begin < len(word):
        next_cut = int(np.searchsorted(cuts, begin, "right"))
        end = int(cuts[max(next_cut, int(np.searchsorted(cuts, begin + LONG_PART, "right")) - 1)])
        parts.append(word[begin:end])
        begin = end
    return parts


def _letters(parts: list[bytes]) -> np.ndarray:
    """Parts of words as rows of bytes, with zeros behind them."""
    return np.array(parts, f"S{max(map(len, parts))}").view(np.uint8).reshape(len(parts), -1)


def _pieces_ending(rows: np.ndarray, model: Model) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (end, length, piece number of each row), shortest ends first; the last number means none."""
    up, down = powers(rows.shape[1])
    sums = np.hstack([np.zeros((len(rows), 1), np.uint64), np.cumsum(VALUES[rows] * up, 1)])
    for end in range(1, rows.shape[1] + 1):
        alive = rows[:, end - 1] != 0
        for length in range(1, min(end, model.pieces.longest) + 1):
            found = model.pieces.find(mix((sums[:, end] - sums[:, end - length]) * down[end - length]))
            yield end, length, np.where(alive, found, len(model.pieces))


def _forward(rows: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, list]:
    """Probability of each part's first bytes, by language, summed over all segmentations.

    Also returns the logarithms of the factors taken out of long parts, so that they stay above zero.
    """
    chances = model.padded
    total, logs = np.zeros((rows.shape[1] + 1, len(rows), len(model.languages))), np.zeros((len(rows), len(model.languages)))
    total[0] = 1
    steps = []
    for end, length, found in _pieces_ending(rows, model):
        if length == 1 and end > LONG_PART and end % 16 == 0:
            factor = np.where(rows[:, end - 1, None] != 0, total[end - 1], 1)
            total[max(0, end - model.pieces.longest) : end] /= factor
            logs += np.log(factor)
        held = np.flatnonzero(found < len(model.pieces))
        if len(held):
            total[end, held] += total[end - length, held] * chances[found[held]]
            steps.append((end, length, found))
    return total, logs, steps


def word_scores(parts: list[bytes], model: Model) -> np.ndarray:
    """Log-probability of each part in every language."""
    sizes = np.array([len(p) for p in parts])
    order = np.argsort(sizes, kind="stable")
    out = np.empty((len(parts), len(model.languages)))
    begin = 0
    while begin < len(order):
        chunk = order[begin : begin + 2048]
        chunk = chunk[: max(1, int(np.searchsorted(sizes[chunk], max(LONG_PART, 2 * sizes[chunk[0]]), "right")))]
        rows = _letters([parts[i] for i in chunk])
        total, logs, _ = _forward(rows, model)
        out[chunk] = np.log(total[sizes[chunk], np.arange(len(rows))]) + logs
        begin += len(chunk)
    return out


def _expected(parts: list[bytes], counts: np.ndarray, model: Model) -> np.ndarray:
    """How often each piece is expected, by language, in words with the given counts."""
    out = np.zeros_like(model.padded)
    rows = _letters(parts)
    total, _, steps = _forward(rows, model)
    lengths = (rows != 0).sum(1)
    behind = np.zeros_like(total)
    behind[lengths, np.arange(len(rows))] = counts / total[lengths, np.arange(len(rows))]
    chances = model.padded
    for end, length, found in reversed(steps):
        share = behind[end] * chances[found]
        np.add.at(out, found, total[end - length] * share)
        behind[end - length] += share
    return out[:-1]


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts.cast(pa.large_string()))


def train(docs: DataFrame, vocabulary_path: str, max_docs: int = TRAINING_DOCS) -> Model:
    """Learn piece probabilities from ``text`` and ``lang``, by expectation maximisation.

    Fits a deterministic sample of about ``max_docs`` rows of each language, or all if there are fewer;
    rows without text or language are left out.  Words are counted in Spark; the driver sees one number
    per piece and language.
    """
    labelled = docs.where("text is not null and lang is not null")
    shares = {name: min(1.0, max_docs / n) for name, n in labelled.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(shares)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")] if shares else F.lit(0.0)
    sample = labelled.where(F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 30)) <= share * (1 << 30))
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}']+)"), 1)
    counts = sample.select("lang", F.explode(found).alias("word")).groupBy("lang", "word").count()
    counts = counts.repartition(F.xxhash64("word")).cache()
    try:
        pieces = vocabulary(vocabulary_path)
        model = Model(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
        for _ in range(ROUNDS if languages else 0):
            model = model._replace(chances=_improve(counts, model))
    finally:
        counts.unpersist()
    return model


def _improve(counts: DataFrame, model: Model) -> np.ndarray:
    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(model.chances)
        for batch in batches:
            number = batch["lang"].map({name: i for i, name in enumerate(model.languages)}).to_numpy()
            parts = [(p[k : k + LONG_PART], i) for i, word in enumerate(batch["word"]) for p in split_word(word.encode(), model) for k in range(0, len(p), LONG_PART)]
            parts.sort(key=lambda part: len(part[0]))
            for i in range(0, len(parts), 2048):
                chunk = parts[i : i + 2048]
                rows = np.array([j for _, j in chunk])
                weights = np.zeros((len(chunk), len(model.languages)))
                weights[np.arange(len(chunk)), number[rows]] = batch["count"].to_numpy()[rows]
                total += _expected([p for p, _ in chunk], weights, model)
        piece, language = np.nonzero(total)
        yield pd.DataFrame({"piece": piece, "language": language, "expected": total[piece, language]})

    found = counts.mapInPandas(expect, "piece int, language int, expected double")
    found = found.groupBy("piece", "language").agg(F.sum("expected").alias("expected")).toPandas()
    chances = np.zeros_like(model.chances)
    chances[found["piece"], found["language"]] = found["expected"]
    return np.maximum(chances / np.maximum(chances.sum(0), 1e-9), FLOOR)


class _Scorer:
    """Scores texts, keeping the scores of words met before."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.rows: dict[int, int] = {}
        self.scores = np.zeros((1 << 14, len(model.languages)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Log-probability of each text in every language."""
        out = np.zeros((len(texts), len(self.model.languages)))
        for block in blocks(_lower(texts)):
            found = words(block, WORD_VALUES)
            if not len(found.hashes):
                continue
            hashes, first, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
            rows = self._rows(hashes.tolist(), first, found.starts, block.data.tobytes())
            sums = np.vstack([np.zeros(len(self.model.languages)), np.cumsum(self.scores[rows][inverse], 0)])
            out[block.row : block.row + len(found.offsets) - 1] = np.diff(sums[found.offsets], axis=0)
        return out

    def _rows(self, keys: list[int], first: np.ndarray, starts: np.ndarray, raw: bytes) -> np.ndarray:
        if len(self.rows) + len(keys) > MAX_KEPT_WORDS:
            self.rows.clear()
        new = [i for i, key in enumerate(keys) if key not in self.rows]
        if new:
            begins = starts[first[new]].tolist()
            parts = [split_word(WORD.match(raw, begin)[0], self.model) for begin in begins]
            flat = word_scores([p for ps in parts for p in ps], self.model)
            sums = np.add.reduceat(flat, np.cumsum([0, *map(len, parts[:-1])]), axis=0)
            size = len(self.rows)
            while size + len(new) > len(self.scores):
                self.scores = np.vstack([self.scores, self.scores])
            self.scores[size : size + len(new)] = sums
            self.rows.update(zip([keys[i] for i in new], range(size, size + len(new))))
        return np.fromiter(map(self.rows.__getitem__, keys), np.int64, len(keys))


WORD = re.compile(b"[a-z'\x80-\xff]+")


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every document, from its whole text.

    ``score`` is the predicted language's share of the probability over all languages, each equally
    likely beforehand.  A null text or one without a letter is ``und`` with score 0.  The model's size
    is fixed by the vocabulary.  Rows with null or repeated ids are scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = docs.schema["doc_id"].dataType.simpleString()

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            logs = scorer.score(batch.column("text"))
            best = logs.argmax(1)
            score = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            known = batch.column("lettered").to_numpy(zero_copy_only=False)
            names = np.where(known, np.array(shared.value.languages, object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    rows = docs.select("doc_id", "text", lettered.alias("lettered"))
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(run, f"doc_id {key}, lang_pred string, score double")
