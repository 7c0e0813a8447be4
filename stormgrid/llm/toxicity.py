"""Toxicity scores by logistic regression over hashed words, word pairs and skip-pairs.

The weights are learned one document at a time by FTRL-proximal: every feature has a learning rate
of its own, and an L1 penalty keeps the weights of uninformative features at exactly zero.  What is
left is a short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.llm.text import ALPHANUMERIC, Block, blocks, byte_values, mix, rows_of, words

BITS = 20
BIAS = 1 << BITS
VALUES = byte_values(ALPHANUMERIC)
TRAINING_DOCS = 10_000
EPOCHS, RATE, SMOOTHING, L1, L2 = 5, 1.0, 1.0, 16.0, 1.0


class Weights(NamedTuple):
    """Feature numbers in ascending order, and their weights."""

    features: np.ndarray
    values: np.ndarray


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word, pair of neighbours, and pair with one word between."""
    found = words(block, VALUES)
    text, one = rows_of(found.offsets), found.hashes
    rows, out = [text], [one]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:]
        rows.append(text[gap:][same])
        out.append(mix(one[:-gap] * np.uint64(2 * gap + 1) + one[gap:])[same])
    return np.concatenate(rows), np.concatenate(out) >> np.uint64(64 - BITS)


def fit(samples: list[tuple[np.ndarray, float]]) -> Weights:
    """FTRL-proximal over (different features, label) pairs, in the given order.

    The rarer toxic documents weigh more, by the root of how many others there are to each.
    """
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)
    toxic = sum(label for _, label in samples)
    weight = max(1.0, (len(samples) - toxic) / max(1.0, toxic)) ** 0.5

    def weights(at) -> np.ndarray:
        own = z[at]
        return np.where(np.abs(own) <= L1, 0, (np.sign(own) * L1 - own) / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2))

    for _ in range(EPOCHS):
        for at, label in samples:
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            slope *= weight if label else 1
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * now
            n[at] = grown
    kept = weights(slice(None))
    return Weights(np.flatnonzero(kept), kept[kept != 0])


def train(docs: DataFrame, max_docs: int = TRAINING_DOCS) -> Weights:
    """Learn from ``text`` and ``toxic`` (0 or 1).

    Fits a deterministic sample of about ``max_docs`` rows, or all if there are fewer, in one task, as
    the method goes through documents one by one.  Null texts count as empty; null labels are left
    out.  Without any labelled row, all weights are zero.
    """
    # With the ids, so that copies of a text are drawn one by one; without the labels, so that Spark can draw before it joins them.
    order = F.xxhash64(*[c for c in docs.columns if c != "toxic"])
    labelled = docs.where("toxic is not null").select("text", F.col("toxic").cast("double").alias("toxic"), order.alias("order"))
    share = min(1.0, max_docs / max(1, labelled.count()))
    sample = labelled.where(F.pmod("order", F.lit(1 << 30)) < int(share * (1 << 30)) + 1)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                n = len(block.offsets) - 1
                keys = np.unique(np.left_shift(np.r_[features(block)[0], np.arange(n)], BITS + 1) | np.r_[features(block)[1].astype(np.int64), np.full(n, BIAS)])
                ends = np.searchsorted(keys >> (BITS + 1), np.arange(n + 1))
                raw = (keys & ((1 << (BITS + 1)) - 1)).astype("<i4").tobytes()
                own = [raw[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), batch.column("toxic")[block.row : block.row + n]], ["features", "toxic"])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        samples = [(np.frombuffer(f, "<i4"), y) for batch in batches for f, y in zip(batch["features"], batch["toxic"])]
        yield pd.DataFrame(fit(samples)._asdict())

    ordered = sample.mapInArrow(hashed, "features binary, toxic double").repartition(1).sortWithinPartitions(F.xxhash64("features"))
    found = ordered.mapInPandas(learn, "features int, values double").toPandas()
    return Weights(found["features"].to_numpy(np.int64), found["values"].to_numpy())


def score(docs: DataFrame, weights: Weights) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) for every whole text.

    A null or empty text gets the score of a text without known features.  Rows with null or repeated
    ids are scored like any other.  The weights have at most 2^20 + 1 entries.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros(BIAS + 1)
        dense[shared.value.features] = shared.value.values
        for batch in batches:
            total = np.full(batch.num_rows, dense[BIAS])
            for block in blocks(batch.column("text")):
                text, feature = features(block)
                telling = dense[feature] != 0
                seen = np.unique(text[telling] << BITS | feature[telling].astype(np.int64))
                np.add.at(total, block.row + (seen >> BITS), dense[seen & (BIAS - 1)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, score double")
