"""Near-duplicate texts: word shingles, SetSketch registers, bands, likelihood, and a full check.

A sketch keeps, for each of its registers, the smallest of the shingles' exponentially distributed
hash values, rounded to a power of a base.  Similar sets agree in many registers, and the sketch of a
union is the registers' maximum.  Documents that agree in a whole band of registers become candidates; the
likelihood of how their registers compare gives an estimate of the similarity; and pairs that may
reach the threshold are confirmed on their full shingle sets.

Texts with equal shingle sets are one class from the start.  Each other set is first compared with
one partner only, the smallest centre of its buckets.  Buckets whose members are then still in different
components get two more passes.  The first compares every member with the bucket's centre.  The second
compares members of different components if they share enough of their differences from the centre;
without these they cannot be linked.  So a group of very many near copies never becomes all pairs, and
no link that connects two components is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.llm.filters import drop_rows
from stormgrid.operators.graph import components
from stormgrid.llm.text import BLOCK_ROWS, NOT_SPACE, Block, blocks, byte_values, mix, releasing, rows_of, words
from stormgrid.session import cut_lineage

VALUES = byte_values(NOT_SPACE)
BANDS, ROWS = 42, 6
REGISTERS = BANDS * ROWS
BASE = 1.1  # ratio of neighbouring register levels
PERCENT = 80  # least similarity of linked texts
DOUBT = 0.2  # eight standard deviations of an estimate at the threshold
CHUNK = 1 << 15
HASH_BITS = np.uint64(64 - (BLOCK_ROWS.bit_length() - 1))

_multipliers, _shifts = np.random.default_rng(5).integers(0, 1 << 32, (2, REGISTERS), np.uint32)
_multipliers |= np.uint32(1)


def shingles(block: Block, size: int) -> np.ndarray:
    """Sorted keys, text number before shingle hash, of each text's different shingles.

    A text with fewer than ``size`` words has all its words as one shingle.
    """
    found = words(block, VALUES)
    text, counts = rows_of(found.offsets), np.diff(found.offsets)
    rolled = found.hashes[: max(0, len(text) - size + 1)]
    for i in range(1, size):
        rolled = mix(rolled * np.uint64(3) + found.hashes[i : i + len(rolled)])
    whole = text[: len(rolled)] == text[size - 1 :][: len(rolled)]
    rows, hashes = [text[: len(rolled)][whole]], [rolled[whole]]
    for n in range(1, size):
        first = found.offsets[:-1][counts == n]
        joined = found.hashes[first] + np.uint64(n)
        for i in range(1, n):
            joined = mix(joined * np.uint64(5) + found.hashes[first + i])
        rows.append(text[first])
        hashes.append(joined)
    return np.unique(np.concatenate(rows).astype(np.uint64) << HASH_BITS | np.concatenate(hashes) >> (np.uint64(64) - HASH_BITS))


def sketch(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Registers of the non-empty sets that end at ``ends`` in ``hashes``."""
    least = np.full((REGISTERS, len(ends)), 0xFFFFFFFF, np.uint32)
    values = mix(hashes).astype(np.uint32)
    begins = np.r_[0, ends[:-1]]
    for at in range(0, len(values), CHUNK):
        part = values[at : at + CHUNK]
        a, b = np.searchsorted(ends, at, "right"), np.searchsorted(begins, at + len(part), "left")
        cuts = np.maximum(begins[a:b] - at, 0)
        for i in range(REGISTERS):
            np.minimum(least[i, a:b], np.minimum.reduceat(part * _multipliers[i] + _shifts[i], cuts), out=least[i, a:b])
    exponential = -np.log1p(-(least.T + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(exponential / 20) / np.log(BASE)), 0, 255).astype(np.uint8)


def estimate(one: np.ndarray, two: np.ndarray, n_one: np.ndarray, n_two: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs, from their registers and their sizes."""
    u, v = n_one / (n_one + n_two), n_two / (n_one + n_two)
    above, below = (one > two).sum(1)[:, None], (one < two).sum(1)[:, None]
    similar = np.linspace(0, 1, 101) * np.minimum(u / v, v / u)[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    more, less = chance(u[:, None] - v[:, None] * similar), chance(v[:, None] - u[:, None] * similar)
    equal = np.maximum(1 - more - less, 1e-12)
    likelihood = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(equal)
    return similar[np.arange(len(similar)), likelihood.argmax(1)]


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, two sums that tell equal sets, and the registers."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                keys = shingles(block, size)
                n = len(block.offsets) - 1
                ends = np.searchsorted(keys >> HASH_BITS, np.arange(1, n + 1).astype(np.uint64))
                counts = np.diff(np.r_[0, ends])
                full = np.flatnonzero(counts)
                hashes = keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1))
                sums = np.zeros((2, n), np.int64)
                registers = np.full(n, b"", object)
                if len(full):
                    begins = ends[full] - counts[full]
                    for row, seed in zip(sums, (np.uint64(1), np.uint64(0x5851F42D4C957F2D))):
                        row[full] = np.add.reduceat(mix(hashes ^ seed), begins).view(np.int64)
                    registers[full] = [r.tobytes() for r in sketch(hashes, ends[full])]
                columns = [batch.column("doc_id")[block.row : block.row + n], counts, *sums, pa.array(registers, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_shingles", "set_a", "set_b", "registers"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return cut_lineage(rows.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary"), "sketches")


def _bands(sets: DataFrame) -> DataFrame:
    """One row per set and band: the hash of the band's registers."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = np.random.default_rng(6).integers(1, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint8).reshape(-1, BANDS, ROWS)
            hashes = mix((registers * factors).sum(2, dtype=np.uint64) + np.arange(BANDS).astype(np.uint64))
            ids = np.repeat(batch.column("id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.ravel().view(np.int64)), pa.array(ids)], ["band", "id"])

    return sets.select("id", "registers").mapInArrow(run, "band bigint, id bigint")


def _compare(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Add to pairs of ids their similarity, and whether it is exact or ruled out by the estimate."""

    @releasing
    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            n_one, n_two = batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()
            parts = [slice(i, i + 4096) for i in range(0, len(one), 4096)]
            found = np.concatenate([np.zeros(0), *(estimate(one[p], two[p], n_one[p], n_two[p]) for p in parts)])
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "similarity"])

    @releasing
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            while row < batch.num_rows:
                texts = batch.column("text_a")[row:], batch.column("text_b")[row:]
                n = min(len(next(blocks(t)).offsets) - 1 for t in texts)
                one, two = (shingles(next(blocks(t[:n])), size) for t in texts)
                rows = np.arange(n + 1).astype(np.uint64)
                shared = np.diff(np.searchsorted(np.intersect1d(one, two, True) >> HASH_BITS, rows))
                union = sum(np.diff(np.searchsorted(k >> HASH_BITS, rows)) for k in (one, two)) - shared
                columns = [batch.column("a")[row : row + n], batch.column("b")[row : row + n], shared / np.maximum(union, 1), 100 * shared >= PERCENT * union]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "similarity", "linked"])
                row += n

    for side in ("a", "b"):
        own = sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("registers").alias(f"registers_{side}"))
        pairs = pairs.join(own, side)
    guessed = cut_lineage(pairs.mapInArrow(guess, "a bigint, b bigint, similarity double"), "estimates")
    close = guessed.where(F.col("similarity") >= PERCENT / 100 - DOUBT).select("a", "b")
    for side in ("a", "b"):
        close = close.join(docs.select(F.col("doc_id").cast("bigint").alias(side), F.col("text").alias(f"text_{side}")), side)
    exact = close.mapInArrow(confirm, "a bigint, b bigint, similarity double, linked boolean")
    far = guessed.where(F.col("similarity") < PERCENT / 100 - DOUBT)
    return cut_lineage(exact.union(far.select("a", "b", "similarity", F.lit(False))), "compared")


def _mixed(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The buckets with several components, with each member's (``own``) and its centre's (``main``)."""
    for node, name in (("id", "own"), ("centre", "main")):
        own = groups.select(F.col("id").alias(node), F.col("component").alias(name))
        buckets = buckets.join(own, node, "left").withColumn(name, F.coalesce(name, node))
    buckets = cut_lineage(buckets, "members")
    return buckets.join(buckets.where("own != main").select("band").distinct(), "band", "left_semi")


def _deviations(members: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The shingles by which members differ from their centre.

    Let a member lack ``a`` of the centre's ``c`` shingles and have ``b`` others.  Two members with a
    similarity of p then have at least ``weight + weight_b`` differences in common, where
    ``weight = (a + p b - (1 - p) c / 2) / (1 + p)``.  ``least`` is that bound with the best partner possible:
    for a member apart from the centre one with the shared differences only, for others one that just
    misses a link with the centre.
    """

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = PERCENT / 100
        for batch in batches:
            apart = batch.column("apart").to_numpy(zero_copy_only=False)
            row = 0
            while row < batch.num_rows:
                texts = batch.column("text_a")[row:], batch.column("text_b")[row:]
                n = min(len(next(blocks(t)).offsets) - 1 for t in texts)
                one, two = (shingles(next(blocks(t[:n])), size) for t in texts)
                keys = np.setxor1d(one, two, True)
                text = (keys >> HASH_BITS).astype(np.int64)
                c, both, b = (np.bincount((k >> HASH_BITS).astype(np.int64), minlength=n) for k in (one, keys, np.setdiff1d(two, one, True)))
                slack = (1 - p) * c / 2
                weight = (both - b + p * b - slack) / (1 + p)
                least = np.where(apart[row : row + n], (1 + p) * weight - slack, weight + slack / (1 + p))
                own = [batch.column(k).take(pa.array(text + row)) for k in ("centre", "id", "own", "apart")]
                hashes = (keys & ((np.uint64(1) << HASH_BITS) - np.uint64(1))).view(np.int64)
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, (hashes, weight[text], least[text]))], names)
                row += n

    names = ["centre", "id", "own", "apart", "shingle", "weight", "least"]
    for node, name in (("centre", "text_a"), ("id", "text_b")):
        members = members.join(docs.select(F.col("doc_id").cast("bigint").alias(node), F.col("text").alias(name)), node)
    rows = members.mapInArrow(run, "centre bigint, id bigint, own bigint, apart boolean, shingle bigint, weight double, least double")
    return cut_lineage(rows, "deviations")


def _pairs_between_components(members: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Pairs of a mixed bucket that may be linked though no path joins them yet.

    One of the two is not linked with the centre.  So they can only be linked if they share enough
    differences from the centre, and those are joined, not the members themselves.  Rare differences
    come first in each member; ``rest`` counts the shared ones from a row's own on, which bounds what a
    pair has in common if that row is its first match.
    """
    members = members.where("n > 2").select("centre", "id", "own", (F.col("own") != F.col("main")).alias("apart")).distinct()
    rows = _deviations(members, docs, size)
    shared = rows.groupBy("centre", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    order = Window.partitionBy("centre", "id").orderBy(F.desc("holders"), "shingle")
    rows = rows.join(shared, ["centre", "shingle"]).withColumn("rest", F.row_number().over(order))
    rows = cut_lineage(rows.where(F.col("rest") >= F.col("least") - 1e-9).drop("holders", "least"), "deviations")
    other = rows.select("centre", "shingle", *(F.col(c).alias(f"{c}_b") for c in ("id", "own", "apart", "rest", "weight")))
    enough = F.least("rest", "rest_b") >= F.col("weight") + F.col("weight_b") - 1e-9
    once = ~F.col("apart_b") | (F.col("id") < F.col("id_b"))
    pairs = rows.where("apart").join(other, ["centre", "shingle"]).where((F.col("own") != F.col("own_b")) & once & enough)
    return pairs.select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def group_near_copies(docs: DataFrame, size: int = 5) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of at
    least 0.8; ``component_id`` is the smallest id reachable over links, and that document is kept.
    A linked pair at exactly the threshold is missed with a chance below 1 in 100,000.  Words are
    runs without ASCII white space, and the case of A to Z is ignored.  Texts without words are empty
    and linked with nothing.  Rows with a null ``doc_id`` join the component of an equal set and are
    never kept unless their text is empty.  Other columns are ignored.
    """
    sketches = _sketches(docs, size)
    key = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("id")), "classes")
    sets = cut_lineage(sketches.join(classes.select("id"), sketches["doc_id"] == F.col("id"), "left_semi").withColumnRenamed("doc_id", "id").dropDuplicates(["id"]), "sets")
    bands = cut_lineage(_bands(sets), "bands")
    shared = bands.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    buckets = cut_lineage(bands.join(shared, "band").where("id != centre"), "buckets")
    pair = [F.col("centre").alias("a"), F.col("id").alias("b")]
    compared = _compare(buckets.groupBy("id").agg(F.min("centre").alias("centre")).select(*pair), sets, docs, size)
    groups = components(compared.where("linked").select("a", "b"))
    pairs = _mixed(buckets, groups).select(*pair).distinct().join(compared, ["a", "b"], "left_anti")
    compared = compared.union(_compare(pairs, sets, docs, size))
    groups = components(compared.where("linked").select("a", "b"))
    pairs = _pairs_between_components(_mixed(buckets, groups), docs, size)
    more = _compare(pairs, sets, docs, size).where("linked").select("a", "b")
    if more.head(1):
        groups = components(compared.where("linked").select("a", "b").union(more))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "id"))
    return (
        sketches.select("doc_id", *key).join(classes, key, "left").join(groups, "id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("n_shingles") == 0))
    )


def drop_near_copies(docs: DataFrame, size: int = 5) -> DataFrame:
    """One row of each group of near copies, that with the smallest ``doc_id``; all columns stay as they are.

    Null and repeated ids make no difference to how many rows stay.
    """
    return drop_rows(docs, lambda rows: group_near_copies(rows, size).where("not kept"))
