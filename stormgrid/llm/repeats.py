"""Removes passages that an earlier document already has, exact to the byte.

Every string of ``LENGTH`` bytes has an anchor: the short substring in it with the smallest hash.  Equal
strings have equal anchors, so only documents that share an anchor can share a string.  Later copies of
a whole text are found by digest and take no further part.  Of the other documents, all anchors meet by hash, and those found in one document alone are dropped.  Then the text around each
shared anchor goes to the anchor's bucket.  Equal pieces leave one there, and the Burrows-Wheeler
transforms of the different pieces are merged; their repeated intervals tell which strings a smaller
``doc_id`` has too.

An anchor in more than ``BUCKET_PIECES`` documents, such as one in a very common line, would overfill its
bucket.  Its pieces are taken apart into their strings instead, which meet one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.llm.filters import without
from stormgrid.llm.interleave import repeated_starts
from stormgrid.llm.text import Block, blocks, byte_values, mix, powers
from stormgrid.session import cut_lineage

LENGTH, ANCHOR = 50, 20
BESIDE = (LENGTH - ANCHOR) // 2
BUCKET_PIECES = 40_000
VALUES = byte_values(bytes(range(256)), fold_case=False)
PLACE_BITS = np.uint64(24)
SPANS = "doc_id bigint, start bigint, end bigint"
SPAN_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Anchored(NamedTuple):
    """Strings' starts in ascending order, their text numbers, and their anchors' hashes and places."""

    starts: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    places: np.ndarray


def anchors(block: Block) -> Anchored:
    """The anchor of every string of ``LENGTH`` bytes in a block's texts."""
    n = len(block.data) - LENGTH + 1
    if n < 1:
        return Anchored(*(np.zeros(0, np.int64) for _ in range(4)))
    up, down = powers(len(block.data))
    sums = np.r_[np.uint64(0), np.cumsum(VALUES[block.data] * up)]
    keys = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(sums) - ANCHOR])
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    keys = keys & ~low | np.arange(len(keys)).astype(np.uint64) & low
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    keys = np.minimum(keys[:n], keys[width - span :][:n])
    room = np.maximum(np.diff(block.offsets) - LENGTH + 1, 0)
    rows = np.repeat(np.arange(len(room)), room)
    starts = np.arange(len(rows)) + np.repeat(block.offsets[:-1] - np.cumsum(room) + room, room)
    keys = keys[starts]
    places = starts + ((keys - starts.astype(np.uint64)) & low).astype(np.int64)
    return Anchored(starts, rows, (keys >> PLACE_BITS).astype(np.int64), places)


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``anchors`` of all documents with an anchor that another document has too."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = anchors(block)
                new = np.flatnonzero(np.r_[True, found.places[1:] != found.places[:-1]][: len(found.places)])
                keys = np.unique(found.rows[new].astype(np.uint64) << np.uint64(40) | found.hashes[new].astype(np.uint64))
                ids = batch.column("doc_id").take(pa.array(block.row + (keys >> np.uint64(40)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array((keys & np.uint64((1 << 40) - 1)).view(np.int64)), ids], ["anchor", "doc_id"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = pa.table({"anchor": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64())})
        before = -1
        for batch in batches:
            table = pa.concat_tables([kept, pa.Table.from_batches([batch])])
            own = table["anchor"].to_numpy()
            same = own[1:] == own[:-1]
            again = np.r_[own[:1] == before, same] | np.r_[same, False]
            yield from table.slice(0, len(own) - 1).filter(pa.array(again[:-1])).combine_chunks().to_batches()
            kept, before = table.slice(len(own) - 1), own[-2] if len(own) > 1 else before
        if len(kept) and kept["anchor"][0].as_py() == before:
            yield from kept.combine_chunks().to_batches()

    schema = "anchor bigint, doc_id bigint"
    met = docs.mapInArrow(collect, schema).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(shared, schema)
    found = met.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    return cut_lineage(found.withColumn("n", F.size("anchors")), "anchors")


def _surroundings(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """The text around every shared anchor: all strings that have it as their anchor.

    Of equal pieces in a block of documents only the first document's goes on with its ``text``; the
    others are repeats for certain.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text")):
                found = anchors(block)
                wanted = batch.column("anchors")[block.row : block.row + len(block.offsets) - 1]
                keys = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False)) << 40 | wanted.flatten().to_numpy()
                at = np.flatnonzero(np.r_[True, found.places[1:] != found.places[:-1]][: len(found.places)])
                last = np.r_[at[1:], len(found.places)] - 1
                hit = np.isin(found.rows[at] << 40 | found.hashes[at], keys)
                at, last = at[hit], last[hit]
                starts, ends, owners = found.starts[at], found.starts[last] + LENGTH, ids[block.row + found.rows[at]]
                raw = block.data.tobytes()
                pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                least: dict[bytes, int] = {}
                for piece, owner in zip(pieces, owners.tolist()):
                    if owner < least.get(piece, owner + 1):
                        least[piece] = owner
                texts = [p if least[p] == o else None for p, o in zip(pieces, owners.tolist())]
                base = block.offsets[found.rows[at]]
                columns = [found.hashes[at], found.places[at] - starts, owners, starts - base, ends - base, pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "place", "doc_id", "start", "end", "text"])

    rows = docs.join(marked, "doc_id").select("doc_id", "text", "anchors")
    return rows.mapInArrow(cut, f"anchor bigint, place bigint, {SPANS}, text binary")


def _may_share(pieces: pd.DataFrame) -> np.ndarray:
    """Whether another piece has the same anchor and the same bytes next to it, on either side.

    A string that two pieces share reaches beyond its anchor by ``BESIDE`` bytes on one side at least.
    """
    out = np.zeros(len(pieces), bool)
    for shift in (-BESIDE, ANCHOR):
        beside = [t[p + shift : p + shift + BESIDE] if p + shift >= 0 else b"" for t, p in zip(pieces["text"], pieces["place"])]
        full = np.array([len(b) == BESIDE for b in beside], bool)
        out |= full & pd.DataFrame({"anchor": pieces["anchor"].to_numpy(), "beside": beside}).duplicated(keep=False).to_numpy()
    return out


def _common_anchors(marked: DataFrame) -> DataFrame:
    """The anchors that more than ``BUCKET_PIECES`` documents have."""
    counts = marked.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
    return cut_lineage(counts.where(F.col("count") > BUCKET_PIECES).select("anchor"), "common-anchors")


def _repeated_strings(pieces: DataFrame) -> DataFrame:
    """Ranges of the pieces' strings that a smaller ``doc_id`` has, each string compared on its own.

    The smallest ids are stored before they meet the strings again, so that Spark can split the rows of
    a very common string over several tasks.
    """
    pieces = cut_lineage(pieces.select("doc_id", "start", "end", "text"), "pieces")
    offsets = F.explode(F.sequence(F.lit(0), (F.col("end") - F.col("start") - LENGTH).cast("int")))
    strings = pieces.where("text is not null").select("doc_id", "start", "text", offsets.alias("offset"))
    strings = strings.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), F.substring("text", F.col("offset") + 1, F.lit(LENGTH)).alias("string"))
    least = strings.groupBy("string").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    later = strings.join(cut_lineage(least.drop("most"), "strings"), "string").where("doc_id > least")
    return pieces.where("text is null").select("doc_id", "start", "end").union(later.select("doc_id", "start", F.col("start") + LENGTH))


def _whole_copies(docs: DataFrame) -> DataFrame:
    """The full range of every text that a smaller ``doc_id`` has from end to end."""
    digests = docs.select("doc_id", F.octet_length("text").cast("bigint").alias("end"), F.sha2("text", 256).alias("digest"))
    least = digests.groupBy("digest").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    found = digests.join(least, "digest").where((F.col("doc_id") > F.col("least")) & (F.col("end") >= LENGTH))
    return cut_lineage(found.select("doc_id", F.lit(0).cast("bigint").alias("start"), "end"), "copies")


def find_repeats(docs: DataFrame) -> DataFrame:
    """Byte ranges (``doc_id``, ``start``, ``end``) covered by strings that a smaller ``doc_id`` has.

    Ranges of a document can overlap.  Rows with a null ``doc_id`` are left out.
    """

    def compare(group: pa.Table) -> pa.Table:
        table = group.to_pandas()
        known = table["text"].notna()
        found = table[known]
        least = found.groupby("text")["doc_id"].transform("min")  # stays an integer, as all rows have text
        whole = pd.concat([table[~known], found[found["doc_id"] != least]])
        own = found[found["doc_id"] == least]
        pieces = own.drop_duplicates("text")
        pieces = pieces[_may_share(pieces)]
        if len(pieces):
            string, offset = repeated_starts(pieces["text"].tolist(), pieces["doc_id"].to_numpy(), LENGTH)
            first = np.flatnonzero(np.r_[True, (string[1:] != string[:-1]) | (offset[1:] != offset[:-1] + 1)][: len(string)])
            last = np.r_[first[1:], len(string)][: len(first)] - 1
            runs = pd.DataFrame({"text": pieces["text"].to_numpy()[string[first]], "from": offset[first], "to": offset[last] + LENGTH})
            part = own.merge(runs, on="text")
            whole = pd.concat([whole, part.assign(start=part["start"] + part["from"], end=part["start"] + part["to"])])
        return pa.Table.from_pandas(whole[["doc_id", "start", "end"]], SPAN_SCHEMA, preserve_index=False)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    copies = _whole_copies(rows)
    rows = without(rows, copies)
    marked = _shared_anchors(rows)
    common = _common_anchors(marked)
    if common.head(1):
        held = marked.select("doc_id", F.explode("anchors").alias("anchor")).join(common, "anchor", "left_semi")
        held = held.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
        copies = copies.union(cut_lineage(_repeated_strings(_surroundings(rows, held)), "repeats"))
    buckets = 1 + (marked.agg(F.sum("n")).first()[0] or 0) // BUCKET_PIECES
    spread = F.when(F.col("text").isNull(), F.xxhash64("doc_id", "start")).otherwise(F.xxhash64("anchor"))
    pieces = _surroundings(rows, marked).join(common, "anchor", "left_anti").withColumn("bucket", F.pmod(spread, F.lit(buckets)))
    return copies.union(cut_lineage(pieces.groupBy("bucket").applyInArrow(compare, SPANS), "repeats"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` for every document.

    ``spans`` are the removed byte ranges, ascending and apart; ``kept`` are the other UTF-8 bytes in
    one piece.  Strings are judged on the input, not on what earlier removals leave.  A null text
    counts as empty.  Rows with a null ``doc_id`` stay whole.  Repeated rows count as one document; rows
    that share a ``doc_id`` must share their text.  Other columns are ignored.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, kept = batch.column("text").to_pylist(), [], []
            for text, ranges in zip(texts, batch.column("ranges").to_pylist()):
                merged: list[list[int]] = []
                for r in sorted(ranges or (), key=lambda r: r["start"]):
                    if merged and r["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], r["end"])
                    else:
                        merged.append([r["start"], r["end"]])
                edges = [0, *(e for span in merged for e in span), len(text)]
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(spans, SPAN_TYPE), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    found = find_repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(found, "doc_id", "left")
    return rows.mapInArrow(remove, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
