"""Balanced shards by sampled splitters, in DataFrame operations only.

Documents are ordered by a hash of their text, so copies lie side by side.  A sample, drawn with a
chance in proportion to size, gives quantile boundaries that cut this order into ranges of similar
bytes.  Ranges that still hold too much, such as one text with very many copies, are subdivided.
Whole ranges then go to the shards, the largest first, each to the shard with the fewest bytes.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.session import cut_lineage

RANGES = 1024
SAMPLES_PER_RANGE = 32


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at most ``key``, by binary search."""
    size = 1 << len(splitters).bit_length()
    bounds = F.lit(splitters + [None] * (size - len(splitters))) if splitters else F.array(F.lit(None).cast("long"))
    steps = F.lit([size >> i for i in range(1, size.bit_length())] or [1])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= key, at + step).otherwise(at))


def _fill_shards(ranges: list, shards: int) -> list[tuple[int, int, int, int]]:
    """Give each (range, part, bytes, rows) a shard and its first slot there."""
    load, slots, out = [(0, s) for s in range(shards)], [0] * shards, []
    for number, part, size, rows in sorted(ranges, key=lambda r: (-r[2], r[0], r[1])):
        total, shard = heapq.heappop(load)
        out.append((number, part, shard, slots[shard]))
        slots[shard] += rows
        heapq.heappush(load, (total + size, shard))
    return out


def assign_shards(docs: DataFrame, shards: int = 16, ranges: int = RANGES) -> DataFrame:
    """Spread documents over shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has none), ``text_crc32``
    (0 for null), ``shard`` and ``slot``, the row's place in its shard, without gaps from 0.  Rows
    with equal or null ``doc_id`` are rows like any other.  The driver sees the splitters and one
    total per range, a few thousand numbers however large the corpus is.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = cut_lineage(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "sized"
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    target = max(1, total // ranges)
    chance = F.col("size") * SAMPLES_PER_RANGE / target
    draw = F.pmod(F.xxhash64("doc_id", "key"), F.lit(1 << 30)) / (1 << 30)
    shares = [i / ranges for i in range(1, ranges)]
    splitters = sized.where(draw < chance).agg(F.percentile_approx("key", shares, 100 * ranges)).first()[0] or []
    splitters = sorted(set(splitters))
    ranged = sized.withColumn("range", _range_of(F.col("key"), splitters))
    full = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * target)
    full = full.select("range", F.ceil(F.col("bytes") / target).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")), F.lit(0)).cast("int")
    ranged = cut_lineage(ranged.join(F.broadcast(full), "range", "left").withColumn("part", part).drop("parts", "key"), "ranged")
    totals = ranged.groupBy("range", "part").agg(F.sum("size"), F.count("*")).collect()
    placed = spark.createDataFrame(_fill_shards(totals, shards), "range int, part int, shard int, first_slot long")
    order = Window.partitionBy("range", "part").orderBy("doc_id", "text_crc32")
    return (
        ranged.withColumn("nth", F.row_number().over(order) - 1)
        .join(F.broadcast(placed), ["range", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("nth")).alias("slot"))
    )
