"""Links vectors of one label that point in nearly the same direction, by an inverted multi-index.

Each half of the vectors has a codebook of its own, and the nearest entries of both halves name a cell of
their product grid.  A vector visits the cells in the order of their distance, as a multi-sequence over both
sorted lists of entries, and stops where the wanted share of its neighbours must have been met.  How far that
is comes from a sample: each sampled vector gets an invented partner at the very threshold of similarity, and
the partners' cells show how much farther than the nearest cell a search has to go.

Everything that meets in a cell is compared in double precision.  Of two cells only the one with the smaller
number is searched from, so that a pair is counted once.  Full cells are dealt out in blocks, which return
sums and one link per vector instead of pairs.  Equal vectors are compared only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.operators.graph import components
from stormgrid.llm.vector_codes import usable
from stormgrid.session import cut_lineage

SAMPLE = 20_000  # vectors at most, about, that the codebooks are fitted to
CELL_VECTORS, MAX_ENTRIES = 500, 1024
BLOCK = 2048
CELL = ["label", "cell"]


class Index(NamedTuple):
    """A codebook for each half, and how much farther than the nearest cell a search goes."""

    left: np.ndarray
    right: np.ndarray
    margin: float


def _directions(batch: pa.Array) -> np.ndarray:
    """Vectors as rows of length one."""
    rows = batch.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(batch), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=1e-300)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _excess(halves: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """How much farther each entry is than the nearest one, in squared distance."""
    distance = (entries**2).sum(1) - 2 * halves @ entries.T
    return distance - distance.min(1, keepdims=True)


def _fit_entries(halves: np.ndarray, size: int) -> np.ndarray:
    entries = halves[:: max(1, len(halves) // size)][:size].copy()
    for _ in range(8):
        nearest = _excess(halves, entries).argmin(1)
        sums = np.zeros_like(entries)
        np.add.at(sums, nearest, halves)
        count = np.bincount(nearest, minlength=len(entries))[:, None]
        entries = np.where(count > 0, sums / np.maximum(count, 1), entries)
    return entries


def fit_index(sample: np.ndarray, size: int, least: float, recall: float) -> Index:
    """Fit codebooks of ``size`` entries, and the margin that finds a share ``recall`` of threshold partners."""
    half = sample.shape[1] // 2
    left, right = _fit_entries(sample[:, :half], size), _fit_entries(sample[:, half:], size)
    aside = np.random.default_rng(7).normal(size=sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.sqrt((aside**2).sum(1, keepdims=True)), 1e-300)
    partner = least * sample + np.sqrt(1 - least**2) * aside
    rows, needed = np.arange(len(sample)), np.zeros(len(sample))
    for part, entries in ((slice(half), left), (slice(half, None), right)):
        needed += _excess(sample[:, part], entries)[rows, _excess(partner[:, part], entries).argmin(1)]
    return Index(left, right, float(np.quantile(needed, recall)) + 1e-9)


def cells_to_visit(vectors: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Row and cell of every visit, nearest cells first for each row.

    Both halves' entries are sorted by distance.  The next cell is always the nearest of those next to the
    visited ones: for each left entry that is the first right entry not yet taken with it.
    """
    half = index.left.shape[1]
    one, two = _excess(vectors[:, :half], index.left), _excess(vectors[:, half:], index.right)
    by_one, by_two = one.argsort(1, kind="stable"), two.argsort(1, kind="stable")
    one, two = np.take_along_axis(one, by_one, 1), np.take_along_axis(two, by_two, 1)
    two = np.hstack([two, np.full((len(two), 1), np.inf)])
    taken, active = np.zeros(one.shape, np.int64), np.arange(len(vectors))
    rows, cells = [], []
    while len(active):
        reach = one[active] + np.take_along_axis(two[active], taken[active], 1)
        i = reach.argmin(1)
        near = reach[np.arange(len(active)), i] <= index.margin
        active, i = active[near], i[near]
        rows.append(active)
        cells.append(by_one[active, i] * len(index.right) + by_two[active, taken[active, i]])
        taken[active, i] += 1
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *cells])


def _place(classes: DataFrame, index: Index) -> DataFrame:
    """The vectors with their own cell and, of the cells to visit, those with larger numbers."""
    shared = classes.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                part = batch.slice(begin, 1024)
                rows, cells = cells_to_visit(_directions(part.column("vector")), shared.value)
                own = np.full(part.num_rows, -1)
                own[rows[::-1]] = cells[::-1]  # the first visit is to the own cell
                up = cells > own[rows]
                rows, cells = rows[up], cells[up]
                order = np.argsort(rows, kind="stable")
                limits = np.searchsorted(rows[order], np.arange(part.num_rows + 1))
                near = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(cells[order]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(own), near], [*part.schema.names, "cell", "near"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in classes.schema)
    return cut_lineage(classes.mapInArrow(run, f"{schema}, cell bigint, near array<bigint>"), "vector-cells")


def _least_around(values: np.ndarray, rows: np.ndarray, others: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Each value, or the least of ``around`` over its links if that is smaller; ``rows`` ascend."""
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    out = values.copy()
    out[rows[starts]] = np.minimum(out[rows[starts]], np.minimum.reduceat(around[others], starts))
    return out


def compare_block(left: pa.Table, right: pa.Table, least: float) -> pa.Table:
    """Count the links between the visitors and the members of a cell, and tie linked vectors together.

    Returns, for each vector with links, how many vectors it is linked to here, and the smallest number that
    its links lead to within the block.
    """
    a, b = left["node"].to_numpy(), right["node"].to_numpy()
    linked = np.zeros((0, 0), bool)
    if len(a) and len(b):
        linked = _directions(left["vector"].combine_chunks()) @ _directions(right["vector"].combine_chunks()).T >= least
        linked &= a[:, None] != b
    rows, others = np.nonzero(linked)
    if not len(rows):
        return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
    guest = left["guest"].to_numpy(zero_copy_only=False)
    to_right = linked @ right["copies"].to_numpy()
    to_left = (left["copies"].to_numpy() * guest) @ linked  # members find each other from the left side
    down, up = np.lexsort((rows, others)), (a, b)
    while True:
        one = _least_around(up[0], rows, others, up[1])
        two = _least_around(up[1], others[down], rows[down], one)
        if (one == up[0]).all() and (two == up[1]).all():
            break
        up = one, two
    kept = np.r_[linked.any(1), linked.any(0)]
    columns = {"node": np.r_[a, b], "links": np.r_[to_right, to_left], "root": np.concatenate(up)}
    return pa.table({name: pa.array(values[kept]) for name, values in columns.items()})


def _compare(placed: DataFrame, least: float) -> DataFrame:
    """Links and ties of all vectors that meet in a cell, from blocks of bounded size."""
    columns = ["node", "copies", "vector"]
    visits = placed.select("label", F.explode(F.concat(F.array("cell"), "near")).alias("cell"), *columns, F.col("cell").alias("home"))
    visits = visits.select(*CELL, *columns, (F.col("home") != F.col("cell")).alias("guest"))
    full = [F.ceil(F.count_if(rows) / BLOCK).cast("int").alias(name) for name, rows in (("n_left", F.lit(True)), ("n_right", ~F.col("guest")))]
    sizes = cut_lineage(visits.groupBy(*CELL).agg(*full).where("n_right > 0"), "cell-sizes")

    def deal(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("node"), F.col(f"n_{own}")).cast("int").alias(own)
        meets = F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(other)
        return rows.join(sizes, CELL).select(*rows.columns, block, f"n_{other}").select(*rows.columns, own, meets)

    members = placed.select(*CELL, *columns, F.lit(None).cast("boolean").alias("guest"))
    dealt = deal(visits, "left", "right").unionByName(deal(members, "right", "left"))

    def compare(group: pa.Table) -> pa.Table:
        member = pc.is_null(group["guest"])
        return compare_block(group.filter(pc.invert(member)), group.filter(member), least)

    return dealt.groupBy(*CELL, "left", "right").applyInArrow(compare, "node bigint, links bigint, root bigint")


def link_near_vectors(vectors: DataFrame, least: float = 0.98, recall: float = 0.9999) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Two vectors are linked if their labels are equal
    and not null and their cosine is at least ``least``.  ``n_links`` counts the other rows a vector is linked
    to, ``component_id`` is the smallest id that links lead to, and ``kept`` marks the rows that have it.
    ``recall`` is the share of pairs at the very threshold to be found; nearer ones are found more often.

    Vectors that are null, empty or zero, hold a component that is null or not finite, or have another
    length than the longest, are linked with nothing.  Null ids count as larger than all others; a component
    without any id has a null ``component_id``, and none of its rows is ``kept``.
    """
    fit = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(fit, F.lit(False)).alias("fit"))
    good = rows.where("fit").select("vec_id", "label", F.col("embedding").alias("vector"))
    width = good.agg(F.max(F.size("vector"))).first()[0]
    equal = good.where(F.size("vector") == width).groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
    classes = cut_lineage(equal.withColumn("node", F.monotonically_increasing_id()), "vector-classes")
    count = classes.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    drawn = F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(min(1.0, SAMPLE / max(count, 1)) * (1 << 30)) + 1
    sample = _directions(classes.where(drawn).select("vector").toArrow()["vector"].combine_chunks())
    size = int(min(MAX_ENTRIES, max(1, np.sqrt(count / CELL_VECTORS)), max(1, len(sample))))
    index = fit_index(sample, size, least, recall)
    met = cut_lineage(_compare(_place(classes.select("node", "label", "copies", "vector"), index), least), "vector-links")
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    tied = components(met.select("node", "root")).withColumnRenamed("id", "node")
    found = classes.join(links, "node", "left").join(tied, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = found.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = found.join(smallest, "component").select(
        "label", F.col("vector").alias("embedding"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id")
    alone = F.col("links").isNull()
    joined = rows.where("fit").join(found, ["label", "embedding"], "left").select("vec_id", "links", "component_id")
    joined = joined.unionByName(rows.where("not fit").select("vec_id"), allowMissingColumns=True)
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
