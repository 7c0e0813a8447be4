"""Compresses vectors to one code byte per part, with codebooks fitted over metric trees.

Vectors are cut into equal parts, and each part position has a codebook.  A round gives every part its
nearest entry and moves each entry to the mean of its parts.  To save most of the comparisons, the parts of
some thousand vectors lie in a tree of balls that cache sums and counts.  The trees are built once, from the
middle outwards: anchors far from each other collect the points nearest to them, the anchors' balls are
merged pairwise up to the root, and each ball is divided further in the same way.  A round goes down the
trees with a list of entries that may be nearest.  Each ball strikes off entries that are farther than
another for all its points, and its children inherit the rest.  A ball with one entry left belongs to it as
a whole.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgrid.llm.text import ragged
from stormgrid.session import cut_lineage

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
LARGEST = 1 << 28  # so that squared distances fit 64 bits
TREE_VECTORS, LEAF_VECTORS = 4096, 16


class Tree(NamedTuple):
    """Points in the order of the leaves, and balls that each hold a stretch of them; the root comes last."""

    points: np.ndarray
    order: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    children: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray


class Codebooks(NamedTuple):
    """Integer entries by part, entry and position."""

    entries: np.ndarray

    @property
    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Divide points among about the root of their number of anchors, each far from those before."""
    owner, anchors = np.zeros(len(points), np.int64), [points[0]]
    far = np.sqrt(((points - anchors[0]) ** 2).sum(1))
    while len(anchors) ** 2 < len(points) and far.max() > 0:
        new = points[far.argmax()]
        gap = np.sqrt(((np.array(anchors) - new) ** 2).sum(1))
        near = np.flatnonzero(far > gap[owner] / 2)  # others are nearer to their anchor by the triangle inequality
        distance = np.sqrt(((points[near] - new) ** 2).sum(1))
        won = distance < far[near]
        owner[near[won]], far[near[won]] = len(anchors), distance[won]
        anchors.append(new)
    return [rows for k in range(len(anchors)) if len(rows := np.flatnonzero(owner == k))]


class _Builder:
    """Collects the balls of one tree, children before their parents."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.members: list[np.ndarray] = []
        self.children: list[tuple[int, int]] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []

    def add(self, members: np.ndarray, children: tuple[int, int] = (-1, -1)) -> int:
        own = self.points[members]
        centre = own.mean(0)
        self.members.append(members)
        self.children.append(children)
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(((own - centre) ** 2).sum(1).max())))
        return len(self.members) - 1

    def build(self, members: np.ndarray) -> int:
        """The ball of some points, divided into anchors whose balls are merged by least size."""
        groups = _anchors(self.points[members]) if len(members) > LEAF_VECTORS else []
        if len(groups) < 2:
            return self.add(members)
        balls = np.array([self.build(members[rows]) for rows in groups])
        size = np.full((len(balls), len(balls)), np.inf)
        for i in range(1, len(balls)):
            size[i, :i] = self._joint_size(balls[i], balls[:i])
        while True:
            i, j = divmod(int(size.argmin()), len(balls))
            new = self.add(np.r_[self.members[balls[i]], self.members[balls[j]]], (int(balls[i]), int(balls[j])))
            size[i], size[:, i], balls[i] = np.inf, np.inf, -1
            left = np.flatnonzero(balls >= 0)
            balls[j] = new
            if len(left) == 1:
                return new
            others = left[left != j]
            joint = self._joint_size(new, balls[others])
            size[np.maximum(others, j), np.minimum(others, j)] = joint

    def _joint_size(self, ball: int, others: np.ndarray) -> np.ndarray:
        gap = np.sqrt(((np.array([self.centres[i] for i in others]) - self.centres[ball]) ** 2).sum(1))
        return gap + self.radii[ball] + np.array([self.radii[i] for i in others])


def build_tree(points: np.ndarray) -> Tree:
    """A tree of balls over integer points, one or more."""
    builder = _Builder(points.astype(float))
    root = builder.build(np.arange(len(points)))
    sizes = np.array([len(m) for m in builder.members])
    children, begins = np.array(builder.children), np.zeros(len(sizes), np.int64)
    for ball in range(root, -1, -1):  # parents come after their children
        one, two = children[ball]
        if one >= 0:
            begins[one], begins[two] = begins[ball], begins[ball] + sizes[one]
    order = builder.members[root]
    sums = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], 0)])
    ends = begins + sizes
    return Tree(points[order], order, begins, ends, children, np.array(builder.centres), np.array(builder.radii), sums[ends] - sums[begins])


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of integer points from entries, exactly."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 20 and points.shape[1] < 1 << 10:
        points, entries = points.astype(float), entries.astype(float)  # every sum is an integer below 2^53
    return (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)


def _owned_balls(tree: Tree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Go down a tree; yield balls, the nearest entry, and the entries that may be nearest for mixed leaves.

    Balls that one entry owns come with an empty third array, leaves with several with a row of flags each.
    """
    exact = entries.astype(float)
    apart = np.sqrt(np.maximum((exact**2).sum(1)[:, None] - 2 * exact @ exact.T + (exact**2).sum(1), 0))
    balls, alive = np.array([len(tree.radii) - 1]), np.ones((1, len(entries)), bool)
    while len(balls):
        centres = tree.centres[balls]
        distance = np.where(alive, (centres**2).sum(1)[:, None] - 2 * centres @ exact.T + (exact**2).sum(1), np.inf)
        best = distance.argmin(1)
        nearest = distance.min(1)[:, None]
        # |x - e|^2 - |x - best|^2 is linear in x, so within a ball it differs from the centre's value by this much
        # at most; the rest allows for rounding.
        slack = 2 * tree.radii[balls][:, None] * apart[best] * (1 + 1e-9) + 1e-9 * (1 + nearest + (exact**2).sum(1).max() + (centres**2).sum(1)[:, None])
        alive &= distance - nearest <= slack
        single = alive.sum(1) == 1
        yield balls[single], best[single], np.zeros((0, len(entries)), bool)
        leaf = ~single & (tree.children[balls, 0] < 0)
        yield balls[leaf], best[leaf], alive[leaf]
        down = ~single & ~leaf
        balls, alive = tree.children[balls[down]].ravel(), np.repeat(alive[down], 2, 0)


def _leaf_points(tree: Tree, leaves: np.ndarray, alive: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points of mixed leaves, and the nearest of each leaf's entries; ties go to the lower one."""
    sizes = tree.ends[leaves] - tree.begins[leaves]
    rows = ragged(tree.begins[leaves], sizes)
    distance = _distances(tree.points[rows], entries)
    worst = np.iinfo(np.int64).max if distance.dtype == np.int64 else np.inf
    return rows, np.where(np.repeat(alive, sizes, 0), distance, worst).argmin(1)


def entry_totals(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sum."""
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    for balls, best, alive in _owned_balls(tree, entries):
        if len(alive):
            rows, best = _leaf_points(tree, balls, alive, entries)
            np.add.at(counts, best, 1)
            np.add.at(sums, best, tree.points[rows])
        else:
            np.add.at(counts, best, tree.ends[balls] - tree.begins[balls])
            np.add.at(sums, best, tree.sums[balls])
    return counts, sums


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and the squared distance from it, in the points' first order."""
    found = np.zeros(len(tree.points), np.int64)
    for balls, best, alive in _owned_balls(tree, entries):
        if len(alive):
            rows, best = _leaf_points(tree, balls, alive, entries)
            found[rows] = best
        else:
            sizes = tree.ends[balls] - tree.begins[balls]
            found[ragged(tree.begins[balls], sizes)] = np.repeat(best, sizes)
    index, error = np.empty_like(found), np.empty_like(found)
    index[tree.order] = found
    error[tree.order] = ((tree.points - entries[found]) ** 2).sum(1)
    return index, error


def usable(vector: Column | str) -> Column:
    """The vector is there, and all its components are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _whole(vectors: DataFrame) -> DataFrame:
    """Usable vectors with integer components, as ``key``, ``label`` and ``parts``."""
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.where(usable("embedding")).select(F.col("vec_id").alias("key"), "label", scaled.alias("parts"))


def _store_trees(whole: DataFrame, width: int, parts: int) -> DataFrame:
    """One row for each few thousand vectors: their keys and labels, and the tree of every part position."""
    types = {name: whole.schema[name].dataType.simpleString() for name in ("key", "label")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TREE_VECTORS):
                rows = batch.slice(begin, TREE_VECTORS)
                points = rows.column("parts").flatten().to_numpy().reshape(-1, parts, width).astype(np.int64)
                trees = []
                for part in range(parts):
                    raw = io.BytesIO()
                    np.savez(raw, **build_tree(points[:, part])._asdict())
                    trees.append(raw.getvalue())
                lists = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(c)) for c in ("key", "label")]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.list_(pa.binary()))], ["keys", "labels", "trees"])

    return cut_lineage(whole.mapInArrow(run, f"keys array<{types['key']}>, labels array<{types['label']}>, trees array<binary>"), "vector-trees")


def _load(raw: bytes) -> Tree:
    with np.load(io.BytesIO(raw)) as arrays:
        return Tree(**arrays)


def _improve(trees: DataFrame, books: Codebooks) -> Codebooks:
    """Move each entry to the mean of the parts it is nearest to; the driver sees one row per entry."""
    shared = trees.sparkSession.sparkContext.broadcast(books)
    n, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((n, size), np.int64), np.zeros((n, size, width), np.int64)
        for batch in batches:
            for row in batch.column("trees"):
                for part, raw in enumerate(row):
                    more = entry_totals(_load(raw.as_py()), shared.value.entries[part])
                    counts[part] += more[0]
                    sums[part] += more[1]
        part, entry = np.nonzero(counts)
        totals = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * width, pa.int32()), pa.array(sums[part, entry].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), totals], ["part", "entry", "n", "sums"])

    found = trees.select("trees").mapInArrow(run, "part bigint, entry bigint, n bigint, sums array<bigint>")
    totals = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    entries = books.entries.copy()
    for part, entry, count, *sums in totals.collect():
        entries[part, entry] = np.array(sums) // count
    return Codebooks(entries)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Return ``vec_id``, ``label``, ``code``, ``error`` and ``codebooks_sha256`` for each usable vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components are taken as ``floor(1024 * x)``, within
    2^28 of zero.  The codebooks start from the vectors with the smallest ids (null ids come last, equal ids
    by vector).  ``code`` has one byte per part; ``error`` is the squared distance from the entries it names.
    Vectors that are null or empty, or hold a component that is null or not finite, are left out, and so are
    those of another length than the first; ``parts`` has to divide it.  Null and repeated ids and labels are
    kept as they are.  Without any usable vector there are no rows.
    """
    spark, whole = vectors.sparkSession, _whole(vectors)
    types = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code binary, error bigint, codebooks_sha256 string"
    by_id = [F.asc_nulls_last("key"), "parts"]
    length = next((len(r["parts"]) for r in whole.orderBy(*by_id).limit(1).collect()), 0)
    if not length:
        return spark.createDataFrame([], schema)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    whole = whole.where(F.size("parts") == length)
    first = [r["parts"] for r in whole.orderBy(*by_id).limit(entries).collect()]
    books = Codebooks(np.array(first, np.int64).reshape(len(first), parts, width).swapaxes(0, 1).copy())
    trees = _store_trees(whole, width, parts)
    for _ in range(rounds):
        books = _improve(trees, books)
    shared, digest = spark.sparkContext.broadcast(books), books.digest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [nearest_entries(_load(raw.as_py()), shared.value.entries[part]) for part, raw in enumerate(batch.column("trees")[row])]
                codes = np.stack([index for index, _ in found], 1).astype(np.uint8).tobytes()
                codes = [codes[i : i + parts] for i in range(0, len(codes), parts)]
                columns = [batch.column(c)[row].values for c in ("keys", "labels")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(codes, pa.binary()), pa.array(sum(error for _, error in found)), pa.array([digest] * len(codes))],
                    ["vec_id", "label", "code", "error", "codebooks_sha256"],
                )

    return trees.mapInArrow(run, schema)
