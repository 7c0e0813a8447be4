"""Vector operators on small made-up vectors, against brute force over all pairs and all entries."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from stormgrid.llm import near_vectors, queries, vector_codes

random = np.random.default_rng(5)
SCHEMA = "vec_id bigint, embedding array<float>, label int, links string, part int"


def made_up_vectors() -> list[tuple]:
    """Groups of near and equal vectors among unrelated ones, and vectors that cannot be compared."""
    centres = random.normal(size=(12, 16))
    rows = [(c + random.normal(size=16) * 0.1 * (i % 3)).tolist() for i, c in enumerate(np.repeat(centres, 30, 0))]
    rows += random.normal(size=(200, 16)).tolist()
    rows += [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 8]
    labels = [*random.integers(0, 2, len(rows) - 20).tolist(), *[None] * 20]
    return [(i, v, label, "mine", i) for i, (v, label) in enumerate(zip(random.permutation(np.array(rows, object)), labels))]


ROWS = made_up_vectors()


@pytest.fixture(scope="module")
def vectors(spark):
    """With extra columns whose names the operators use themselves."""
    return spark.createDataFrame(ROWS, SCHEMA).repartition(7)


def whole(vector) -> bool:
    return bool(vector) and len(vector) == 16 and all(x is not None and np.isfinite(x) for x in vector)


@pytest.mark.parametrize("block", [2048, 16])
def test_near_vectors_match_all_pairs(vectors, block, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 60)
    usable = [(i, np.float32(v).astype(float), label) for i, v, label, *_ in ROWS if whole(v) and any(v) and label is not None]
    links, component = {r[0]: 0 for r in ROWS}, {r[0]: r[0] for r in ROWS}
    for i, a, one in usable:
        for j, b, two in usable:
            if i != j and one == two and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                links[i] += 1
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = {k: new if c == old else c for k, c in component.items()}
    found = near_vectors.link_near_vectors(vectors).collect()
    assert sum(links.values()) > 1000
    assert sorted(map(tuple, found)) == [(i, links[i], component[i], component[i] == i) for i in sorted(links)]


def test_near_vectors_without_ids_or_rows(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [2.0, 0.1], 1), (None, [0.0, 1.0], 1), (7, [0.0, 1.0], None)]
    schema = "vec_id bigint, embedding array<double>, label int"
    found = near_vectors.link_near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, False), (7, 0, 7, True)], key=str)
    assert near_vectors.link_near_vectors(spark.createDataFrame([], schema)).count() == 0


def plain_codes(points: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list[bytes], np.ndarray, str]:
    """Codes, errors and codebook digest by comparing every part with every entry."""
    cut = points.reshape(len(points), parts, -1).swapaxes(0, 1)
    books = cut[:, :entries].copy()

    def nearest(part: int) -> tuple[np.ndarray, np.ndarray]:
        distance = ((cut[part][:, None] - books[part][None]) ** 2).sum(2)
        return distance.argmin(1), distance.min(1)

    for _ in range(rounds):
        for part in range(parts):
            own = nearest(part)[0]
            for entry in set(own.tolist()):
                books[part, entry] = cut[part][own == entry].sum(0) // (own == entry).sum()
    found = [nearest(part) for part in range(parts)]
    codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
    return [c.tobytes() for c in codes], sum(error for _, error in found), hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


@pytest.mark.parametrize("entries", [256, 20])
def test_codes_match_plain_rounds(vectors, entries):
    kept = [(i, v, label) for i, v, label, *_ in ROWS if whole(v)]
    points = np.floor(np.array([np.float32(v) for _, v, _ in kept], float) * 1024).astype(np.int64)
    codes, errors, digest = plain_codes(points, 4, entries, 4)
    found = sorted(map(tuple, vector_codes.compress(vectors, entries=entries).collect()))
    assert [(i, label, bytes(code), error, sha) for i, label, code, error, sha in found] == [
        (i, label, code, error, digest) for (i, _, label), code, error in zip(kept, codes, errors)]


def test_codes_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<double>, label int"
    assert vector_codes.compress(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [1e9] * 4, None), (3, [0.5] * 4, None), (3, [0.5] * 4, 1), (1, None, 1)]
    found = vector_codes.compress(spark.createDataFrame(rows, schema)).collect()
    assert {(r["vec_id"], r["error"]) for r in found} == {(None, 0), (3, 0)} and len(found) == 3
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 5, 1)], schema))


@pytest.mark.parametrize("spread", [2, 1000, 1 << 27])
def test_trees_find_the_nearest_entry(spread):
    points = random.integers(-spread, spread, (700, 5))
    points[:200] = points[0]
    entries = np.r_[points[::30], points[:2], random.integers(-spread, spread, (20, 5))]
    distance = ((points[:, None] - entries) ** 2).sum(2)
    tree = vector_codes.build_tree(points)
    index, error = vector_codes.nearest_entries(tree, entries)
    counts, sums = vector_codes.entry_totals(tree, entries)
    assert (index == distance.argmin(1)).all() and (error == distance.min(1)).all()
    assert (counts == np.bincount(index, minlength=len(entries))).all()
    assert all((sums[e] == points[index == e].sum(0)).all() for e in range(len(entries)))


def test_vector_queries_over_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = queries.read(spark, folder, "embeddings").toPandas().dropna(subset=["embedding"]).sort_values("vec_id")
    points = np.floor(np.stack(table["embedding"]).astype(float) * 1024).astype(np.int64)
    codes, errors, digest = plain_codes(points, 4, 256, 4)
    found = queries.compressed_vectors(spark, folder).toPandas().sort_values("vec_id")
    assert found["code"].tolist() == [c.hex() for c in codes] and found["error"].tolist() == errors.tolist()
    assert found["label_error"].tolist() == table.assign(e=errors).groupby("label", dropna=False)["e"].transform("sum").tolist()
    assert set(found["codebooks_sha256"]) == {digest}
    groups = queries.near_vector_groups(spark, folder)
    assert groups.columns == ["vec_id", "n_links", "component_id", "kept"] and groups.count() == len(queries.read(spark, folder, "embeddings").collect())
