"""Region fills, point tests and compacted covers against brute force and their laws."""

from __future__ import annotations

import random

from stormgrid import schemas
from stormgrid.operators import regions as reg

LEVEL = 3


def _regions(spark):
    # Made-up shapes: a square with a square hole, a triangle, and a two-part region split at 180.
    square = [[[-10.0, -10.0], [10.0, -10.0], [10.0, 10.0], [-10.0, 10.0], [-10.0, -10.0]],
              [[-2.0, -2.0], [2.0, -2.0], [2.0, 2.0], [-2.0, 2.0], [-2.0, -2.0]]]
    tri = [[[20.0, 0.0], [30.0, 0.0], [25.0, 8.3], [20.0, 0.0]]]
    east = [[[175.0, 0.0], [180.0, 0.0], [180.0, 5.0], [175.0, 5.0], [175.0, 0.0]]]
    west = [[[-180.0, 0.0], [-176.0, 0.0], [-176.0, 5.0], [-180.0, 5.0], [-180.0, 0.0]]]
    overlap = [[[5.0, 5.0], [15.0, 5.0], [15.0, 15.0], [5.0, 15.0], [5.0, 5.0]]]
    rows = [(1, "AAA", "001", "A", [square]), (2, "BBB", "-99", "B", [tri]), (3, "CCC", None, "C", [east, west]),
            (4, "DDD", "004", "D", [overlap])]
    return spark.createDataFrame(rows, schemas.REGIONS)


def _brute_inside(regions, lon, lat):
    out = set()
    for key, _, _, _, geom in regions:
        for poly in geom:
            crossings = 0
            for ring in poly:
                for i in range(len(ring)):
                    x1, y1 = ring[i]
                    x2, y2 = ring[(i + 1) % len(ring)]
                    if (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1):
                        crossings += 1
            if crossings % 2 == 1:
                out.add(key)
    return out


def test_fill_equals_brute_force(spark):
    regions = _regions(spark)
    rows = [tuple(r) for r in regions.collect()]
    fill = {(r["region_key"], r["cell_id"]) for r in reg.fill_cells(regions, LEVEL).collect()}
    d = 0.5
    brute = set()
    for row in range(int(-20 / d + 180), int(20 / d + 180)):
        for col in list(range(0, 720)):
            lon, lat = -180 + (col + 0.5) * d, -90 + (row + 0.5) * d
            for key in _brute_inside(rows, lon, lat):
                brute.add((key, (LEVEL << 56) + (row << 28) + col))
    assert fill == brute
    # The hole is empty and the split region has cells on both sides of 180.
    assert ((1, (LEVEL << 56) + (180 << 28) + 360) not in fill)
    cols = {cid & ((1 << 28) - 1) for k, cid in fill if k == 3}
    assert min(cols) < 10 and max(cols) > 700


def test_points_in_regions_equals_brute_force(spark):
    regions = _regions(spark)
    rows = [tuple(r) for r in regions.collect()]
    rnd = random.Random(11)
    pts = [(i, rnd.uniform(-15, 35), rnd.uniform(-12, 16)) for i in range(400)]
    pts += [(1000 + i, rnd.uniform(170, 180) if i % 2 else rnd.uniform(-180, -170), rnd.uniform(-1, 6))
            for i in range(100)]
    df = spark.createDataFrame(pts, "pid int, lon double, lat double")
    got = {(r["pid"], r["region_key"]) for r in reg.points_in_regions(df, regions, ["pid"]).collect()}
    brute = {(pid, k) for pid, lon, lat in pts for k in _brute_inside(rows, lon, lat)}
    assert got == brute


def test_smallest_region_wins(spark):
    regions = _regions(spark)
    cell = (LEVEL << 56) + (int((7.25 + 90) / 0.5) << 28) + int((7.25 + 180) / 0.5)
    cells = spark.createDataFrame([(cell, 7.25, 7.25, 1.0)], schemas.CELLS)
    r = reg.assign_region(cells, regions, LEVEL).first()
    assert r["region_key"] == 1


def _expand(cover_rows, level):
    out = []
    for key, cid, lvl in cover_rows:
        row = (cid >> 28) & ((1 << 28) - 1)
        col = cid & ((1 << 28) - 1)
        k = 1 << (level - lvl)
        for dr in range(k):
            for dc in range(k):
                out.append((key, (level << 56) + ((row * k + dr) << 28) + col * k + dc))
    return out


def test_compaction_laws(spark):
    regions = _regions(spark)
    fill = reg.fill_cells(regions, LEVEL)
    covers = reg.compact_cells(fill, LEVEL, checkpoint=True)
    rows = [(r["region_key"], r["cell_id"], r["level"]) for r in covers.collect()]
    expanded = _expand(rows, LEVEL)
    assert len(expanded) == len(set(expanded))
    assert set(expanded) == {(r["region_key"], r["cell_id"]) for r in fill.collect()}
    parents = {}
    for key, cid, lvl in rows:
        if lvl > 0:
            p = ((lvl - 1) << 56) + ((((cid >> 28) & ((1 << 28) - 1)) >> 1) << 28) + ((cid & ((1 << 28) - 1)) >> 1)
            parents[(key, p)] = parents.get((key, p), 0) + 1
    assert max(parents.values()) < 4
    assert any(lvl < LEVEL for _, _, lvl in rows)


def test_all_children_compact_to_parent(spark):
    parent = (2 << 56) + (10 << 28) + 20
    kids = [(1, (3 << 56) + ((20 + dr) << 28) + 40 + dc) for dr in range(2) for dc in range(2)]
    full = reg.compact_cells(spark.createDataFrame(kids, "region_key int, cell_id long"), 3)
    assert [(r["cell_id"], r["level"]) for r in full.collect()] == [(parent, 2)]
    three = reg.compact_cells(spark.createDataFrame(kids[:3], "region_key int, cell_id long"), 3)
    assert sorted(r["cell_id"] for r in three.collect()) == sorted(c for _, c in kids[:3])


def test_region_of_cell_matches_self_and_ancestors(spark):
    regions = _regions(spark)
    covers = spark.createDataFrame([(1, (1 << 56) + (10 << 28) + 14, 1), (2, (3 << 56) + (40 << 28) + 56, 3)],
                                   "region_key int, cell_id long, level int")
    probes = spark.createDataFrame([((3 << 56) + (40 << 28) + 56,), ((3 << 56) + (41 << 28) + 59,),
                                    ((3 << 56) + (0 << 28) + 0,)], "cell_id long")
    got = sorted((r["cell_id"], r["region_key"]) for r in reg.region_of_cell(probes, covers, regions).collect())
    assert got == [((3 << 56) + (40 << 28) + 56, 1), ((3 << 56) + (40 << 28) + 56, 2),
                   ((3 << 56) + (41 << 28) + 59, 1)]


def test_validate_regions_flags(spark):
    rows = [(1, "AAA", "001", "A", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]),
            (2, "BBB", "12", "B", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]]]]),
            (3, "CCC", "003", "C", [[[[0.0, 0.0], [200.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]),
            (4, "DDD", "004", "D", [])]
    out = {r["region_key"]: r for r in reg.validate_regions(spark.createDataFrame(rows, schemas.REGIONS)).collect()}
    assert out[1]["valid"] and out[1]["iso_n3_valid"] and out[1]["n_vertices"] == 4
    assert not out[2]["closed"] and not out[2]["iso_n3_valid"]
    assert out[3]["closed"] and not out[3]["in_range"]
    assert out[4]["n_polygons"] == 0 and out[4]["valid"]


def test_cover_arrays_keep_previous_cover(spark):
    covers = spark.createDataFrame([(1, 30, 3), (1, 10, 3), (1, 20, 2)], "region_key int, cell_id long, level int")
    previous = spark.createDataFrame([(1, [5]), (2, [7, 9])], "region_key int, cover array<bigint>")
    got = {r["region_key"]: r["cover"] for r in reg.cover_arrays(covers, previous).collect()}
    assert got == {1: [10, 20, 30], 2: [7, 9]}
