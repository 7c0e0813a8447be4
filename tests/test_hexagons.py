"""Hexagonal ids, nearest centres, covers and their assets, against plain Python on the listed grid."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormgrid.functions import hexgrid
from stormgrid.operators import hexagons
from stormgrid.plans import jobs
from stormgrid.plans.store import Warehouse
from stormgrid.sources.tables import Tables
from tests.conftest import data_dir


def parent(cell: int) -> int:
    r = cell >> 52 & 15
    return cell - (1 << 52) | 7 << (45 - 3 * r)


def test_ids_follow_the_listed_hierarchy(spark):
    cells = Tables(spark, data_dir("sf0.01")).hex_cells
    up = hexgrid.ancestor(F.col("hex_id"), hexgrid.resolution(F.col("hex_id")) - 1)
    families = cells.groupBy(up.alias("up")).agg(F.count("*").alias("n")).select("up", "n", hexgrid.n_children(F.col("up")).alias("wanted"))
    rows = families.collect()
    assert all(r["n"] == r["wanted"] for r in rows) and sum(r["n"] == 6 for r in rows) == 12
    assert {r["up"] for r in rows} == {parent(r[0]) for r in cells.select("hex_id").collect()}


def test_nearest_centres_equal_brute_force(spark):
    random = np.random.default_rng(2)
    centres = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(random.uniform(-180, 180, 60), random.uniform(0, 89, 60)))]
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(zip(random.uniform(-180, 180, 300), random.uniform(-90, 90, 300)))]
    vector = lambda rows: np.array([(np.cos(b) * np.cos(a), np.cos(b) * np.sin(a), np.sin(b)) for a, b in np.radians([r[1:] for r in rows])])
    wanted = (vector(points) @ vector(centres).T).argmax(1)
    found = hexagons.nearest_hexagons(spark.createDataFrame(points, "id int, lon double, lat double"),
                                      spark.createDataFrame(centres, "hex_id long, lon double, lat double"), "id")
    assert dict(map(tuple, found.collect())) == dict(enumerate(wanted.tolist()))


def test_covers_are_compact_and_hold_the_fill(spark, tmp_path):
    root, folder = data_dir("sf0.001"), str(tmp_path / "wh")
    found = jobs.setup_hex_grid(spark, root, folder).collect()
    t = Tables(spark, root)
    assets = {r["hex_id"]: r["asset_value"] or 0.0 for r in spark.read.parquet(Warehouse(spark, folder).path("hex_cells")).collect()}
    assert sum(assets.values()) == pytest.approx(jobs.raster_points(spark, root).agg(F.sum("value")).first()[0])
    covers = {}
    for r in found:
        covers.setdefault(r["region_key"], {})[r["hex_id"]] = r["asset_value"]
    above = {}
    for cell in assets:
        chain = [cell]
        while chain[-1] >> 52 & 15:
            chain.append(parent(chain[-1]))
        above[cell] = chain
    for region, fill in t.hex_cells.transform(lambda df: hexagons.points_in_regions(df, t.regions, ["hex_id"])).groupBy("region_key").agg(
            F.collect_list("hex_id")).collect():
        held = {cell: [c for c in above[cell] if c in covers[region]] for cell in assets}
        assert {cell for cell, by in held.items() if by} == set(fill) and all(len(by) < 2 for by in held.values())
        for cover in covers[region]:
            assert covers[region][cover] == pytest.approx(sum(assets[c] for c, by in held.items() if by == [cover]))
    assert len({r["resolution"] for r in found}) > 1
    stored = spark.read.parquet(Warehouse(spark, folder).path("hex_covers"))
    assert all(r["cover"] == sorted(r["cover"]) for r in stored.collect())
    lookup = {tuple(r) for r in hexagons.countries_of_hexagons(t.hex_cells, stored).collect()}
    assert lookup == {tuple(r) for r in hexagons.points_in_regions(t.hex_cells, t.regions, ["hex_id"]).collect()}
