"""Warning areas and map layers against plain Python over the same tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormgrid.operators import verification
from stormgrid.plans import jobs
from stormgrid.plans.store import Warehouse
from stormgrid.sources.tables import Tables
from tests.conftest import data_dir


def members_by_cell(t: Tables) -> dict:
    """The ensemble numbers that bring gale-force wind to each (run, storm, known cell)."""
    tracks = {r["track_id"]: (r["basetime"], r["storm_id"], r["ensemble_no"]) for r in t.tracks.where("is_ensemble and ensemble_no <= 50").collect()}
    cells, out = {r[0] for r in t.cells.select("cell_id").collect()}, {}
    for track, cell in t.series.where("type_id = 1 and value > 17.5 and not isnan(value)").select("track_id", "cell_id").distinct().collect():
        if track in tracks and cell in cells:
            run, storm, member = tracks[track]
            out.setdefault((run, storm, cell), set()).add(member)
    return out


def exposures(t: Tables) -> dict:
    return dict(t.exposure.where("exposure is not null").groupBy("cell_id").sum("exposure").collect())


def neighbours(cell: int) -> list[int]:
    level, row, col = cell >> 56, cell >> 28 & (1 << 28) - 1, cell & (1 << 28) - 1
    around = [(row, col + 1), (row, col - 1), (row + 1, col), (row - 1, col)]
    return [(level << 56) + (r << 28) + c % (90 << level) for r, c in around if r >= 0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_areas_equal_a_flood_fill(spark, scale):
    t = Tables(spark, data_dir(scale))
    left, value, wanted = {k: len(m) for k, m in members_by_cell(t).items() if len(m) >= 5}, exposures(t), {}
    while left:
        start = next(iter(left))
        area, todo = {start[2]: left.pop(start)}, [start[2]]
        while todo:
            for cell in neighbours(todo.pop()):
                if (key := (*start[:2], cell)) in left:
                    area[cell] = left.pop(key)
                    todo.append(cell)
        wanted[*start[:2], min(area)] = len(area), max(area.values()), sum(value.get(c, 0) for c in area)
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.warning_areas(spark, t.root).collect()}
    assert found.keys() == wanted.keys() and len(found) > 1
    assert all(found[k] == pytest.approx(wanted[k]) for k in wanted)


def test_areas_cross_the_date_line_but_not_corners(spark):
    from stormgrid.operators import footprints

    cell = lambda row, col: (3 << 56) + (row << 28) + col
    places = [cell(100, 0), cell(100, 719), cell(101, 1), cell(50, 5)]
    hit = spark.createDataFrame([("r", "s", c, 0b111110) for c in places] + [("r", "s", cell(50, 6), 0b11110)],
                                "basetime string, storm_id string, cell_id long, members long")
    areas = {r["cell_id"]: r["area_id"] for r in footprints.area_cells(hit).collect()}
    assert areas == {places[0]: places[0], places[1]: places[0], places[2]: places[2], places[3]: places[3]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_map_layers_equal_brute_force(spark, tmp_path, scale):
    t = Tables(spark, data_dir(scale))
    hit, value = members_by_cell(t), exposures(t)
    vector = lambda lon, lat: np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)
    ids = sorted({k[2] for k in hit})
    cells = {r["cell_id"]: (r["lon"], r["lat"]) for r in t.cells.collect()}
    hexagons = np.array([tuple(r) for r in t.hex_cells.select("lon", "lat").collect()])
    names = np.array([r[0] for r in t.hex_cells.select("hex_id").collect()])
    centres = vector(*np.radians(hexagons).T)
    own = {}
    for part in np.array_split(ids, len(ids) // 500 + 1):
        points = vector(*np.radians([cells[c] for c in part.tolist()]).T)
        own |= dict(zip(part.tolist(), names[(points @ centres.T).argmax(1)].tolist()))
    members, expected = {}, {}
    for (run, storm, cell), who in hit.items():
        at = own[cell]
        for r in range(at >> 52 & 15, -1, -1):
            key = run, storm, (at & ~(15 << 52) | r << 52 | (1 << (45 - 3 * r)) - 1)
            members[key] = members.get(key, set()) | who
            expected[key] = expected.get(key, 0) + len(who) / 50 * value.get(cell, 0)
    found = jobs.hex_map_layers(spark, t.root, str(tmp_path / "wh")).collect()
    assert {tuple(r[:3]) for r in found} == members.keys()
    totals = {}
    for r in found:
        key = tuple(r[:3])
        assert r["resolution"] == r["hex_id"] >> 52 & 15 and r["n_members"] == len(members[key]) and r["probability"] == r["n_members"] / 50
        assert math.isclose(r["expected_exposure"], expected[key], rel_tol=1e-9, abs_tol=1e-6)
        totals.setdefault((r["basetime"], r["storm_id"]), {}).setdefault(r["resolution"], []).append(r["expected_exposure"])
    for sums in totals.values():
        assert [sum(s) for s in sums.values()] == pytest.approx([sum(sums[0])] * len(sums))
    stored = Warehouse(spark, str(tmp_path / "wh")).path("map_layers")
    assert spark.read.parquet(f"{stored}/resolution=0").count() == sum(r["resolution"] == 0 for r in found)


def test_calibration_never_falls_and_fills_gaps(spark):
    seen = [(0, 90, 90), (2, 10, 5), (3, 30, 3), (5, 10, 4), (9, 5, 5)]
    reliability = spark.createDataFrame(seen, "n_members int, n_cells long, n_hits long")
    curve = dict(map(tuple, verification.strike_calibration(reliability).collect()))
    assert sorted(curve) == list(range(1, 51))
    assert [curve[k] for k in (1, 2, 3, 4, 5, 8, 9, 50)] == [0.2, 0.2, 0.2, 0.2, 0.4, 0.4, 1.0, 1.0]
    empty = verification.strike_calibration(reliability.where(F.col("n_members") == 0)).collect()
    assert len(empty) == 50 and all(r["probability"] is None for r in empty)
