"""Jobs that write into a given warehouse find there what earlier calls stored."""

from __future__ import annotations

import datetime as dt

from stormgrid import schemas
from stormgrid.plans import jobs
from stormgrid.plans.store import Warehouse

RUN = dt.datetime(2024, 8, 1)


def _write(spark, root, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _landed(run, members):
    return [(run, "01W", "Made", m, m > 0, "WP", "3", run + dt.timedelta(hours=6 * h), 130.0 + h, 15.0, 950.0, 1010.0,
             40.0, run) for m in members for h in range(3)]


def test_later_loads_continue_the_stored_tracks(spark, tmp_path):
    wh, later = str(tmp_path / "wh"), RUN + dt.timedelta(hours=12)
    first = _write(spark, tmp_path / "a", tracks=[(7, RUN, "09W", None, 0, False, "WP", "1", RUN)], raw_tracks=_landed(RUN, [0, 1]))
    second = _write(spark, tmp_path / "b", tracks=[], raw_tracks=_landed(RUN, [0, 1]) + _landed(later, [0]))
    assert sorted(r["track_id"] for r in jobs.load_tracks(spark, first, wh).collect()) == [8, 9]
    found = {(r["basetime"], r["ensemble_no"]): r["track_id"] for r in jobs.load_tracks(spark, second, wh).collect()}
    assert found == {(RUN, 0): 8, (RUN, 1): 9, (later, 0): 10}
    stored = Warehouse(spark, wh)
    assert sorted(r["track_id"] for r in stored.read("tracks").collect()) == [7, 8, 9, 10]
    assert stored.read("track_points").count() == 15


def test_region_without_new_cover_keeps_its_old_one(spark, tmp_path):
    square = lambda x: [[[[x, 10.0], [x + 1, 10.0], [x + 1, 11.0], [x, 11.0], [x, 10.0]]]]
    cells = [((3 << 56) + ((200 + r) << 28) + 560 + c, 100.25 + c / 2, 10.25 + r / 2, 1.0) for r in range(2) for c in range(6)]
    region = lambda key, shape: (key, "AAA", "001", "Made", shape)
    first = _write(spark, tmp_path / "a", cells=cells, regions=[region(1, square(100.0)), region(2, square(101.0))])
    second = _write(spark, tmp_path / "b", cells=cells, regions=[region(1, square(102.0)), region(2, [])])
    wh = str(tmp_path / "wh")
    before = {r["region_key"]: r["cell_id"] for r in jobs.build_region_covers(spark, first, wh).collect()}
    after = {r["region_key"]: r["cell_id"] for r in jobs.build_region_covers(spark, second, wh).collect()}
    assert set(after) == {1, 2} and after[2] == before[2] and after[1] != before[1]


def test_a_member_landing_again_leaves_the_others(spark, tmp_path):
    cells = [((2 << 56) + ((90 + r) << 28) + 300 + c, -180 + (300.5 + c), 0.5 + r, 1.0) for r in range(10, 20) for c in range(5, 15)]
    lookups = {"cells": cells, "series_types": [(1, "hazard", "wind")], "tracks": []}
    first = _write(spark, tmp_path / "a", raw_tracks=_landed(RUN, [0, 1, 2]), **lookups)
    again = _write(spark, tmp_path / "b", raw_tracks=_landed(RUN, [1]), **lookups)
    for job in (jobs.load_tracks, jobs.forecast_run):
        wh = str(tmp_path / job.__name__)
        job(spark, first, wh).collect()
        stored = Warehouse(spark, wh)
        content = lambda: {name: sorted(map(tuple, stored.read(name).collect())) for name in ("tracks", "track_points", "series")}
        before = content()
        assert len(before["tracks"]) == 3 and len(before["track_points"]) == 15
        assert job is jobs.load_tracks or len({r[1] for r in before["series"]}) == 3
        found = job(spark, again, wh)
        assert {r["track_id"] for r in found.collect()} == {2} and content() == before
