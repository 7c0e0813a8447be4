"""The forecast job on made-up tracks: skipping, ids, reruns."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.operators import wind
from stormgrid.plans import forecast as fc
from stormgrid.plans.store import Warehouse

RUN = dt.datetime(2024, 8, 1)
NOW = dt.datetime(2024, 8, 1, 8)


def _raw(spark):
    rows = []
    for storm, lon0, lat0 in [("01W", 130.0, 15.0), ("00E", -120.0, -80.0)]:
        for m in (0, 1, 2):
            for h in range(4):
                rows.append((RUN, storm, "Made", m, m > 0, "WP", "3", RUN + dt.timedelta(hours=6 * h),
                             lon0 + 0.5 * h, lat0 + 0.3 * h, 950.0, 1010.0, 40.0, NOW))
    rows.append((RUN, "03W", None, 1, True, "WP", "3", RUN, 131.0, 16.0, 950.0, 1010.0, 40.0, NOW))
    return spark.createDataFrame(rows, schemas.RAW_TRACKS)


def _cells(spark, level=3):
    d = 4.0 / (1 << level)
    rows = []
    for row in range(int((5 + 90) / d), int((30 + 90) / d)):
        for col in range(int((120 + 180) / d), int((145 + 180) / d)):
            rows.append(((level << 56) + (row << 28) + col, -180 + (col + 0.5) * d, -90 + (row + 0.5) * d, 10.0))
    return spark.createDataFrame(rows, schemas.CELLS)


def test_forecast_skips_far_storm_and_numbers_tracks(spark, tmp_path):
    raw, cells = _raw(spark), _cells(spark)
    stored = spark.createDataFrame([(41, RUN, "01W", "Made", 1, True, "WP", "3", NOW),
                                    (40, RUN, "01W", "Made", 1, True, "WP", "3", NOW)], schemas.TRACKS)
    out = fc.run_forecast(raw, cells, stored, NOW)
    meta = {(r["storm_id"], r["ensemble_no"]): r["track_id"] for r in out.tracks.collect()}
    assert meta == {("01W", 0): 45, ("01W", 1): 40, ("01W", 2): 46}  # 42 to 44 belong to the skipped storm
    series = out.series.collect()
    assert series and all(r["value"] > 17.5 for r in series)
    assert {r["storm_id"] for r in series} == {"01W"}
    assert {r["track_id"] for r in out.points.collect()} == {40, 45, 46}

    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed("tracks", stored)
    types = spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES)
    fc.store_forecast(wh, fc.run_forecast(raw, cells, wh.read("tracks"), NOW), cells, types)
    first = sorted(tuple(r) for r in wh.read("series").collect())
    n_tracks = wh.read("tracks").count()
    fc.store_forecast(wh, fc.run_forecast(raw, cells, wh.read("tracks"), NOW), cells, types)
    assert sorted(tuple(r) for r in wh.read("series").collect()) == first
    assert wh.read("tracks").count() == n_tracks == 4
    assert len(first) == len(series)
    assert wh.read("track_points").where(F.col("storm_id") == "00E").count() == 0


def test_latitude_within_buffer_bounds_the_planar_distance():
    def widest(lat):
        """Largest planar distance, in degrees, of places 300 km away, by walking round the circle."""
        reach, best = 300 / 6371.0, 0.0
        for k in range(720):
            bearing, phi = math.radians(k / 2), math.radians(lat)
            to = math.asin(math.sin(phi) * math.cos(reach) + math.cos(phi) * math.sin(reach) * math.cos(bearing))
            dlon = math.atan2(math.sin(bearing) * math.sin(reach) * math.cos(phi),
                              math.cos(reach) - math.sin(phi) * math.sin(to))
            best = max(best, math.hypot(math.degrees(dlon), math.degrees(to - phi)))
        return best

    limit = fc.latitude_within_buffer(300.0, 6.0)
    assert 55 < limit < 65 and widest(limit) <= 6.0 < widest(limit + 6)
    assert fc.latitude_within_buffer(300.0, 2.0) == -1.0


def test_far_north_series_stay_inside_the_corridor(spark):
    # A made-up storm at 70 degrees north: 300 km reach beyond 6 degrees of longitude there.
    rows = [(RUN, "01W", None, 1, True, "WP", "3", RUN + dt.timedelta(hours=6 * h), 10.0 + h, 70.0, 900.0, 1010.0,
             150.0, NOW) for h in range(3)]
    raw = spark.createDataFrame(rows, schemas.RAW_TRACKS)
    cells = spark.createDataFrame([(i, 0.25 + 0.5 * i, 70.25, 1.0) for i in range(50)], schemas.CELLS)
    none = spark.createDataFrame([], schemas.TRACKS)
    found = {r["cell_id"] for r in fc.run_forecast(raw, cells, none, NOW).series.collect()}
    open_reach = {r["cell_id"] for r in fc.run_forecast(raw, cells, none, NOW, buffer_deg=30.0).series.collect()}
    inside = {r["cell_id"] for r in wind.corridor_cells(raw, cells).collect()}
    assert found == open_reach & inside and found < open_reach


def test_points_of_a_storm_are_stored_in_one_file(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    points = spark.createDataFrame([(i, NOW, 130.0, 15.0, RUN, "01W") for i in range(40)], "track_id long, ts timestamp_ntz, lon double, lat double, basetime timestamp_ntz, storm_id string")
    fc.store_points(wh, points.repartition(8))
    assert wh.read("track_points").count() == 40
    assert len(list((tmp_path / "wh" / "track_points").rglob("*.parquet"))) == 1
