"""Wind model, tile joins and the storm corridor against hand values and brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions import geo
from stormgrid.operators import wind

T0 = dt.datetime(2024, 8, 1)
KM_PER_DEG = 6371.0 * math.pi / 180


def _points(spark, rows):
    schema = ("basetime timestamp_ntz, storm_id string, ensemble_no int, is_ensemble boolean, ts timestamp_ntz, "
              "lon double, lat double, p_centre double, p_env double, rmw_km double, vt double, heading double, "
              "dpdt double")
    return spark.createDataFrame(rows, schema)


def _cells(spark, coords):
    return spark.createDataFrame([(i, lon, lat, 0.0) for i, (lon, lat) in enumerate(coords)], schemas.CELLS)


def test_holland_profile_hand_case(spark):
    # dp 60 hPa, no tendency, latitude 25, forward speed 5 m/s with no heading (no motion vector), rmw 40 km.
    pts = _points(spark, [(T0, "01W", 1, True, T0, 0.0, 25.0, 950.0, 1010.0, 40.0, 5.0, None, 0.0)])
    dists = [20.0, 40.0, 100.0, 200.0, 299.999]
    cells = _cells(spark, [(0.0, 25.0 + d / KM_PER_DEG) for d in dists])
    b = wind.holland_inputs(pts).first()["_b"]
    assert abs(b - 1.39251) < 1e-5
    got = {r["cell_id"]: r["wind"] for r in wind.wind_vectors(pts, cells).collect()}
    expected = [36.5536, 50.4806, 36.2079, 20.9033, 13.0923]
    for i, e in enumerate(expected):
        assert abs(got[i] - e) < 2e-3, (i, got[i], e)


def test_eye_cell_gets_only_forward_motion(spark):
    pts = _points(spark, [(T0, "01W", 1, True, T0, 10.0, 15.0, 960.0, 1010.0, 30.0, 4.0, 90.0, 0.0)])
    r = wind.wind_vectors(pts, _cells(spark, [(10.0, 15.0)])).first()
    assert abs(r["u"] - 4.0) < 1e-9 and abs(r["v"]) < 1e-9


def test_rotation_sense_by_hemisphere(spark):
    # Due east of the eye the northern-hemisphere wind blows north (anticlockwise), the southern south.
    north = _points(spark, [(T0, "A", 1, True, T0, 0.0, 20.0, 950.0, 1010.0, 40.0, 0.0, None, 0.0)])
    south = _points(spark, [(T0, "B", 1, True, T0, 0.0, -20.0, 950.0, 1010.0, 40.0, 0.0, None, 0.0)])
    vn = wind.wind_vectors(north, _cells(spark, [(0.5, 20.0)])).first()
    vs = wind.wind_vectors(south, _cells(spark, [(0.5, -20.0)])).first()
    assert vn["v"] > 0 and vs["v"] < 0
    assert abs(vn["wind"] - vs["wind"]) < 1e-9


@pytest.mark.parametrize("block_rows", [100_000, 5])
def test_tile_join_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(wind, "BLOCK_ROWS", block_rows)
    rnd = random.Random(7)
    rows = [(T0, "X", i, True, T0, rnd.uniform(-180, 180), rnd.uniform(-60, 60), 960.0, 1008.0, 35.0,
             rnd.uniform(0, 10), rnd.uniform(0, 360), 0.0) for i in range(25)]
    # Points near the antimeridian and at high latitude are the hard cases.
    rows += [(T0, "X", 100, True, T0, 179.9, 10.0, 960.0, 1008.0, 35.0, 3.0, 45.0, 0.0),
             (T0, "X", 101, True, T0, -179.9, 70.0, 960.0, 1008.0, 35.0, 3.0, 45.0, 0.0)]
    pts = _points(spark, rows)
    cells = _cells(spark, [(-180 + 0.5 * (i % 720) + 0.25, -89.75 + 0.5 * (i // 720)) for i in range(0, 720 * 360, 7)])
    fast = {(r["ensemble_no"], r["cell_id"]) for r in wind.wind_vectors(pts, cells).collect()}
    d = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon"))
    brute = {(r["ensemble_no"], r["cell_id"]) for r in pts.crossJoin(
        cells.select("cell_id", F.col("lon").alias("clon"), F.col("lat").alias("clat"))).where(d <= 300).collect()}
    assert fast == brute and len(brute) > 100


def _raw(spark, tracks):
    rows = []
    for storm, member, pts in tracks:
        for h, (lon, lat) in enumerate(pts):
            rows.append((T0, storm, None, member, True, "WP", "TS", T0 + dt.timedelta(hours=6 * h), lon, lat, 980.0,
                         1010.0, 40.0, T0))
    return spark.createDataFrame(rows, schemas.RAW_TRACKS)


def test_wind_field_keeps_to_the_coast_if_limited(spark):
    raw = _raw(spark, [("07L", 1, [(0.0, 10.0), (0.5, 10.0)])])
    cells = spark.createDataFrame([(1, 0.2, 10.1, 5.0), (2, 0.3, 10.1, 80.0), (3, 0.4, 10.1, None)], schemas.CELLS)
    found = lambda **limit: {r["cell_id"] for r in wind.wind_field(raw, cells, **limit).collect()}
    assert found() == {1, 2, 3} and found(max_coast_km=50.0) == {1}


def test_corridor_hand_case(spark):
    raw = _raw(spark, [("07L", 1, [(0.0, 0.0), (10.0, 0.0)])])
    cells = _cells(spark, [(5.0, 5.9), (5.0, 6.1), (15.0, 5.0)])
    got = [r["cell_id"] for r in wind.corridor_cells(raw, cells).collect()]
    assert got == [0]


@pytest.mark.parametrize("block_rows", [100_000, 5])
def test_corridor_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(wind, "BLOCK_ROWS", block_rows)
    rnd = random.Random(3)
    tracks = []
    for s in range(3):
        lon0, lat0 = rnd.uniform(-180, 180), rnd.uniform(-40, 40)
        for m in range(3):
            pts = [(((lon0 + 2.5 * k + rnd.uniform(-1, 1) + 180) % 360) - 180, lat0 + 1.5 * k) for k in range(5)]
            tracks.append((f"{s:02d}W", m, pts))
    tracks.append(("09W", 1, [(179.0, 5.0), (-178.0, 6.0)]))
    raw = _raw(spark, tracks)
    cells = _cells(spark, [(-180 + 0.5 * (i % 720) + 0.25, -89.75 + 0.5 * (i // 720)) for i in range(0, 720 * 360, 3)])
    fast = {(r["storm_id"], r["cell_id"]) for r in wind.corridor_cells(raw, cells).collect()}
    seg = wind.track_segments(raw)
    dist = geo.planar_segment_distance(F.col("lon"), F.col("lat"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    brute = {(r["storm_id"], r["cell_id"]) for r in
             seg.crossJoin(cells).where(dist <= 6.0).select("storm_id", "cell_id").distinct().collect()}
    assert fast == brute and len(brute) > 500


def test_gale_filter_hand_case(spark):
    df = spark.createDataFrame([(17.5,), (17.6,), (float("nan"),), (None,)], "value double")
    assert [r["value"] for r in wind.threshold_series(df).collect()] == [17.6]


def test_crowded_tiles_are_dealt_out(spark):
    """With nearly all track rows in one tile, no task gets more than a few blocks of pairs."""
    rows = spark.range(400_000).select("id", F.when(F.col("id") % 50 > 0, 7).otherwise(F.col("id") % 20).cast("int").alias("tile_r"), F.lit(3).alias("tile_c"))
    cells = spark.range(400).select(F.col("id").alias("cell_id"), (F.col("id") % 20).cast("int").alias("tile_r"), F.lit(3).alias("tile_c"))
    before = wind.BLOCK_ROWS
    wind.BLOCK_ROWS = 4000
    try:
        pairs = wind.join_cells_by_tile(rows, cells, ["id"])
    finally:
        wind.BLOCK_ROWS = before
    assert pairs.count() == rows.count() * 20 and pairs.columns == ["tile_r", "tile_c", "id", "cell_id"]
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3 * sorted(sizes)[len(sizes) // 2]


def test_wind_work_is_spread_though_the_cells_are_few(spark):
    tiles = [(r, c) for r in range(12) for c in range(12)]
    cells = spark.createDataFrame([(100 * r + c, 0.0, 0.0, r, c) for r, c in tiles], "cell_id long, lon double, lat double, tile_r int, tile_c int")
    rows = spark.createDataFrame([(i, r, c) for r, c in tiles for i in range(3)], "i int, tile_r int, tile_c int")
    joined = wind.join_cells_by_tile(F.broadcast(rows), cells, ["i"]).withColumn("task", F.spark_partition_id())
    assert joined.count() == 3 * len(tiles)
    assert joined.select("task").distinct().count() >= 8


def test_few_rows_and_few_cells_still_meet_in_many_tasks(spark):
    rows = [(T0, "01W", i, True, T0, 10.0 * i, 20.0, 950.0, 1010.0, 40.0, 5.0, None, 0.0) for i in range(16)]
    cells = _cells(spark, [(10.0 * i, 20.5) for i in range(16)])
    near = wind.near_cells(_points(spark, rows).coalesce(1), cells, 300.0)
    found = near.select("cell_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["cell_id"] for r in found) == list(range(16))
    assert len({r["task"] for r in found}) > 4
