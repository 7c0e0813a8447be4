"""Column functions: cell ids, hex codes, time, geodesy."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from stormgrid.functions import codes, geo, grid


def test_hex_codes_decode_and_round_trip(spark):
    # Two ids written as hex text, with case and spaces that must not matter.
    df = spark.createDataFrame([(" 871F8A862FFFFFF ",), ("8600416f7ffffff",), ("xyz",), ("",),
                                ("ffffffffffffffff",), ("1" * 17,)], "idx string")
    rows = df.select(codes.text_to_cell(F.col("idx")).alias("c")).collect()
    got = [r["c"] for r in rows]
    assert got[0] == 608540826770866175
    assert got[1] == 603486846764187647
    assert got[2] is None and got[3] is None and got[5] is None
    assert got[4] == -1
    back = spark.createDataFrame([(608540826770866175,)], "c long").select(codes.cell_to_text(F.col("c"))).first()[0]
    assert back == "871f8a862ffffff"


def test_epoch_seconds_and_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 9, 14), dt.datetime(2020, 9, 14, 6))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(codes.epoch_seconds(F.col("a")).alias("e"), codes.hours_between(F.col("a"), F.col("b")).alias("h")
                  ).first()
    assert r["e"] == 1600041600.0
    assert r["h"] == 6.0


def test_cell_id_arithmetic(spark):
    level, row, col = 3, 250, 470
    cid = (level << 56) + (row << 28) + col
    d = 4.0 / 8
    r = spark.range(1).select(
        grid.make_cell_id(F.lit(level), F.lit(row), F.lit(col)).alias("id"),
        grid.centre_lon(F.lit(cid)).alias("lon"), grid.centre_lat(F.lit(cid)).alias("lat"),
        grid.parent(F.lit(cid)).alias("parent"),
        grid.point_to_cell(F.lit(-180 + col * d), F.lit(-90 + row * d), F.lit(level)).alias("edge"),
        grid.self_and_ancestors(F.lit(cid)).alias("anc"),
        grid.is_valid_cell(F.lit(cid)).alias("ok"),
        grid.is_valid_cell(F.lit((3 << 56) + (400 << 28))).alias("bad"),
    ).first()
    assert r["id"] == cid
    assert r["lon"] == -180 + (col + 0.5) * d and r["lat"] == -90 + (row + 0.5) * d
    assert r["parent"] == (2 << 56) + (125 << 28) + 235
    # A point on the south-west corner belongs to the cell north-east of it.
    assert r["edge"] == cid
    assert r["anc"] == [(0 << 56) + (31 << 28) + 58, (1 << 56) + (62 << 28) + 117, r["parent"], cid]
    assert r["ok"] is True and r["bad"] is False


def test_segment_distance_and_wrap(spark):
    df = spark.createDataFrame([(5.0, 5.9), (5.0, 6.1), (15.0, 5.0), (179.5, 0.0)], "px double, py double")
    d = df.select(geo.planar_segment_distance(F.col("px"), F.col("py"), F.lit(0.0), F.lit(0.0), F.lit(10.0),
                                              F.lit(0.0)).alias("d")).collect()
    assert abs(d[0]["d"] - 5.9) < 1e-12 and abs(d[1]["d"] - 6.1) < 1e-12 and abs(d[2]["d"] - math.hypot(5, 5)) < 1e-12
    w = spark.createDataFrame([(-179.5, 0.0)], "px double, py double").select(
        geo.planar_segment_distance(F.col("px"), F.col("py"), F.lit(179.0), F.lit(0.0), F.lit(179.0),
                                    F.lit(0.0)).alias("d")).first()["d"]
    assert abs(w - 1.5) < 1e-9


def test_haversine_and_bearing(spark):
    r = spark.range(1).select(
        geo.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d"),
        geo.bearing_deg(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0)).alias("north"),
        geo.bearing_deg(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("east"),
        geo.bearing_deg(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(-1.0)).alias("west"),
    ).first()
    assert abs(r["d"] - 6371.0 * math.pi / 180) < 1e-9
    assert abs(r["north"]) < 1e-9 and abs(r["east"] - 90) < 1e-9 and abs(r["west"] - 270) < 1e-9


def test_run_literals_ignore_the_session_time_zone(spark):
    from stormgrid.functions.codes import ntz_literal

    run = dt.datetime(2024, 8, 1, 12)
    df = spark.createDataFrame([(run,)], "basetime timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.where(F.col("basetime") == ntz_literal(run)).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_cell_ids_of_impossible_levels_are_invalid(spark):
    ids = spark.createDataFrame([(64 << 56,), (22 << 56,), (21 << 56,), (3 << 56,)], "cell_id long")
    assert [r[0] for r in ids.select(grid.is_valid_cell(F.col("cell_id"))).collect()] == [False, False, True, True]
