"""Track cleaning, resampling, motion and summaries on small hand-made tracks."""

from __future__ import annotations

import datetime as dt

from stormgrid import schemas
from stormgrid.operators import tracks as trk

T0 = dt.datetime(2024, 8, 1)


def raw_rows(spark, rows):
    """Landed rows from (storm, member, hour, lon, lat, p_centre[, category]); other columns fixed."""
    out = []
    for r in rows:
        storm, member, hour, lon, lat, pc = r[:6]
        cat = r[6] if len(r) > 6 else "TS"
        out.append((T0, storm, "Test", member, member > 0, "WP", cat, T0 + dt.timedelta(hours=hour), lon, lat, pc,
                    1010.0, 40.0, T0 + dt.timedelta(hours=7)))
    return spark.createDataFrame(out, schemas.RAW_TRACKS)


def test_resample_hand_case(spark):
    raw = raw_rows(spark, [("01W", 1, 0, 10.0, 20.0, 1000.0), ("01W", 1, 6, 12.0, 20.0, 990.0)])
    rows = trk.resample_tracks(raw).orderBy("ts").collect()
    assert [r["ts"].hour for r in rows] == [0, 3, 6]
    assert rows[1]["lon"] == 11.0 and rows[1]["p_centre"] == 995.0


def test_resample_crosses_date_line(spark):
    raw = raw_rows(spark, [("02W", 1, 0, 179.0, 10.0, 1000.0), ("02W", 1, 6, -177.0, 10.0, 990.0)])
    rows = trk.resample_tracks(raw).orderBy("ts").collect()
    assert abs(rows[1]["lon"] - (-179.0)) < 1e-9


def test_resample_off_grid_end_and_copies(spark):
    # Points at 0 h and 8 h: grid 0, 3, 6; the last point is off the grid and not kept.
    # A row copy differing only in category collapses; a one-point track is dropped.
    raw = raw_rows(spark, [("03W", 1, 0, 0.0, 0.0, 1000.0), ("03W", 1, 8, 8.0, 0.0, 992.0),
                           ("03W", 1, 8, 8.0, 0.0, 992.0, "1"), ("03W", 2, 0, 0.0, 0.0, 1000.0)])
    rows = trk.resample_tracks(raw).orderBy("ts").collect()
    assert [r["ts"].hour for r in rows] == [0, 3, 6]
    assert all(r["ensemble_no"] == 1 for r in rows)
    assert abs(rows[2]["lon"] - 6.0) < 1e-12


def test_motion_uses_next_point_first(spark):
    raw = raw_rows(spark, [("04W", 1, 0, 0.0, 0.0, 1000.0), ("04W", 1, 6, 0.0, 1.0, 994.0),
                           ("04W", 1, 12, 1.0, 1.0, 994.0)])
    rows = trk.landed_motion(raw).orderBy("ts").collect()
    north_speed = 6371000.0 * 3.141592653589793 / 180 / (6 * 3600)
    assert abs(rows[0]["vt"] - north_speed) < 1e-6 and abs(rows[0]["heading"]) < 1e-9
    assert rows[0]["dpdt"] == -1.0 and rows[1]["dpdt"] == -1.0 and rows[2]["dpdt"] == 0.0
    assert abs(rows[2]["heading"] - 90.0) < 0.01


def test_track_lines_and_catalog(spark):
    raw = raw_rows(spark, [("05W", 1, 6, 1.0, 1.0, 990.0), ("05W", 1, 0, 0.0, 0.0, float("nan")),
                           ("05W", 1, 0, 0.0, 0.0, float("nan")), ("05W", 0, 0, 0.0, 0.0, None)])
    lines = {r["ensemble_no"]: r for r in trk.track_lines(raw).collect()}
    assert lines[1]["n_points"] == 2 and lines[1]["points"][0]["ts"] == T0
    assert lines[0]["n_points"] == 1
    cat = trk.storm_catalog(raw).first()
    assert cat["n_tracks"] == 2 and cat["n_members"] == 1 and cat["min_p_centre"] == 990.0


def test_quarantine_reasons(spark):
    rows = [("06W", 1, 0, 0.0, 0.0, 1000.0), ("06W", 1, 0, 0.0, 0.0, 1000.0), ("06W", 1, 6, 0.0, 95.0, 1000.0),
            ("06W", 1, 12, 0.0, 1.0, -5.0), ("06W", 3, 0, 0.0, 0.0, 1000.0)]
    got = sorted((r["ensemble_no"], r["ts"].hour, r["reason"] or "") for r in
                 trk.quarantine_reasons(raw_rows(spark, rows)).collect())
    assert got == [(1, 0, ""), (1, 0, "duplicate"), (1, 6, "no_position"), (1, 12, "no_model_input"),
                   (3, 0, "single_step")]
