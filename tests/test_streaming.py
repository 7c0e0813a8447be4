"""Streaming jobs: restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt

from stormgrid import schemas
from stormgrid.plans.store import Warehouse
from stormgrid.streaming import alerts, landing
from stormgrid.streaming.sources import stream_table

RUN = dt.datetime(2024, 8, 1)


def _write_batch(spark, folder, rows):
    """Land one more file in the landing folder."""
    spark.createDataFrame(rows, schemas.RAW_TRACKS).coalesce(1).write.mode("append").parquet(folder)


def _row(run, member, hour, landed, cat="TS", p=990.0):
    return (run, "01W", None, member, True, "WP", cat, run + dt.timedelta(hours=hour), 130.0, 15.0, p, 1010.0,
            40.0, landed)


def test_landing_dedup_across_restart(spark, tmp_path):
    land = str(tmp_path / "landing_in" / "raw_tracks.parquet")
    first = [_row(RUN, 1, 0, RUN), _row(RUN, 1, 0, RUN), _row(RUN, 1, 6, RUN, p=float("nan"))]
    _write_batch(spark, land, first)
    out = str(tmp_path / "landing_out")
    ckpt = str(tmp_path / "ckpt")
    landing.start_landing_dedup(stream_table(spark, str(tmp_path / "landing_in"), "raw_tracks"), out,
                                ckpt).awaitTermination()
    # The same rows again (a redelivery) plus one that differs only in category.
    _write_batch(spark, land, first + [_row(RUN, 1, 0, RUN, cat="1")])
    landing.start_landing_dedup(stream_table(spark, str(tmp_path / "landing_in"), "raw_tracks"), out,
                                ckpt).awaitTermination()
    rows = spark.read.schema(schemas.RAW_TRACKS).parquet(out).collect()
    assert len(rows) == 3


def test_late_runs_never_become_latest(spark):
    rows = [(dt.datetime(2024, 8, 1), dt.datetime(2024, 8, 1, 7), 5), (dt.datetime(2024, 8, 2), dt.datetime(2024, 8, 2, 7), 3),
            (dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 3, 7), 2)]
    arrivals = spark.createDataFrame(rows, "basetime timestamp_ntz, landed_at timestamp_ntz, n_rows long")
    got = {r["basetime"]: (r["late"], r["becomes_latest"]) for r in landing.flag_late_runs(arrivals).collect()}
    assert got[dt.datetime(2024, 7, 1)] == (True, False)
    assert got[dt.datetime(2024, 8, 2)] == (False, True)


def test_alert_fold_is_idempotent(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ts = RUN + dt.timedelta(hours=3)
    batch = spark.createDataFrame([(7, 1, 1, 40.0, ts, RUN, "01W"), (7, 2, 1, 35.0, ts + dt.timedelta(hours=3), RUN,
                                                                       "01W"),
                                   (7, 2, 1, 20.0, ts, RUN, "01W"), (8, 1, 2, 50.0, ts, RUN, "01W")], schemas.SERIES)
    fold = alerts.fold_into(wh)
    fold(batch, 0)
    fold(batch, 0)
    got = alerts.alerts(spark.read.parquet(wh.path("alert_parts"))).collect()
    assert [(r["cell_id"], r["first_ts"], r["peak"], r["n_tracks"]) for r in got] == [(7, ts, 40.0, 2)]
