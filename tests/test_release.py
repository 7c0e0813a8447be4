"""A run that lands in pieces is handed on once, and only when everything announced has arrived."""

from __future__ import annotations

import datetime as dt

from stormgrid import schemas
from stormgrid.plans.store import Warehouse
from stormgrid.streaming.release import release_runs

RUN = dt.datetime(2024, 8, 1)


def test_runs_in_three_files_are_released_once(spark, tmp_path):
    landing, wh = tmp_path / "landing", Warehouse(spark, str(tmp_path / "wh"))
    point = lambda run, storm, member, hour: (run, storm, None, member, True, "WP", "1", run + dt.timedelta(hours=hour), 1.0, 2.0, None, None, None, run)
    later = RUN + dt.timedelta(hours=12)
    manifests = spark.createDataFrame(
        [(1, RUN, "01W", 9, RUN), (2, RUN, "01W", 4, later), (3, RUN, "02W", 1, RUN), (4, later, "01W", 3, RUN)], schemas.MANIFESTS)

    def land(*rows):
        spark.createDataFrame(rows, schemas.RAW_TRACKS).coalesce(1).write.mode("append").parquet(str(landing))
        state = release_runs(spark.readStream.schema(schemas.RAW_TRACKS).parquet(str(landing)), manifests, wh)
        released = spark.read.parquet(wh.path("released")).count() if wh.exists("released/basetime=2024-08-01 00%3A00%3A00") else 0
        return {(r["basetime"], r["storm_id"]): tuple(r)[2:] for r in state.collect()}, released

    first = point(RUN, "01W", 1, 6), point(RUN, "01W", 1, 12), point(later, "01W", 1, 6)
    state, released = land(*first)
    assert state == {(RUN, "01W"): (4, 2, False, False), (RUN, "02W"): (1, 0, False, False), (later, "01W"): (3, 1, False, False)} and not released
    assert land(*first, point(RUN, "01W", 2, 6), point(RUN, "01W", 2, 12))[1] == 0
    state, released = land(point(RUN, "02W", 1, 6))
    assert state[RUN, "01W"] == (4, 4, True, True) and state[RUN, "02W"] == (1, 1, True, True) and released == 5
    assert land(point(RUN, "02W", 7, 6))[1] == 5  # what comes afterwards does not release the run again
