"""Incremental ingestion equals the batch forecast, across a restart and with a late, older run."""

from __future__ import annotations

import datetime as dt

from stormgrid import schemas
from stormgrid.plans import forecast as fc
from stormgrid.plans.store import Warehouse
from stormgrid.streaming.ingest import ingest_runs

NEW = dt.datetime(2024, 8, 2)
OLD = dt.datetime(2024, 8, 1)


def _run_rows(run, landed):
    rows = []
    for m in (0, 1, 2):
        for h in range(4):
            rows.append((run, "01W", "Made", m, m > 0, "WP", "3", run + dt.timedelta(hours=6 * h),
                         130.0 + 0.5 * h + 0.1 * m, 15.0 + 0.3 * h, 950.0, 1010.0, 40.0, landed))
    return rows


def _cells(spark, level=3):
    d = 4.0 / (1 << level)
    rows = []
    for row in range(int((8 + 90) / d), int((24 + 90) / d)):
        for col in range(int((124 + 180) / d), int((140 + 180) / d)):
            rows.append(((level << 56) + (row << 28) + col, -180 + (col + 0.5) * d, -90 + (row + 0.5) * d, 10.0))
    return spark.createDataFrame(rows, schemas.CELLS)


def test_ingest_equals_batch_and_late_run_is_not_latest(spark, tmp_path):
    root = str(tmp_path / "tables")
    cells = _cells(spark)
    cells.write.parquet(f"{root}/cells.parquet")
    spark.createDataFrame([], schemas.TRACKS).write.parquet(f"{root}/tracks.parquet")
    spark.createDataFrame([(c, 5.0) for c in [r["cell_id"] for r in cells.limit(50).collect()]],
                          schemas.EXPOSURE).write.parquet(f"{root}/exposure.parquet")
    spark.createDataFrame([], schemas.REGIONS).write.parquet(f"{root}/regions.parquet")
    spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES).write.parquet(f"{root}/series_types.parquet")
    landing = f"{root}/raw_tracks.parquet"
    # The newer run lands first; the older run lands later, after a restart.
    spark.createDataFrame(_run_rows(NEW, NEW + dt.timedelta(hours=7)), schemas.RAW_TRACKS).coalesce(1) \
        .write.mode("append").parquet(landing)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = ingest_runs(spark, root, wh)
    assert first.count() > 0
    spark.createDataFrame(_run_rows(OLD, NEW + dt.timedelta(hours=9)), schemas.RAW_TRACKS).coalesce(1) \
        .write.mode("append").parquet(landing)
    final = ingest_runs(spark, root, wh)
    # A third pass over the same landing folder adds nothing.
    final = final.collect()
    again = ingest_runs(spark, root, wh).collect()

    # One member of the newer run lands again by itself; the run keeps its other members.
    one = [r for r in _run_rows(NEW, NEW + dt.timedelta(hours=12)) if r[3] == 1]
    spark.createDataFrame(one, schemas.RAW_TRACKS).coalesce(1).write.mode("append").parquet(landing)
    partial = ingest_runs(spark, root, wh)
    assert sorted(tuple(r) for r in partial.collect()) == sorted(tuple(r) for r in final)

    raw = spark.read.schema(schemas.RAW_TRACKS).parquet(landing)
    batch = fc.run_forecast(raw, cells, spark.createDataFrame([], schemas.TRACKS), NEW, materialize=False)
    ids = batch.tracks.select("track_id", "ensemble_no", "is_ensemble")
    expected = sorted((r["basetime"], r["ensemble_no"], r["ts"], r["cell_id"], round(r["value"], 9))
                      for r in batch.series.join(ids, "track_id").collect())
    got = sorted((r["basetime"], r["ensemble_no"], r["ts"], r["cell_id"], round(r["value"], 9))
                 for r in final)
    assert got == expected
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in final)
    latest = spark.read.parquet(wh.path("latest_run_tracks")).select("latest").distinct().collect()
    assert [r["latest"] for r in latest] == [NEW]
    # Every track key has exactly one id.
    assert wh.read("tracks").groupBy("basetime", "ensemble_no").count().where("count > 1").count() == 0


def test_runs_that_land_together_take_one_forecast(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "tables")
    cells = _cells(spark)
    cells.write.parquet(f"{root}/cells.parquet")
    for name in ("tracks", "exposure", "regions"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES).write.parquet(f"{root}/series_types.parquet")
    rows = _run_rows(NEW, NEW + dt.timedelta(hours=7)) + _run_rows(OLD, NEW + dt.timedelta(hours=9))
    spark.createDataFrame(rows, schemas.RAW_TRACKS).write.parquet(f"{root}/raw_tracks.parquet")
    calls, run_forecast = [], fc.run_forecast
    monkeypatch.setattr(fc, "run_forecast", lambda *args, **more: calls.append(1) or run_forecast(*args, **more))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert {r["basetime"] for r in ingest_runs(spark, root, wh).select("basetime").distinct().collect()} == {NEW, OLD}
    assert len(calls) == 1
    # The newer run landed first, so its tracks have the first ids.
    ids = sorted((r["track_id"], r["basetime"], r["ensemble_no"]) for r in wh.read("tracks").collect())
    assert ids == [(1 + 3 * i + m, run, m) for i, run in enumerate((NEW, OLD)) for m in range(3)]
    latest = spark.read.parquet(wh.path("latest_run_tracks")).select("latest").distinct().collect()
    assert [r["latest"] for r in latest] == [NEW]
