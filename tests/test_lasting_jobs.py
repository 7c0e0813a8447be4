"""Warehouse setup, repair and losses: what they store, and that a second run changes nothing."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.operators import losses
from stormgrid.plans import jobs, repair
from stormgrid.plans.store import Warehouse
from stormgrid.sources.cell_codes import read_cell_id_csv
from tests.conftest import data_dir

RUN = dt.datetime(2024, 8, 1)


def content(wh: Warehouse, *names: str) -> dict:
    return {name: sorted(map(str, wh.read(name).collect())) for name in names}


def test_a_set_up_warehouse_serves_later_jobs(spark, tmp_path):
    root, folder = data_dir("sf0.001"), str(tmp_path / "wh")
    found = jobs.setup_warehouse(spark, root, folder)
    n, exposure = found.agg(F.count("*"), F.sum("exposure")).first()
    wh = Warehouse(spark, folder)
    tables = ("cells", "exposure", "cell_regions", "regions")
    before = content(wh, *tables)
    assert read_cell_id_csv(spark, wh.path("grid_ids.csv")).count() == n == len(before["cells"])
    assert exposure == pytest.approx(jobs.raster_points(spark, root).agg(F.sum("value")).first()[0])
    assert wh.read("regions").exceptAll(jobs.Tables(spark, root).regions).isEmpty()
    jobs.setup_warehouse(spark, root, folder, boundaries=wh.path("boundaries.geojson"))
    assert content(wh, *tables) == before
    wh.write("cells", jobs.Tables(spark, root).cells.limit(0))
    assert jobs.forecast_run(spark, root, folder).isEmpty()  # a later job takes the warehouse's grid, empty by now


def test_repairing_twice_equals_repairing_once(spark, tmp_path):
    folder = str(tmp_path / "wh")
    first = sorted(map(str, jobs.repair_warehouse(spark, data_dir("odd"), folder).collect()))
    wh = Warehouse(spark, folder)
    removed = spark.read.parquet(wh.path("removed_series"))
    before = content(wh, "tracks", "series")
    count, reasons = removed.count(), {r[0] for r in removed.select("reason").distinct().collect()}
    assert {"unknown_cell", "no_value", "below_gale", "copy"} <= reasons
    assert len(first) + count == jobs.Tables(spark, data_dir("odd")).series.count()
    keys = wh.read("tracks").groupBy(*schemas.TRACK_KEY).count()
    assert keys.where("count > 1").isEmpty()
    assert sorted(map(str, jobs.repair_warehouse(spark, data_dir("odd"), folder).collect())) == first
    assert content(wh, "tracks", "series") == before
    assert spark.read.parquet(wh.path("removed_series")).count() == count


def test_reasons_for_removed_rows(spark):
    later = RUN + dt.timedelta(hours=12)
    tracks = [(5, RUN, "01W", None, 1, None, None, None, RUN), (3, RUN, "01W", None, 1, None, None, None, later), (4, RUN, "01W", None, 1, True, None, None, RUN)]
    row = lambda cell, track, kind, value: (cell, track, kind, value, RUN, later, "99W")
    series = [row(1, 5, 1, 20.0), row(1, 3, 1, 30.0), row(1, 4, 1, 25.0), row(1, 9, 1, 30.0), row(2, 3, 1, 30.0), row(1, 3, 7, 30.0),
              row(1, 3, 1, None), row(1, 3, 1, float("nan")), row(1, 3, 1, 17.5), row(1, 3, 2, 0.0)]
    frame = lambda rows, name: spark.createDataFrame(rows, schemas.TABLES[name])
    judged = repair.judge_series(frame(series, "series"), repair.kept_tracks(frame(tracks, "tracks")), frame([(1, 0.0, 0.0, 0.0)], "cells"),
                                 frame([(1, "hazard", "a"), (2, "impact", "b")], "series_types")).collect()
    assert sorted((r["track_id"], r["type_id"], str(r["value"]), r["reason"] or "") for r in judged) == sorted([
        (3, 1, "20.0", "copy"), (3, 1, "30.0", ""), (4, 1, "25.0", ""), (9, 1, "30.0", "unknown_track"), (3, 1, "30.0", "unknown_cell"),
        (3, 7, "30.0", "unknown_type"), (3, 1, "None", "no_value"), (3, 1, "nan", "no_value"), (3, 1, "17.5", "below_gale"), (3, 2, "0.0", "")])
    assert {(r["basetime"], r["storm_id"]) for r in judged if r["reason"] is None} == {(RUN, "01W")}


def test_damage_curve(spark):
    shares = spark.createDataFrame([(10.0,), (25.7,), (74.7,), (1000.0,)], "w double").select(losses.damage_share(F.col("w")))
    assert [r[0] for r in shares.collect()] == pytest.approx([0, 0, 0.5, (x := (974.3 / 49) ** 3) / (1 + x)])


def test_losses_follow_the_forecast_wind(spark, tmp_path):
    root, folder = data_dir("sf0.01"), str(tmp_path / "wh")
    wh = Warehouse(spark, folder)
    series = jobs.forecast_run(spark, root, folder).count()
    found = sorted(map(str, jobs.loss_forecast(spark, root, folder).collect()))
    before = content(wh, "tracks", "series", "series_types")
    assert wh.read("series").where("type_id = 1").count() == series
    assert sorted(map(str, jobs.loss_forecast(spark, root, folder).collect())) == found
    assert content(wh, "tracks", "series", "series_types") == before

    t = jobs.Tables(spark, root)
    near = {r[0] for r in t.cells.where("dist_coast <= 300").select("cell_id").collect()}
    exposure = dict(t.exposure.where("exposure is not null").groupBy("cell_id").sum("exposure").collect())
    region = dict(jobs.cells_with_region(spark, root).select("cell_id", "region_key").collect())
    peaks, lost = {}, {}
    for cell, track, value in wh.read("series").where("type_id = 1").select("cell_id", "track_id", "value").collect():
        if cell in near and cell in exposure:
            peaks[track, cell] = max(value, peaks.get((track, cell), 0))
    for (track, cell), peak in peaks.items():
        x = (max(peak - 25.7, 0) / 49) ** 3
        n, total = lost.get((track, region[cell]), (0, 0))
        lost[track, region[cell]] = n + 1, total + exposure[cell] * x / (1 + x)
    ids = {r[1:]: r[0] for r in wh.read("tracks").select("track_id", *schemas.TRACK_KEY).groupBy(*schemas.TRACK_KEY).agg(
        F.min("track_id").alias("track_id")).select("track_id", *schemas.TRACK_KEY).collect()}
    rows = jobs.loss_forecast(spark, root, folder).collect()
    assert len(rows) == len(lost) > 0
    for r in rows:
        n, total = lost[ids[tuple(r[:4])], r["region_key"]]
        assert r["n_cells"] == n and math.isclose(r["loss"], total, rel_tol=1e-9, abs_tol=1e-6)


def test_judged_rows_of_a_storm_lie_together(spark):
    cell, setting = (3 << 56) + (200 << 28) + 400, "spark.sql.adaptive.coalescePartitions.enabled"
    tracks = spark.createDataFrame([(i, RUN, "05W", "Made", i, True, "WP", "1", RUN) for i in range(40)], schemas.TRACKS)
    series = spark.createDataFrame([(cell + i % 3, i, 1, 20.0, RUN, RUN, "05W") for i in range(40)], schemas.SERIES)
    cells = spark.createDataFrame([(cell + i, 20.25, 10.25, 5.0) for i in range(3)], schemas.CELLS)
    types = spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        judged = repair.judge_series(series, repair.kept_tracks(tracks), cells, types)
        tasks = [r[1] for r in judged.where("reason is null").select("track_id", F.spark_partition_id()).collect()]
    finally:
        spark.conf.set(setting, before)
    assert len(tasks) == 40 and len(set(tasks)) == 1
