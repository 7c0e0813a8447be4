"""Ensemble views on hand-made series, and publishing to a warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.operators import risk, views
from stormgrid.plans.store import Warehouse, flag_series, publish_series, replace_runs, split_series, stage_series

RUN = dt.datetime(2024, 8, 1)
OLD = dt.datetime(2024, 7, 31, 12)
TS = dt.datetime(2024, 8, 1, 6)
A = (3 << 56) + (200 << 28) + 400
B = (3 << 56) + (200 << 28) + 401


def _tracks(spark):
    rows = [(i, RUN, "05W", "Kuta", i, True, "WP", "1", RUN) for i in range(1, 5)]
    rows += [(9, OLD, "05W", "Kuta", 1, True, "WP", "1", OLD), (10, RUN, "05W", "Kuta", 51, True, "WP", "1", RUN)]
    return spark.createDataFrame(rows, schemas.TRACKS)


def _series(spark):
    # Four members: cell A gets 20 and 30 (17.5 is never stored), cell B 40; member 51 is over the limit.
    rows = [(A, 1, 1, 20.0, TS, RUN, "05W"), (A, 2, 1, 30.0, TS, RUN, "05W"), (B, 3, 1, 40.0, TS, RUN, "05W"),
            (A, 10, 1, 50.0, TS, RUN, "05W"), (A, 9, 1, 60.0, TS, OLD, "05W")]
    return spark.createDataFrame(rows, schemas.SERIES)


def _cells(spark):
    return spark.createDataFrame([(A, 20.25, 10.25, 5.0), (B, 20.75, 10.25, None)], schemas.CELLS)


def test_ensemble_stats_hand_case(spark):
    exposure = spark.createDataFrame([(A, 100.0)], schemas.EXPOSURE)
    rows = views.ensemble_stats(_tracks(spark), _series(spark), exposure, _cells(spark), n=4).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["cell_id"] == A and r["intensity"] == 25.0 and r["density"] == 0 and r["probability"] == 0.5
    assert r["exposure"] == 100.0


def test_latest_intensity_keeps_cells_without_exposure(spark):
    exposure = spark.createDataFrame([(A, 100.0)], schemas.EXPOSURE)
    regions = spark.createDataFrame([], schemas.REGIONS)
    rows = views.latest_intensity(_tracks(spark), _series(spark), _cells(spark), exposure, regions, 3).collect()
    by_cell = sorted((r["cell_id"], r["exposure"]) for r in rows)
    assert by_cell == [(A, 100.0), (A, 100.0), (A, 100.0), (B, None)]


def test_strike_probability_counts_members_once(spark):
    rows = risk.strike_probability(_tracks(spark), _series(spark), n=50).collect()
    got = sorted((r["cell_id"], r["n_members"]) for r in rows)
    assert got == [(A, 2), (B, 1)]


def test_publish_twice_equals_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    tracks, cells = _tracks(spark), _cells(spark)
    types = spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES)
    other = spark.createDataFrame([(A, 9, 1, 61.0, TS, OLD, "05W")], schemas.SERIES)
    publish_series(wh, stage_series(wh, other), tracks, cells, types)
    staged = _series(spark).where("basetime = timestamp_ntz'2024-08-01 00:00:00'").unionByName(
        spark.createDataFrame([(A, 77, 1, 20.0, TS, RUN, "05W"), (A, 1, 1, 20.0, TS, RUN, "05W")], schemas.SERIES))
    first = publish_series(wh, stage_series(wh, staged), tracks, cells, types)
    rejected = {r["check"]: r["n_rows"] for r in first.rejected.collect()}
    assert rejected == {"track_fk": 1, "cell_fk": 0, "type_fk": 0}
    once = sorted(tuple(r) for r in wh.read("series").collect())
    publish_series(wh, stage_series(wh, staged), tracks, cells, types)
    twice = sorted(tuple(r) for r in wh.read("series").collect())
    assert once == twice
    assert len([r for r in twice if r[5] == OLD]) == 1 and len([r for r in twice if r[5] == RUN]) == 4
    assert not any(p.name.startswith("series-") for p in (tmp_path / "wh" / "staging").iterdir())


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_republished_run_drops_vanished_storms(spark, tmp_path, mode):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    tracks, cells = _tracks(spark), _cells(spark)
    types = spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        for storms in (["05W", "06W"], ["05W"]):
            rows = spark.createDataFrame([(A, 1, 1, 20.0, TS, RUN, s) for s in storms], schemas.SERIES)
            publish_series(wh, stage_series(wh, rows), tracks, cells, types)
            assert sorted(r["storm_id"] for r in wh.read("series").collect()) == storms
        bad = spark.createDataFrame([(A, 77, 1, 20.0, TS, RUN, "05W")], schemas.SERIES)
        publish_series(wh, stage_series(wh, bad), tracks, cells, types)
        assert wh.read("series").count() == 0
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_publishing_keeps_one_staged_copy(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    types = spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES)
    staging = stage_series(wh, _series(spark))
    publish_series(wh, staging, _tracks(spark), _cells(spark), types, remove_staging=False)
    assert [str(p) for p in (tmp_path / "wh" / "staging").iterdir()] == [staging]


def test_stored_runs_are_replaced_from_one_pass_over_the_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    runs = [RUN + dt.timedelta(days=d) for d in range(5)]
    rows = spark.createDataFrame([(A, 1, 1, 20.0, TS, run, storm) for run in runs for storm in ("05W", "06W")], schemas.SERIES)
    replace_runs(wh, "series", rows, runs)
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    new = rows.where((F.col("storm_id") == "05W") & (F.col("basetime") > F.lit(RUN))).withColumn("value", F.lit(30.0))
    replace_runs(wh, "series", new.mapInArrow(count, schemas.SERIES), runs)
    assert passed.value == 4
    assert sorted(map(str, wh.read("series").collect())) == sorted(map(str, new.collect()))


def test_null_keys_pass_foreign_key_checks(spark):
    staged = spark.createDataFrame([(None, 1, 1, 20.0, TS, RUN, "05W"), (A, None, None, float("nan"), TS, RUN, "05W"),
                                    (A, None, None, float("nan"), TS, RUN, "05W"), (A, 1, 9, 20.0, TS, RUN, "05W")],
                                   schemas.SERIES)
    types = spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES)
    result = split_series(flag_series(staged, _tracks(spark), _cells(spark), types))
    assert result.published.count() == 2
    assert {r["check"]: r["n_rows"] for r in result.rejected.collect()} == {"track_fk": 0, "cell_fk": 0, "type_fk": 1}
