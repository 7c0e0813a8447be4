"""Queries on the latest run's storms, over small made-up tables in which every join and filter matters."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from stormgrid import schemas
from stormgrid.plans import jobs
from stormgrid.sql_catalog import query_sql
from tests.compare import assert_same_rows, duck_rows, duckdb_views, spark_rows

OLDER, OLD, NEW = (dt.datetime(2024, 8, 1) + dt.timedelta(hours=12 * i) for i in range(3))
LEVEL = 3
STATEMENTS = query_sql()


def _cell(lon: float, lat: float) -> int:
    return (LEVEL << 56) + (int((lat + 90) * 2) << 28) + int((lon + 180) * 2)


def _square(west: float, south: float, size: float) -> list:
    east, north = west + size, south + size
    return [[[[west, south], [east, south], [east, north], [west, north], [west, south]]]]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("storm-tables")
    centres = [(100.25 + 0.5 * i, 10.25 + 0.5 * j) for i in range(8) for j in range(4)]
    cells = [(_cell(*c), *c, 10.0 * i) for i, c in enumerate(centres)]
    outside = _cell(120.25, 10.25)
    # Storm 01W is named and has an earlier run and a still earlier one; 02W has no name and no earlier run.
    tracks, keys = [], [(run, "01W", "Made", m) for run in (OLDER, OLD, NEW) for m in (0, 1, 2, 51)]
    keys += [(NEW, "02W", None, m) for m in (1, 2, 3)] + [(NEW, "03W", "Other", 1), (NEW, "01W", "Made", 2)]
    for i, (run, storm, name, member) in enumerate(keys):
        tracks.append((i + 1, run, storm, name, member, member > 0, "WP", "3", run + dt.timedelta(hours=8)))
    series = []
    for track, run, storm, _, member, *_ in tracks:
        for i, (cell, *_) in enumerate(cells[member % 5: 20 + member % 7]):
            for step in (3, 27):
                at = run + dt.timedelta(hours=step)
                series.append((cell, track, 1, 18.0 + (i * 7 + track * 3 + step) % 30, at, run, storm))
        at = run + dt.timedelta(hours=3)
        for cell, kind, value in [(outside, 1, 60.0), (cells[30][0], 2, 70.0), (cells[31][0], 1, float("nan")),
                                  (cells[29][0], 1, None), (cells[28][0], 1, 17.5)]:
            series.append((cell, track, kind, value, at, run, storm))
    exposure = [(cell, 5.0 + i) for i, (cell, *_) in enumerate(cells[3:])] + [(cells[5][0], 90.0), (outside, 7.0)]
    regions = [(1, "AAA", "001", "West", _square(100.0, 10.0, 1.5)), (2, "BBB", "002", "East", _square(102.0, 10.0, 1.0))]
    for name, rows in {"tracks": tracks, "series": series, "cells": cells, "exposure": exposure, "regions": regions}.items():
        pq.write_table(spark.createDataFrame(rows, schemas.TABLES[name]).toArrow(), os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", ["ensemble_impact", "impact_by_map_cell", "forecast_revision", "region_daily_peak",
                                  "country_exposure_at_risk", "duplicate_loads"])
def test_latest_storm_query_matches_sql(spark, root, name):
    expected = duck_rows(duckdb_views(root), STATEMENTS[name])
    assert expected[1]
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, root)), expected)


def test_region_cover_sizes_rank_compacted_covers(spark, root):
    # Nine cells of which four share a parent, and four cells that are one parent.
    found = sorted(tuple(r) for r in jobs.region_cover_sizes(spark, root).collect())
    assert found == [(1, "AAA", 6, 2), (2, "BBB", 1, 1)]
