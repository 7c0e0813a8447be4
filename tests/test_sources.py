"""Readers and grid generation."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from stormgrid.functions import grid
from stormgrid.operators import regions as reg
from stormgrid.sources.regions_geojson import read_regions_geojson
from stormgrid.sources.tables import read_forecast_run
from tests.conftest import data_dir


def test_geojson_regions_lift_polygons(spark, tmp_path):
    # Two made-up countries: a plain polygon and a two-part multipolygon.
    feats = [
        {"type": "Feature", "properties": {"region_key": 1, "ISO_A3": "AAA", "ISO_N3": "001", "NAME": "A"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 0]]]}},
        {"type": "Feature", "properties": {"region_key": 2, "ISO_A3": "BBB", "ISO_N3": "-99", "NAME": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[10, 0], [11, 0], [11, 1], [10, 0]]],
                                                              [[[20, 0], [21, 0], [21, 1], [20, 0]]]]}},
    ]
    path = tmp_path / "regions.geojsonl"
    path.write_text("\n".join(json.dumps(f) for f in feats))
    rows = {r["region_key"]: r for r in read_regions_geojson(spark, str(path)).collect()}
    assert rows[1]["iso_a3"] == "AAA" and len(rows[1]["geometry"]) == 1
    assert rows[1]["geometry"][0][0][1] == [2.0, 0.0]
    assert rows[2]["iso_n3"] == "-99" and len(rows[2]["geometry"]) == 2


def test_generate_grid_counts_and_centres(spark):
    whole = reg.generate_grid(spark, 0)
    assert whole.count() == 45 * 90
    box = reg.generate_grid(spark, 3, bbox=(-10.0, -5.0, 10.0, 5.0))
    assert box.count() == 40 * 20
    r = box.agg(F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat")).first()
    assert tuple(r) == (-9.75, 9.75, -4.75, 4.75)
    assert box.where(grid.centre_lon("cell_id") != F.col("lon")).count() == 0


def test_read_forecast_run_prunes_to_one_run(spark):
    root = data_dir("sf0.01")
    every = read_forecast_run(spark, root)
    run = every.agg(F.max("basetime")).first()[0]
    one = read_forecast_run(spark, root, run)
    assert one.count() == every.where(F.col("basetime") == F.lit(run.isoformat(sep=" ")).cast("timestamp_ntz")).count()
    assert one.count() > 0 and read_forecast_run(spark, root, "1999-01-01 00:00:00").count() == 0
    assert "PushedFilters: [IsNotNull(basetime), EqualTo(basetime" in one._jdf.queryExecution().executedPlan().toString()
