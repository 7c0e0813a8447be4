"""Jobs with stored outputs: loading tracks, exports, the type registry, clustering, sketches."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.operators import risk
from stormgrid.plans import forecast as fc
from stormgrid.plans.exports import EXPORT_SCHEMA, export_impact
from stormgrid.plans.registry import register_series_type
from stormgrid.plans.store import Warehouse
from stormgrid.sources import sinks
from stormgrid.sources.tables import Tables
from tests.conftest import data_dir

RUN = dt.datetime(2024, 8, 1)
NOW = dt.datetime(2024, 8, 1, 9)


def test_sketches_stay_within_their_bounds(spark):
    series = Tables(spark, data_dir("sf0.01")).series
    gale = series.where((F.col("type_id") == 1) & F.col("value").isNotNull() & ~F.isnan("value")
                        & (F.col("value") > 17.5))
    exact = {(r["basetime"], r["storm_id"]): (r["n"], r["rows"]) for r in gale.groupBy("basetime", "storm_id").agg(
        F.count_distinct("cell_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    for r in risk.approx_storm_footprint_size(series).collect():
        n, rows = exact[(r["basetime"], r["storm_id"])]
        assert abs(r["n_cells"] - n) <= 0.1 * n and r["n_rows"] == rows
    values = {}
    for r in gale.select("basetime", "storm_id", "value").collect():
        values.setdefault((r["basetime"], r["storm_id"]), []).append(r["value"])
    for r in risk.approx_wind_quantiles(series).collect():
        vals = sorted(values[(r["basetime"], r["storm_id"])])
        n = len(vals)
        assert r["n_values"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo, hi = max(1, int((q - 0.01) * n)), min(n, -int(-(q + 0.01) * n // 1))
            assert got in vals[lo - 1:hi], (q, got)


def test_load_tracks_keeps_known_ids_and_reruns_add_nothing(spark):
    rows = []
    for m, ie in ((0, False), (1, True), (2, True), (3, None)):
        for h in (0, 6):
            rows.append((RUN, "01W", "Made", m, ie, "WP", "3", RUN + dt.timedelta(hours=h), 130.0, 15.0, 950.0,
                         1010.0, 40.0, NOW))
    rows.append((RUN, "02W", "Made", 1, True, "WP", "3", RUN, 130.0, 15.0, 950.0, 1010.0, 40.0, NOW))
    raw = spark.createDataFrame(rows, schemas.RAW_TRACKS)
    stored = spark.createDataFrame([(7, RUN, "01W", "Made", 2, True, "WP", "3", NOW),
                                    (5, RUN, "01W", "Made", 2, True, "WP", "3", NOW)], schemas.TRACKS)
    got = {(r["ensemble_no"], r["is_ensemble"]): r["track_id"]
           for r in fc.assign_track_ids(fc.landed_tracks(raw), stored, NOW).collect()}
    assert got == {(0, False): 8, (1, True): 9, (2, True): 5, (3, None): 10}
    again = fc.assign_track_ids(fc.landed_tracks(raw), stored.unionByName(
        spark.createDataFrame([(8, RUN, "01W", "Made", 0, False, "WP", "3", NOW),
                               (9, RUN, "01W", "Made", 1, True, "WP", "3", NOW),
                               (10, RUN, "01W", "Made", 3, None, "WP", "3", NOW)], schemas.TRACKS)), NOW)
    assert {(r["ensemble_no"], r["is_ensemble"]): r["track_id"] for r in again.collect()} == got


def _impact_tables(spark, root):
    a, b = (3 << 56) + (200 << 28) + 400, (3 << 56) + (200 << 28) + 401
    ts = RUN + dt.timedelta(hours=6)
    spark.createDataFrame([(i, RUN, "05W", "Kuta, the storm", i, True, "WP", "1", RUN) for i in range(1, 4)],
                          schemas.TRACKS).write.parquet(f"{root}/tracks.parquet")
    spark.createDataFrame([(a, 1, 1, 20.0, ts, RUN, "05W"), (a, 2, 1, 30.0, ts, RUN, "05W"),
                           (b, 3, 1, 40.0, ts, RUN, "05W")], schemas.SERIES).write.parquet(f"{root}/series.parquet")
    spark.createDataFrame([(a, 20.25, 10.25, 5.0), (b, 20.75, 10.25, None)], schemas.CELLS).write.parquet(
        f"{root}/cells.parquet")
    spark.createDataFrame([(a, 100.0), (b, None)], schemas.EXPOSURE).write.parquet(f"{root}/exposure.parquet")


def test_export_round_trips_through_csv_and_geojson(spark, tmp_path):
    root = str(tmp_path / "t")
    _impact_tables(spark, root)
    t = Tables(spark, root)
    csv_path, geo_path = str(tmp_path / "out.csv"), str(tmp_path / "out.geojson")
    export_impact(t, "Kuta, the storm", 2, csv_path, geo_path)
    back_csv = sorted(tuple(r) for r in sinks.read_csv_export(spark, csv_path, EXPORT_SCHEMA).collect())
    back_geo = sorted(tuple(r) for r in sinks.read_geojson_export(spark, geo_path, EXPORT_SCHEMA).collect())
    assert len(back_csv) == 2 and back_csv == back_geo
    assert any(r[7] is None for r in back_csv)
    lines = [json.loads(x) for f in glob.glob(os.path.join(geo_path, "part-*")) for x in open(f)]
    assert all(x["type"] == "Feature" and x["geometry"]["type"] == "Point" for x in lines)
    assert any(x["properties"]["exposure"] is None for x in lines)
    with open(glob.glob(os.path.join(csv_path, "part-*.csv"))[0]) as fh:
        assert fh.readline().strip().split(",")[:3] == ["cell_id", "ts", "lon"]


def test_registry_adds_once_and_refuses_unknown_kinds(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.seed("series_types", spark.createDataFrame([(1, "hazard", "wind")], schemas.SERIES_TYPES))
    first = sorted(tuple(r) for r in register_series_type(wh, "impact", "loss").collect())
    second = sorted(tuple(r) for r in register_series_type(wh, "impact", "loss").collect())
    assert first == second == [(1, "hazard", "wind"), (2, "impact", "loss")]
    with pytest.raises(ValueError):
        register_series_type(wh, "Impact", "loss")
    assert wh.read("series_types").count() == 2


def test_cluster_layout_sorts_each_file(spark, tmp_path):
    series = Tables(spark, data_dir("sf0.01")).series
    out = str(tmp_path / "series")
    sinks.cluster_table(series, out, ["basetime", "storm_id"], ["cell_id", "track_id"])
    back = spark.read.schema(schemas.SERIES).parquet(out)
    assert back.count() == series.count()
    assert back.exceptAll(series).count() == 0
    files = glob.glob(os.path.join(out, "basetime=*", "storm_id=*", "*.parquet"))
    assert files
    import pyarrow.parquet as pq
    for f in files[:5]:
        tab = pq.read_table(f, columns=["cell_id", "track_id"]).to_pylist()
        keys = [(r["cell_id"], r["track_id"]) for r in tab]
        assert keys == sorted(keys, key=lambda k: (k[0] is not None, k))
