"""Property tests: conservation, symmetry and round trips on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions import codes
from stormgrid.operators import raster, wind

T0 = dt.datetime(2024, 8, 1)
FEW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

pixel = st.tuples(st.integers(0, 40), st.integers(0, 40), st.one_of(st.just(-9999.0), st.floats(0, 1e6)))


@FEW
@given(pixels=st.lists(pixel, min_size=1, max_size=60, unique_by=lambda p: (p[0], p[1])),
       factor=st.integers(1, 7))
def test_coarsening_by_sum_conserves_the_total(spark, pixels, factor):
    df = spark.createDataFrame(pixels, schemas.ASSET_PIXELS)
    spec = raster.asset_spec(3)
    out = raster.coarsen(df, spec, factor, "sum").agg(F.sum("value"), F.sum("n_pixels")).first()
    kept = [v for _, _, v in pixels if v != -9999.0]
    if kept:
        assert abs(out[0] - sum(kept)) <= 1e-6 * max(1.0, sum(kept)) and out[1] == len(kept)
    else:
        assert out[0] is None


@FEW
@given(lat=st.floats(5, 40), lon=st.floats(-170, 170), pc=st.floats(900, 1000), rmw=st.floats(10, 80),
       heading=st.one_of(st.none(), st.floats(0, 359)), vt=st.floats(0, 12))
def test_mirroring_across_the_equator_keeps_speeds(spark, lat, lon, pc, rmw, heading, vt):
    schema = ("basetime timestamp_ntz, storm_id string, ensemble_no int, is_ensemble boolean, ts timestamp_ntz, "
              "lon double, lat double, p_centre double, p_env double, rmw_km double, vt double, heading double, "
              "dpdt double")
    mirrored_heading = None if heading is None else (180.0 - heading) % 360.0
    pts = spark.createDataFrame([(T0, "N", 1, True, T0, lon, lat, pc, 1010.0, rmw, vt, heading, 0.0),
                                 (T0, "S", 1, True, T0, lon, -lat, pc, 1010.0, rmw, vt, mirrored_heading, 0.0)],
                                schema)
    offsets = [(0.0, 0.0), (0.3, 0.4), (-1.0, 0.7), (1.5, -1.2)]
    cells = spark.createDataFrame(
        [(2 * i, lon + dx, lat + dy, 0.0) for i, (dx, dy) in enumerate(offsets)]
        + [(2 * i + 1, lon + dx, -(lat + dy), 0.0) for i, (dx, dy) in enumerate(offsets)], schemas.CELLS)
    rows = wind.wind_vectors(pts, cells).collect()
    north = {r["cell_id"] // 2: r["wind"] for r in rows if r["storm_id"] == "N" and r["cell_id"] % 2 == 0}
    south = {r["cell_id"] // 2: r["wind"] for r in rows if r["storm_id"] == "S" and r["cell_id"] % 2 == 1}
    assert north.keys() == south.keys() and north
    for k in north:
        assert abs(north[k] - south[k]) <= 1e-6 * max(1.0, north[k])


@FEW
@given(ids=st.lists(st.integers(0, 2 ** 63 - 1), min_size=1, max_size=20))
def test_hex_codes_round_trip(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "cell_id long")
    text = df.select("cell_id", codes.cell_to_text(F.col("cell_id")).alias("t"))
    back = text.select("cell_id", codes.text_to_cell(F.upper(F.concat(F.lit("  "), "t"))).alias("b")).collect()
    assert all(r["cell_id"] == r["b"] for r in back)
