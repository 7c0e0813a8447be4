"""Risk views over the stored tables: latest run, ensemble statistics, exposure.

The latest run is found once from the small ``tracks`` table and applied as a
literal ``basetime`` filter on ``series``, so it reaches the Parquet scan as a
pushed filter (and prunes partitions of a published, partitioned table).  The
authoritative restriction is still the join to the run's track ids.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgrid.functions import codes, grid
from stormgrid.functions.codes import ntz_literal
from stormgrid.operators import regions as reg

N_MEMBERS = 50


def latest_basetime(tracks: DataFrame) -> _dt.datetime | None:
    """The greatest basetime over all stored tracks, or None when there are none."""
    row = tracks.agg(F.max("basetime").alias("m")).first()
    return None if row is None else row["m"]


def _ts_lit(value: _dt.datetime | None) -> Column:
    return ntz_literal(value)


def latest_run_tracks(tracks: DataFrame) -> DataFrame:
    """Every track of the newest run, with that run time as column ``latest``."""
    latest = latest_basetime(tracks)
    return tracks.where(F.col("basetime") == _ts_lit(latest)).withColumn("latest", _ts_lit(latest))


ANY_STORM = object()


def run_members(tracks: DataFrame, run: _dt.datetime | None, n: int = N_MEMBERS,
                storm_name=ANY_STORM) -> DataFrame:
    """Ensemble member tracks (is_ensemble true, ensemble_no <= n) of one run.

    With ``storm_name`` only tracks whose name equals it exactly (case and
    spaces matter); a None name matches nothing, as in SQL.
    """
    m = tracks.where((F.col("basetime") == _ts_lit(run)) & F.col("is_ensemble") & (F.col("ensemble_no") <= n))
    if storm_name is not ANY_STORM:
        m = m.where(F.col("storm_name") == F.lit(storm_name).cast("string"))
    return m


def busiest_storm_name(tracks: DataFrame, n: int = N_MEMBERS) -> str | None:
    """The named storm of the latest run with the most member tracks (ties by name), or None."""
    latest = latest_basetime(tracks)
    row = (
        run_members(tracks, latest, n).where(F.col("storm_name").isNotNull())
        .groupBy("storm_name").count().orderBy(F.col("count").desc(), F.col("storm_name")).first()
    )
    return None if row is None else row["storm_name"]


def run_series(series: DataFrame, run: _dt.datetime | None, type_id: int | None = 1) -> DataFrame:
    """Series rows of one run (pruned on the layout column) and one series type."""
    s = series.where(F.col("basetime") == _ts_lit(run))
    if type_id is not None:
        s = s.where(F.col("type_id") == type_id)
    return s


def _member_rows(tracks: DataFrame, series: DataFrame, n: int, storm_name,
                 type_id: int = 1) -> DataFrame:
    latest = latest_basetime(tracks)
    members = run_members(tracks, latest, n, storm_name).select("track_id", "storm_id", "ensemble_no")
    return run_series(series, latest, type_id).drop("storm_id").join(members, "track_id")


def _known_cells(cells: DataFrame) -> DataFrame:
    return cells.select("cell_id").where(F.col("cell_id").isNotNull())


def ensemble_stats(tracks: DataFrame, series: DataFrame, exposure: DataFrame, cells: DataFrame,
                   n: int = N_MEMBERS, storm_name=ANY_STORM, type_id: int = 1,
                   by_storm: bool = True) -> DataFrame:
    """Per (storm,) cell and time of the latest run: mean member wind, member share, exposure.

    Exposure is an inner join, so a cell with k exposure rows counts each
    member row k times and a cell without exposure drops out.
    """
    rows = (
        _member_rows(tracks, series, n, storm_name, type_id)
        .join(exposure.select("cell_id", "exposure"), "cell_id")
        .join(_known_cells(cells), "cell_id", "left_semi")
    )
    keys = (["storm_id"] if by_storm else []) + ["cell_id", "ts"]
    return rows.groupBy(*keys).agg(
        F.avg("value").alias("intensity"),
        F.expr(f"count(1) div {n}").cast("long").alias("density"),
        (F.count(F.lit(1)) / F.lit(float(n))).alias("probability"),
        F.avg("exposure").alias("exposure"),
    )


def ensemble_impact(tracks: DataFrame, series: DataFrame, cells: DataFrame, exposure: DataFrame,
                    storm_name: str | None, map_level: int, n: int = N_MEMBERS, type_id: int = 1) -> DataFrame:
    """One named storm's latest-run ensemble statistics with epoch time and map cell."""
    stats = ensemble_stats(tracks, series, exposure, cells, n=n, storm_name=storm_name, type_id=type_id,
                           by_storm=False)
    return stats.select(
        "cell_id", "ts", "intensity", "density", "probability", "exposure",
        codes.epoch_seconds(F.col("ts")).alias("epoch"),
        grid.ancestor(F.col("cell_id"), F.lit(map_level)).alias("map_cell"),
    )


def impact_by_map_cell(tracks: DataFrame, series: DataFrame, cells: DataFrame, exposure: DataFrame,
                       storm_name: str | None, map_level: int, n: int = N_MEMBERS, type_id: int = 1) -> DataFrame:
    """One storm's latest impact merged onto level-``map_level`` cells: one row per map cell and time."""
    to_map = grid.ancestor(F.col("cell_id"), F.lit(map_level))
    wind = (
        _member_rows(tracks, series, n, storm_name, type_id)
        .join(_known_cells(cells), "cell_id", "left_semi")
        .withColumn("map_cell", to_map)
        .groupBy("map_cell", "ts")
        .agg(F.avg("value").alias("intensity"), F.count_distinct("track_id").alias("n_members"))
        .withColumn("probability", F.col("n_members") / F.lit(float(n)))
    )
    exp = (
        exposure.join(_known_cells(cells), "cell_id", "left_semi")
        .withColumn("map_cell", to_map)
        .groupBy("map_cell").agg(F.sum("exposure").alias("exposure"))
    )
    return wind.join(exp, "map_cell", "left").select(
        "map_cell", "ts", "intensity", "n_members", "probability", "exposure")


def latest_intensity(tracks: DataFrame, series: DataFrame, cells: DataFrame, exposure: DataFrame,
                     regions: DataFrame, level: int, cell_regions: DataFrame | None = None) -> DataFrame:
    """Every stored value of the latest run with position, country, exposure and track attributes.

    ``cell_regions`` (cell_id, region_key) may be passed when the assignment
    is already stored, e.g. by a job that refreshes the view after every run.
    """
    latest = latest_basetime(tracks)
    attrs = ["basetime", "storm_name", "category", "basin", "is_ensemble", "ensemble_no"]
    run_tracks = tracks.where(F.col("basetime") == _ts_lit(latest)).select("track_id", *attrs)
    rows = run_series(series, latest, None).select("cell_id", "track_id", "ts", "value").join(run_tracks, "track_id")
    with_cell = rows.join(cells.select("cell_id", "lon", "lat"), "cell_id")
    assigned = reg.cell_region(regions, level) if cell_regions is None else cell_regions
    region = assigned.join(
        regions.select("region_key", "iso_a3"), "region_key").select("cell_id", "iso_a3")
    out = (
        with_cell.join(exposure.select("cell_id", "exposure"), "cell_id", "left")
        .join(region, "cell_id", "left")
    )
    return out.select("cell_id", "lon", "lat", "iso_a3", "ts", F.col("value").alias("intensity"), "exposure", *attrs)


def exposure_view(cells: DataFrame, exposure: DataFrame, regions: DataFrame, level: int) -> DataFrame:
    """Every cell with position, exposure (one row per exposure row), coast distance and numeric country code."""
    region = reg.cell_region(regions, level).join(
        regions.select("region_key", "iso_n3"), "region_key").select("cell_id", "iso_n3")
    return (
        cells.join(exposure.select("cell_id", "exposure"), "cell_id", "left")
        .join(region, "cell_id", "left")
        .select("cell_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                F.col("exposure").alias("value"), "dist_coast",
                F.expr("try_cast(trim(iso_n3) as int)").alias("region_id"))
    )


def cells_with_region(cells: DataFrame, regions: DataFrame, level: int) -> DataFrame:
    """Every cell with its containing region and that region's numeric code kept as text."""
    return (
        reg.assign_region(cells, regions, level)
        .join(regions.select("region_key", F.col("iso_n3").alias("region_id")), "region_key", "left")
        .select("cell_id", "lon", "lat", "dist_coast", "region_key", "region_id",
                F.col("region_key").isNotNull().alias("on_land"))
    )


def cell_exposure(exposure: DataFrame) -> DataFrame:
    """Per cell: sum and count of its non-null exposure values."""
    return exposure.where(F.col("cell_id").isNotNull()).groupBy("cell_id").agg(
        F.sum("exposure").alias("exposure"), F.count("exposure").alias("n_values"))


def exposure_by_region(cells: DataFrame, exposure: DataFrame, regions: DataFrame, level: int) -> DataFrame:
    """Exposure totals and cell counts per country, plus one group for cells outside every country."""
    per_cell = reg.assign_region(cells.select("cell_id"), regions, level).join(
        cell_exposure(exposure), "cell_id", "left")
    agg = per_cell.groupBy("region_key").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("n_values") > 0, F.lit(1))).alias("n_exposed"),
        F.coalesce(F.sum("exposure"), F.lit(0.0)).alias("exposure"),
    )
    return agg.join(regions.select("region_key", "iso_a3"), "region_key", "left").select(
        "region_key", "iso_a3", "n_cells", "n_exposed", "exposure")
