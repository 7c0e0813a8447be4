"""Runnable jobs: each takes a session and the folder holding the tables.

Every function reads the tables it needs from ``root`` (``<root>/<name>.parquet``)
with their declared schemas, applies one operator or plan with its standard
parameters, and returns the result DataFrame.  Jobs that store tables write
them to the folder given as ``warehouse``, where later calls find them; without
one they start a fresh warehouse in the shared work folder
(``spark.checkpoint.dir``).  They return what they stored, read back from disk.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions import grid, hexgrid
from stormgrid.functions.codes import ntz_literal
from stormgrid.operators import footprints, hexagons, quality, raster, regions as reg, risk, scenarios, tracks as trk, verification, views, wind
from stormgrid.plans import forecast as fc
from stormgrid.plans import archive, grid_prep, loss, repair, warehouse_setup
from stormgrid.plans import store as _store
from stormgrid.plans.store import Warehouse
from stormgrid.session import cut_lineage
from stormgrid.sources import sinks
from stormgrid.sources.cell_codes import parse_cell_codes as _parse_codes
from stormgrid.sources.regions_geojson import write_regions_geojson
from stormgrid.sources.tables import Tables, read_forecast_run as _read_run

STORM_LIMIT = 50


def _level(t: Tables) -> int:
    return grid.grid_level(t.cells, default=3)


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- sources and grid

def parse_cell_codes(spark: SparkSession, root: str) -> DataFrame:
    """Decode the listed hex cell-id texts; malformed texts are counted and left out."""
    return _parse_codes(Tables(spark, root).cell_codes).ids


def cell_code_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Counts of refused cell-id texts by reason (empty, not hex, too long)."""
    return _parse_codes(Tables(spark, root).cell_codes).rejected


def fetch_cells(spark: SparkSession, root: str) -> DataFrame:
    """Grid cells named in the listed id texts, each once."""
    t = Tables(spark, root)
    ids = _parse_codes(t.cell_codes).ids.select("cell_id")
    return t.cells.join(ids, "cell_id", "left_semi")


def cell_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's decoded centre and closed boundary ring."""
    c = Tables(spark, root).cells
    return c.select("cell_id", grid.centre_lon("cell_id").alias("lon"), grid.centre_lat("cell_id").alias("lat"),
                    grid.boundary_ring("cell_id").alias("boundary"))


def raster_points(spark: SparkSession, root: str) -> DataFrame:
    """Asset pixels with data as points at pixel centres."""
    t = Tables(spark, root)
    return raster.raster_points(t.asset_pixels, raster.asset_spec(_level(t)))


def coarsen_assets(spark: SparkSession, root: str, factor: int = 2, how: str = "sum") -> DataFrame:
    """Asset raster coarsened by an integer factor (sum by default)."""
    t = Tables(spark, root)
    return raster.coarsen(t.asset_pixels, raster.asset_spec(_level(t)), factor, how)


def cell_asset_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total asset value and pixel count per grid cell."""
    t = Tables(spark, root)
    lv = _level(t)
    return raster.cell_totals(t.asset_pixels, raster.asset_spec(lv), lv)


def exposure_view(spark: SparkSession, root: str) -> DataFrame:
    """Every cell with exposure, coast distance and numeric country code."""
    t = Tables(spark, root)
    return views.exposure_view(t.cells, t.exposure, t.regions, _level(t))


def cells_with_region(spark: SparkSession, root: str) -> DataFrame:
    """Every cell with its country (code as text) and a land flag."""
    t = Tables(spark, root)
    return views.cells_with_region(t.cells, t.regions, _level(t))


def build_region_covers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Compacted cell cover of each region; also stores each cover as a sorted id array.

    A region that gets no cover keeps the one it has in the warehouse.
    """
    t = Tables(spark, root)
    lv = _level(t)
    wh = Warehouse.at(spark, warehouse, "region_covers")
    # Geometry problems are reported before any cover is built from it.
    wh.write("region_checks", reg.validate_regions(t.regions))
    covers = grid_prep.build_region_covers(t.regions, t.cells, lv, checkpoint=True)
    covers = covers.select("region_key", "cell_id", F.col("level").cast("int").alias("level"))
    if wh.exists("region_cells"):
        covers = cut_lineage(covers, "region-covers")
        before = spark.read.schema(covers.schema).parquet(wh.path("region_cells"))
        # Stored apart first, as the table cannot be read and replaced at once.
        covers = cut_lineage(covers.unionByName(before.join(covers, "region_key", "left_anti")), "region-covers")
    wh.write("region_cells", covers)
    stored = spark.read.schema(covers.schema).parquet(wh.path("region_cells"))
    wh.write("region_cover_arrays", reg.cover_arrays(stored))
    return stored


def setup_warehouse(spark: SparkSession, root: str, warehouse: str | None = None, boundaries: str | None = None) -> DataFrame:
    """Generate the global grid, attach coast distance, asset value and country, and store it for later jobs.

    ``boundaries`` is a GeoJSON file with one country per line; without one, it is written from the regions table.
    """
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "setup")
    if boundaries is None:
        boundaries = wh.path(warehouse_setup.BOUNDARY_FILE)
        write_regions_geojson(t.regions, boundaries)
    ids = warehouse_setup.write_grid_ids(wh, _level(t))
    return warehouse_setup.setup_warehouse(wh, ids, boundaries, t.cells, t.asset_pixels, _level(t))


def setup_hex_grid(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cover each country with compacted hexagons and total their asset value; stores grid, assets and covers."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "hex_grid")
    res = t.hex_cells.agg(F.max(hexgrid.resolution(F.col("hex_id")))).first()[0] or 0
    assets = cut_lineage(hexagons.hexagon_assets(raster.raster_points(t.asset_pixels, raster.asset_spec(_level(t))), t.hex_cells), "hexagon-assets")
    wh.write("hex_cells", t.hex_cells.join(assets, "hex_id", "left"))
    covers = cut_lineage(hexagons.hexagon_covers(wh.prefer("regions", t.regions), t.hex_cells, res), "hexagon-covers")
    wh.write("hex_covers", reg.cover_arrays(covers.withColumnRenamed("hex_id", "cell_id")))
    return covers.join(assets, "hex_id", "left").select(
        "region_key", "hex_id", hexgrid.resolution(F.col("hex_id")).alias("resolution"), F.coalesce("asset_value", F.lit(0.0)).alias("asset_value"))


def repair_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Repair the stored tracks and series so that every forecast counts once; returns the repaired series."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "repair")
    wh.seed("tracks", t.tracks)
    wh.seed("series", t.series, _store.SERIES_PARTITIONS)
    return repair.repair_warehouse(wh, wh.prefer("cells", t.cells), wh.prefer("series_types", t.series_types))


def region_cover_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by the size of their compacted cover."""
    t = Tables(spark, root)
    covers = grid_prep.build_region_covers(t.regions, t.cells, _level(t))
    return reg.region_cover_sizes(t.regions, covers)


def region_of_cell(spark: SparkSession, root: str) -> DataFrame:
    """For each listed cell id, the regions whose compacted cover holds it or an ancestor."""
    t = Tables(spark, root)
    covers = grid_prep.build_region_covers(t.regions, t.cells, _level(t))
    probes = _parse_codes(t.cell_codes).ids.select("cell_id")
    return reg.region_of_cell(probes, covers, t.regions)


def validate_regions(spark: SparkSession, root: str) -> DataFrame:
    """Structure, closure, range and code checks of each region geometry."""
    return reg.validate_regions(Tables(spark, root).regions)


def prepare_cells(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the operational grid from the listed ids; returns the stored cells."""
    t = Tables(spark, root)
    prepared = grid_prep.prepare_cells(t.cell_codes, t.asset_pixels, t.regions, _level(t))
    wh = Warehouse.at(spark, warehouse, "prepare_cells")
    wh.write("prepared_cells", prepared.cells)
    wh.write("cell_code_rejects", prepared.rejected)
    return spark.read.parquet(wh.path("prepared_cells"))


# ---------------------------------------------------------------- tracks

def read_forecast_run(spark: SparkSession, root: str, run: _dt.datetime | None = None, **attributes) -> DataFrame:
    """Landed tracks of all runs, or of one run, as landed; ``storm_id="05W"`` and the like narrow them down."""
    return trk.subset_tracks(_read_run(spark, root, run), **attributes)


def landed_storms(spark: SparkSession, root: str) -> DataFrame:
    """The codes of all storms with landed tracks, in order, to choose from."""
    return trk.distinct_storms(Tables(spark, root).raw_tracks)


def resample_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Landed tracks interpolated to 3-hour steps."""
    return trk.resample_tracks(Tables(spark, root).raw_tracks)


def track_motion(spark: SparkSession, root: str) -> DataFrame:
    """Forward speed, heading and pressure tendency at each landed point."""
    return trk.landed_motion(Tables(spark, root).raw_tracks)


def track_lines(spark: SparkSession, root: str) -> DataFrame:
    """One time-ordered position array per landed track."""
    return trk.track_lines(Tables(spark, root).raw_tracks)


def points_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct landed point tagged with its grid cell."""
    t = Tables(spark, root)
    return trk.points_to_cells(t.raw_tracks, t.cells, _level(t))


def track_spread(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble spread around the deterministic track per storm, run and time."""
    return trk.track_spread(Tables(spark, root).raw_tracks, STORM_LIMIT)


def ensemble_mean_track(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble-mean track per storm and run."""
    return trk.ensemble_mean_track(Tables(spark, root).raw_tracks, STORM_LIMIT)


def storm_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per landed storm and run."""
    return trk.storm_catalog(Tables(spark, root).raw_tracks, STORM_LIMIT)


def member_track_errors(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Error of each forecast position against later analyses; also stores the mean error per lead time."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "track_errors")
    errors = cut_lineage(verification.member_track_errors(t.raw_tracks, t.analyses), "track-errors")
    wh.write("errors_by_lead_time", verification.errors_by_lead_time(errors))
    return errors


def strike_reliability(spark: SparkSession, root: str) -> DataFrame:
    """Of the cells that so many members put in a storm's path, the share it really passed."""
    t = Tables(spark, root)
    past = verification.analysed_forecasts(t.raw_tracks, views.latest_basetime(t.analyses))
    return verification.strike_reliability(verification.strikes_and_hits(verification.forecast_cells(past, t.analyses, t.cells)))


def calibrated_strikes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The newest forecast's strike probabilities, corrected by past forecasts; stores the correction."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "calibration")
    newest = views.latest_basetime(t.raw_tracks)
    past = verification.forecast_cells(verification.analysed_forecasts(t.raw_tracks, newest), t.analyses, t.cells)
    wh.write("strike_calibration", verification.strike_calibration(verification.strike_reliability(verification.strikes_and_hits(past))))
    latest = t.raw_tracks.where(F.col("basetime") == ntz_literal(newest))
    return verification.calibrated_strikes(
        verification.forecast_cells(latest, t.analyses, t.cells), spark.read.parquet(wh.path("strike_calibration")))


def trigger_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What alarms at each number of agreeing members would have brought each country in the past."""
    t = Tables(spark, root)
    past = verification.analysed_forecasts(t.raw_tracks, views.latest_basetime(t.analyses))
    regions = reg.assign_region(t.cells.select("cell_id"), t.regions, _level(t))
    return verification.trigger_backtest(verification.forecast_cells(past, t.analyses, t.cells), regions)


def warning_areas(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Connected areas where enough members bring gale, per stored forecast; stores the area of each cell."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "warning_areas")
    hit = footprints.hit_cells(t.tracks, t.series).join(t.cells, "cell_id", "left_semi")
    wh.write("area_cells", footprints.area_cells(hit))
    return footprints.warning_areas(spark.read.parquet(wh.path("area_cells")), t.exposure)


def hex_map_layers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Strike probability and expected exposure of every stored forecast on hexagons; stores one layer per resolution."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "map_layers")
    hit = cut_lineage(footprints.hit_cells(t.tracks, t.series), "hit-cells")
    points = t.cells.join(hit, "cell_id", "left_semi").withColumnRenamed("cell_id", "point")
    places = hexagons.nearest_hexagons(points, t.hex_cells, "point").withColumnRenamed("point", "cell_id")
    layers = footprints.map_layers(hit, t.exposure, places)
    wh.write("map_layers", layers, partition_by=["resolution"])
    return spark.read.schema(layers.schema).parquet(wh.path("map_layers"))


def archive_runs(spark: SparkSession, root: str, warehouse: str | None = None, age_days: int = 90) -> DataFrame:
    """Replace the wind values of old runs by one summary row per storm, run and cell; returns all summaries."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "archive")
    wh.seed("tracks", t.tracks)
    wh.seed("series", t.series, _store.SERIES_PARTITIONS)
    return archive.archive_runs(wh, age_days).drop("members")


def track_scenarios(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The track scenario of each ensemble member; also stores each scenario's mean positions."""
    wh = Warehouse.at(spark, warehouse, "track_scenarios")
    positions = cut_lineage(scenarios.member_positions(Tables(spark, root).raw_tracks), "member-positions")
    found = cut_lineage(scenarios.track_scenarios(positions), "track-scenarios")
    wh.write("scenario_tracks", scenarios.scenario_tracks(found, positions))
    return found


def landfall_times(spark: SparkSession, root: str) -> DataFrame:
    """First forecast point of each landed track that lies over a country."""
    t = Tables(spark, root)
    pts = trk.unique_points(t.raw_tracks).select(*schemas.TRACK_KEY, "ts", "lon", "lat")
    # The point's position rides along in the key, so no join back (a null is_ensemble never equi-joins).
    inside = reg.points_in_regions(pts, t.regions, [*schemas.TRACK_KEY, "ts", "lon", "lat"])
    first = inside.groupBy(*schemas.TRACK_KEY).agg(F.min(F.struct("ts", "region_key", "lon", "lat")).alias("_f"))
    from stormgrid.functions.codes import hours_between
    return first.select(
        *schemas.TRACK_KEY, F.col("_f.ts").alias("first_ts"), F.col("_f.region_key").alias("region_key"),
        F.col("_f.lon").alias("lon"), F.col("_f.lat").alias("lat"),
        hours_between(F.col("basetime"), F.col("_f.ts")).alias("lead_hours"))


def landfall_exposure(spark: SparkSession, root: str, n: int = STORM_LIMIT) -> DataFrame:
    """Per landed storm, run and country: members whose first landfall is there, and that country's exposure.

    share is the fraction of the n members; expected_exposure is share times the
    summed exposure of the country's cells, a first-order figure of what the
    ensemble puts in the storm's path on landfall.
    """
    t = Tables(spark, root)
    first = landfall_times(spark, root).where(
        F.col("is_ensemble") & (F.col("ensemble_no") >= 1) & (F.col("ensemble_no") <= n))
    hits = first.groupBy("basetime", "storm_id", "region_key").agg(
        F.count_distinct("ensemble_no").alias("n_members"))
    cell_exp = views.cell_exposure(t.exposure).join(t.cells.select("cell_id"), "cell_id", "left_semi")
    region_exp = reg.cell_region(t.regions, _level(t)).join(cell_exp, "cell_id").groupBy("region_key").agg(
        F.sum("exposure").alias("region_exposure"))
    return (
        hits.join(region_exp, "region_key", "left")
        .join(t.regions.select("region_key", "iso_a3"), "region_key", "left")
        .select("basetime", "storm_id", "region_key", "iso_a3", "n_members",
                (F.col("n_members") / F.lit(float(n))).alias("share"),
                F.coalesce("region_exposure", F.lit(0.0)).alias("region_exposure"))
        .withColumn("expected_exposure", F.col("share") * F.col("region_exposure"))
    )


def quarantine_raw_tracks(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every landed row with the reason it is unusable; writes usable and quarantined rows apart."""
    t = Tables(spark, root)
    tagged = trk.quarantine_reasons(t.raw_tracks)
    wh = Warehouse.at(spark, warehouse, "quarantine")
    wh.write("tagged", tagged)
    stored = spark.read.parquet(wh.path("tagged"))
    wh.write("quarantine", stored.where(F.col("reason").isNotNull()))
    wh.write("clean_tracks", stored.where(F.col("reason").isNull()).drop("reason"))
    return stored.select(*trk.QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- wind and forecast

def wind_field(spark: SparkSession, root: str, max_coast_km: float | None = None) -> DataFrame:
    """Holland wind vector for every landed point and every cell within 300 km (and near the coast, if limited)."""
    t = Tables(spark, root)
    return wind.wind_field(t.raw_tracks, t.cells, max_coast_km=max_coast_km)


def corridor_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells within the 6-degree planar corridor of each storm's tracks."""
    t = Tables(spark, root)
    return wind.corridor_cells(t.raw_tracks, t.cells)


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per landed storm and run: done (corridor holds cells) or skipped, with the corridor size."""
    t = Tables(spark, root)
    storms = trk.kept_points(t.raw_tracks).select("basetime", "storm_id").distinct()
    sizes = wind.corridor_cells(t.raw_tracks, t.cells).groupBy("basetime", "storm_id").agg(
        F.count(F.lit(1)).alias("n_cells"))
    out = storms.join(sizes, ["basetime", "storm_id"], "left").withColumn("n_cells", F.coalesce("n_cells", F.lit(0)))
    return out.select("basetime", "storm_id",
                      F.when(F.col("n_cells") > 0, F.lit("done")).otherwise(F.lit("skipped")).alias("status"),
                      F.col("n_cells").cast("long").alias("n_cells"))


def load_tracks(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Landed track metadata with ids (known keys keep theirs); stores new tracks and their 3-hourly points."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "load_tracks")
    wh.seed("tracks", t.tracks)
    loaded = fc.assign_track_ids(fc.landed_tracks(t.raw_tracks), wh.read("tracks"), _now())
    loaded = cut_lineage(loaded, "loaded-tracks")
    staged = fc.stage_new_tracks(wh, loaded)
    ids = loaded.select(*schemas.TRACK_KEY[:3], fc._ie(), "track_id")
    fc.store_points(wh, cut_lineage(trk.resample_tracks(t.raw_tracks).withColumn("_ie", fc._ie()).join(ids, fc._KEY).select(
        *schemas.TRACK_POINTS.names), "track-points"))
    sinks.append_table(spark.read.schema(schemas.TRACKS).parquet(staged), wh.path("tracks"))
    wh.remove_own(staged)
    return loaded


def forecast_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The forecast job over every landed run; returns the series it published."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "forecast_run")
    wh.seed("tracks", t.tracks)
    cells = wh.prefer("cells", t.cells)
    out = fc.run_forecast(t.raw_tracks, cells, wh.read("tracks"), _now())
    result = fc.store_forecast(wh, out, cells, wh.prefer("series_types", t.series_types))
    return result.published


def loss_forecast(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Loss per landed track and country from wind near the coast; stores each track's loss per cell."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "loss_forecast")
    wh.seed("tracks", t.tracks)
    wh.seed("series_types", t.series_types)
    cells = wh.prefer("cells", t.cells)
    cell_regions = wh.prefer("cell_regions", reg.cell_region(t.regions, _level(t)))
    return loss.forecast_losses(wh, t.raw_tracks, cells, wh.prefer("exposure", t.exposure), cell_regions, _now())


def publish_series(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the stored series as staged rows into a fresh main table; returns the published rows."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "publish_series")
    staging = _store.stage_series(wh, t.series)
    return _store.publish_series(wh, staging, t.tracks, t.cells, t.series_types).published


def gale_rows(spark: SparkSession, root: str, threshold: float = wind.GALE_MS) -> DataFrame:
    """Stored values strictly above the threshold."""
    return wind.threshold_series(Tables(spark, root).series, threshold)


def cluster_series(spark: SparkSession, root: str) -> DataFrame:
    """Series rewritten by run and storm, sorted by cell then track within each file."""
    t = Tables(spark, root)
    wh = Warehouse.scratch(spark, "cluster_series")
    sinks.cluster_table(t.series, wh.path("series"), ["basetime", "storm_id"], ["cell_id", "track_id"])
    return wh.read("series")


def register_series_type(spark: SparkSession, root: str, kind: str = "hazard",
                         description: str = "gust wind speed, m/s", warehouse: str | None = None) -> DataFrame:
    """Registry after adding a series kind (unless already present); the registry is persisted."""
    from stormgrid.plans.registry import register_series_type as _register
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "series_types")
    wh.seed("series_types", t.series_types)
    return _register(wh, kind, description)


def constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the stored tables' integrity rules."""
    t = Tables(spark, root)
    return quality.constraint_report(t.tracks, t.series, t.series_types, t.cells, t.exposure)


def unroll_wind_arrays(arrays: DataFrame, cell_order: DataFrame) -> DataFrame:
    """Dense per-step wind arrays to rows (see ``wind.unroll_wind_arrays``)."""
    return wind.unroll_wind_arrays(arrays, cell_order)


# ---------------------------------------------------------------- views and risk

def latest_run_tracks(spark: SparkSession, root: str) -> DataFrame:
    """All stored tracks of the newest run with that run time."""
    return views.latest_run_tracks(Tables(spark, root).tracks)


def _storm_and_map_level(t: Tables) -> tuple[str | None, int]:
    return views.busiest_storm_name(t.tracks), max(_level(t) - 1, 0)


def ensemble_impact(spark: SparkSession, root: str, storm_name: str | None = None) -> DataFrame:
    """Ensemble impact of one storm of the latest run (default: the named storm with most members)."""
    t = Tables(spark, root)
    name, m = _storm_and_map_level(t)
    return views.ensemble_impact(t.tracks, t.series, t.cells, t.exposure, storm_name or name, m)


def ensemble_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble statistics of every storm of the latest run."""
    t = Tables(spark, root)
    return views.ensemble_stats(t.tracks, t.series, t.exposure, t.cells)


def impact_by_map_cell(spark: SparkSession, root: str, storm_name: str | None = None) -> DataFrame:
    """One storm's latest impact merged onto coarser map cells."""
    t = Tables(spark, root)
    name, m = _storm_and_map_level(t)
    return views.impact_by_map_cell(t.tracks, t.series, t.cells, t.exposure, storm_name or name, m)


def export_impact(spark: SparkSession, root: str, storm_name: str | None = None,
                  warehouse: str | None = None) -> DataFrame:
    """Writes one storm's latest impact as CSV and GeoJSON lines; returns the rows read back from the CSV."""
    from stormgrid.plans.exports import EXPORT_SCHEMA, export_impact as _export
    t = Tables(spark, root)
    name, m = _storm_and_map_level(t)
    wh = Warehouse.at(spark, warehouse, "export_impact")
    _export(t, storm_name or name, m, wh.path("impact.csv"), wh.path("impact.geojson"))
    return sinks.read_csv_export(spark, wh.path("impact.csv"), EXPORT_SCHEMA)


def latest_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Every stored value of the latest run with position, country, exposure and track attributes."""
    t = Tables(spark, root)
    return views.latest_intensity(t.tracks, t.series, t.cells, t.exposure, t.regions, _level(t))


def refresh_latest_views(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Materialise the latest-run tracks and intensities; returns the stored intensities."""
    t = Tables(spark, root)
    wh = Warehouse.at(spark, warehouse, "latest_views")
    from stormgrid.plans.refresh import refresh_latest
    return refresh_latest(wh, t.tracks, t.series, t.cells, t.exposure, t.regions, _level(t))


def strike_probability(spark: SparkSession, root: str) -> DataFrame:
    """Share of members bringing gale per storm of the latest run and cell."""
    t = Tables(spark, root)
    return risk.strike_probability(t.tracks, t.series)


def max_wind_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Strongest member wind and mean member peak per storm and cell."""
    t = Tables(spark, root)
    return risk.max_wind_footprint(t.tracks, t.series)


def gale_onset(spark: SparkSession, root: str) -> DataFrame:
    """First time per storm and cell at which a tenth of members bring gale."""
    t = Tables(spark, root)
    return risk.gale_onset(t.tracks, t.series)


def forecast_revision(spark: SparkSession, root: str) -> DataFrame:
    """Strike-probability change from each storm's previous run to the latest."""
    t = Tables(spark, root)
    return risk.forecast_revision(t.tracks, t.series)


def top_exposed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Ten most exposed cells per storm of the latest run, weighted by strike probability."""
    t = Tables(spark, root)
    return risk.top_exposed_cells(t.tracks, t.series, t.exposure)


def cell_hit_history(spark: SparkSession, root: str) -> DataFrame:
    """Per cell over all runs: gale frequency, first and last run, strongest value."""
    t = Tables(spark, root)
    return risk.cell_hit_history(t.tracks, t.series)


def footprint_area_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per storm, run and time: cells and area under gale."""
    t = Tables(spark, root)
    return risk.footprint_area_timeline(t.tracks, t.series, t.cells)


def region_daily_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day of the latest run: peak wind, gale cells, their exposure."""
    t = Tables(spark, root)
    return risk.region_daily_peak(t.tracks, t.series, t.cells, t.exposure, t.regions, _level(t))


def exposure_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Exposure and cell counts per country, plus cells outside every country."""
    t = Tables(spark, root)
    return views.exposure_by_region(t.cells, t.exposure, t.regions, _level(t))


def country_exposure_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per storm of the latest run and country: expected exposure under gale."""
    t = Tables(spark, root)
    return risk.country_exposure_at_risk(t.tracks, t.series, t.cells, t.exposure, t.regions, _level(t))


def approx_storm_footprint_size(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct gale cells per storm and run."""
    return risk.approx_storm_footprint_size(Tables(spark, root).series)


def approx_wind_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate gale-wind percentiles per storm and run."""
    return risk.approx_wind_quantiles(Tables(spark, root).series)


def exposure_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per storm of the latest run and forecast time: cells under member gale and expected exposure."""
    t = Tables(spark, root)
    return risk.exposure_timeline(t.tracks, t.series, t.cells, t.exposure)


def coastal_gale_rows(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """Gale rows in cells near the coast."""
    t = Tables(spark, root)
    return risk.coastal_gale_rows(t.series, t.cells, max_km)


# ---------------------------------------------------------------- quality

def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    """Track keys stored under several ids, with the id to keep."""
    return quality.duplicate_loads(Tables(spark, root).tracks)


def members_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per stored run: storms, tracks, ids and complete ensembles."""
    return quality.members_per_run(Tables(spark, root).tracks)


def storm_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of the same storm name per code and season."""
    t = Tables(spark, root)
    return quality.storm_name_variants(t.tracks, t.raw_tracks)


# ---------------------------------------------------------------- streaming

def ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    """Incremental forecast job over landed runs; returns the stored series by track key."""
    from stormgrid.streaming.ingest import ingest_runs as _ingest
    return _ingest(spark, root)


def release_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Hand on each landed run once it is as complete as its sender announced; returns every storm's completeness."""
    from stormgrid.streaming.release import release_runs as _release
    from stormgrid.streaming.sources import stream_table
    return _release(stream_table(spark, root, "raw_tracks"), Tables(spark, root).manifests, Warehouse.at(spark, warehouse, "release"))


def landing_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed landing table without repeated rows."""
    from stormgrid.streaming.landing import landing_dedup_stream as _dedup
    return _dedup(spark, root)


def late_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Streamed audit of runs that landed after a newer run."""
    from stormgrid.streaming.landing import late_run_audit as _audit
    return _audit(spark, root)


def wind_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streamed hurricane-force alerts per storm run and cell."""
    from stormgrid.streaming.alerts import wind_alerts_stream as _alerts
    return _alerts(spark, root)
