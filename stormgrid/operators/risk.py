"""Risk summaries of the stored wind series.

All aggregates group on keys that include the cell, so a storm code that
holds a large share of the series still spreads over many tasks, and Spark's
partial aggregation combines rows before every shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.functions import codes, grid
from stormgrid.operators import regions as reg
from stormgrid.operators.views import (
    N_MEMBERS,
    _ts_lit,
    cell_exposure,
    latest_basetime,
    run_members,
    run_series,
)
from stormgrid.operators.wind import GALE_MS, gale_filter

def _gale_member_rows(tracks: DataFrame, series: DataFrame, run: _dt.datetime | None, threshold: float,
                      n: int) -> DataFrame:
    members = run_members(tracks, run, n).select("track_id", "storm_id", "ensemble_no")
    s = run_series(series, run, 1).where(gale_filter(F.col("value"), threshold)).drop("storm_id")
    return s.join(members, "track_id")


def strike_probability(tracks: DataFrame, series: DataFrame, threshold: float = GALE_MS,
                       n: int = N_MEMBERS, run: _dt.datetime | None = None) -> DataFrame:
    """Per storm of a run (default the latest) and cell: share of members above the threshold."""
    run = latest_basetime(tracks) if run is None else run
    hits = _gale_member_rows(tracks, series, run, threshold, n).select("storm_id", "cell_id", "ensemble_no").distinct()
    return (
        hits.groupBy("storm_id", "cell_id").agg(F.count(F.lit(1)).alias("n_members"))
        .withColumn("probability", F.col("n_members") / F.lit(float(n)))
    )


def gale_onset(tracks: DataFrame, series: DataFrame, threshold: float = GALE_MS, share: float = 0.1,
               n: int = N_MEMBERS) -> DataFrame:
    """First forecast time per storm and cell at which at least share*n members exceed the threshold."""
    run = latest_basetime(tracks)
    per_ts = (
        _gale_member_rows(tracks, series, run, threshold, n)
        .select("storm_id", "cell_id", "ts", "ensemble_no").distinct()
        .groupBy("storm_id", "cell_id", "ts").agg(F.count(F.lit(1)).alias("n_members"))
        .where(F.col("n_members") >= F.lit(share * n))
    )
    first = per_ts.groupBy("storm_id", "cell_id").agg(F.min(F.struct("ts", "n_members")).alias("_f"))
    return first.select(
        "storm_id", "cell_id", F.col("_f.ts").alias("onset_ts"),
        codes.hours_between(_ts_lit(run), F.col("_f.ts")).alias("lead_hours"),
        F.col("_f.n_members").alias("n_members"),
    )


def max_wind_footprint(tracks: DataFrame, series: DataFrame, n: int = N_MEMBERS) -> DataFrame:
    """Per storm and cell of the latest run: strongest member wind and mean of member peaks."""
    run = latest_basetime(tracks)
    members = run_members(tracks, run, n).select("track_id", "storm_id", "ensemble_no")
    s = run_series(series, run, 1).where(F.col("value").isNotNull() & ~F.isnan("value")).drop("storm_id")
    peaks = s.join(members, "track_id").groupBy("storm_id", "cell_id", "ensemble_no").agg(F.max("value").alias("peak"))
    return peaks.groupBy("storm_id", "cell_id").agg(
        F.max("peak").alias("max_wind"), F.avg("peak").alias("mean_peak"), F.count(F.lit(1)).alias("n_members"))


def forecast_revision(tracks: DataFrame, series: DataFrame, threshold: float = GALE_MS,
                      n: int = N_MEMBERS) -> DataFrame:
    """Change of each storm's strike probability per cell from its previous run to the latest."""
    latest = latest_basetime(tracks)
    storms = tracks.where(F.col("basetime") == _ts_lit(latest)).select("storm_id").distinct()
    prev = (
        tracks.where(F.col("basetime") < _ts_lit(latest)).join(storms, "storm_id", "left_semi")
        .groupBy("storm_id").agg(F.max("basetime").alias("previous_basetime"))
    )
    member = F.col("is_ensemble") & (F.col("ensemble_no") <= n)
    cur_members = tracks.where((F.col("basetime") == _ts_lit(latest)) & member).join(prev, "storm_id", "left_semi") \
        .select("track_id", "storm_id", "ensemble_no", F.lit(True).alias("_is_latest"))
    prev_runs = prev.select(F.col("storm_id").alias("_ps"), F.col("previous_basetime").alias("_pb"))
    old_members = (
        tracks.where(member)
        .join(prev_runs, (F.col("storm_id") == F.col("_ps")) & (F.col("basetime") == F.col("_pb")))
        .select("track_id", "storm_id", "ensemble_no", F.lit(False).alias("_is_latest"))
    )
    members = cur_members.unionByName(old_members)
    # The runs involved are the latest plus one earlier run per storm: a short literal list
    # that prunes the series scan to those runs.
    runs = [latest] + [r["previous_basetime"] for r in prev.select("previous_basetime").distinct().collect()]
    s = series.where(F.col("basetime").isin([_ts_lit(r) for r in runs if r is not None])) \
        .where((F.col("type_id") == 1) & gale_filter(F.col("value"), threshold)) \
        .select("track_id", "cell_id").join(members, "track_id")
    hits = s.select("storm_id", "cell_id", "_is_latest", "ensemble_no").distinct()
    counts = hits.groupBy("storm_id", "cell_id").agg(
        F.count(F.when(F.col("_is_latest"), F.lit(1))).alias("_nl"),
        F.count(F.when(~F.col("_is_latest"), F.lit(1))).alias("_np"),
    )
    return counts.join(prev, "storm_id").select(
        "storm_id", "cell_id", "previous_basetime",
        (F.col("_nl") / F.lit(float(n))).alias("p_latest"),
        (F.col("_np") / F.lit(float(n))).alias("p_previous"),
    ).withColumn("delta", F.col("p_latest") - F.col("p_previous"))


def top_exposed_cells(tracks: DataFrame, series: DataFrame, exposure: DataFrame, k: int = 10,
                      threshold: float = GALE_MS, n: int = N_MEMBERS) -> DataFrame:
    """Per storm of the latest run, the k cells with the largest probability-weighted exposure.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a storm with very many cells ships only k rows per task.
    """
    prob = strike_probability(tracks, series, threshold, n)
    exp = cell_exposure(exposure).where(F.col("n_values") > 0).select("cell_id", "exposure")
    scored = prob.join(exp, "cell_id").withColumn("expected", F.col("probability") * F.col("exposure"))
    w = Window.partitionBy("storm_id").orderBy(F.col("expected").desc(), F.col("cell_id").asc())
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "storm_id", "cell_id", "probability", "exposure", "expected", "rank")


def country_exposure_at_risk(tracks: DataFrame, series: DataFrame, cells: DataFrame, exposure: DataFrame,
                             regions: DataFrame, level: int, threshold: float = GALE_MS,
                             n: int = N_MEMBERS) -> DataFrame:
    """Per storm of the latest run and country: expected exposure under gale and highest probability."""
    prob = strike_probability(tracks, series, threshold, n).join(
        cells.select("cell_id"), "cell_id", "left_semi")
    exp = cell_exposure(exposure).select("cell_id", "exposure")
    region = reg.cell_region(regions, level)
    rows = (
        prob.join(region, "cell_id")
        .join(exp, "cell_id", "left")
        .withColumn("exposure", F.coalesce("exposure", F.lit(0.0)))
        .where(F.col("probability") > 0)
    )
    agg = rows.groupBy("storm_id", "region_key").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.max("probability").alias("max_probability"),
        F.sum(F.col("probability") * F.col("exposure")).alias("expected_exposure"),
    )
    return agg.join(regions.select("region_key", "iso_a3"), "region_key").select(
        "storm_id", "region_key", "iso_a3", "n_cells", "max_probability", "expected_exposure")


def _known_gale(series: DataFrame, tracks: DataFrame, threshold: float) -> DataFrame:
    """Gale rows of type 1 whose track is stored, with the track's run and storm."""
    t = tracks.select("track_id", F.col("basetime").alias("_run"), F.col("storm_id").alias("_storm"))
    return series.where((F.col("type_id") == 1) & gale_filter(F.col("value"), threshold)).join(t, "track_id")


def cell_hit_history(tracks: DataFrame, series: DataFrame, threshold: float = GALE_MS, archive: DataFrame | None = None) -> DataFrame:
    """Per cell over all stored runs: how often and when gale-force wind was forecast, and the peak.

    ``archive`` adds the runs whose series ``plans.archive`` has replaced by summaries.
    """
    rows = _known_gale(series, tracks, threshold).select("cell_id", "_run", "_storm", "value")
    if archive is not None:
        rows = rows.union(archive.select("cell_id", "basetime", "storm_id", "max_value"))
    per_storm_run = rows.groupBy("cell_id", "_run", "_storm").agg(F.max("value").alias("_max"))
    return per_storm_run.groupBy("cell_id").agg(
        F.count_distinct("_run").alias("n_runs"),
        F.count(F.lit(1)).alias("n_storm_runs"),
        F.min("_run").alias("first_run"),
        F.max("_run").alias("last_run"),
        F.max("_max").alias("max_value"),
    )


def footprint_area_timeline(tracks: DataFrame, series: DataFrame, cells: DataFrame,
                            threshold: float = GALE_MS) -> DataFrame:
    """Per storm, run and forecast time: cells and area under gale-force wind."""
    rows = _known_gale(series, tracks, threshold).join(cells.select("cell_id"), "cell_id", "left_semi")
    distinct = rows.select(F.col("_run").alias("basetime"), F.col("_storm").alias("storm_id"), "ts", "cell_id") \
        .distinct()
    lvl = grid.cell_level(F.col("cell_id"))
    area = F.pow(grid.cell_size(lvl) * F.lit(111.2), 2) * F.cos(F.radians(grid.centre_lat(F.col("cell_id"))))
    return distinct.groupBy("basetime", "storm_id", "ts").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum(area).alias("area_km2"))


def region_daily_peak(tracks: DataFrame, series: DataFrame, cells: DataFrame, exposure: DataFrame,
                      regions: DataFrame, level: int, threshold: float = GALE_MS) -> DataFrame:
    """For the latest run, per country and UTC day: peak wind, gale cells and their exposure."""
    run = latest_basetime(tracks)
    run_tracks = tracks.where(F.col("basetime") == _ts_lit(run)).select("track_id")
    rows = (
        run_series(series, run, 1).where(gale_filter(F.col("value"), threshold))
        .join(run_tracks, "track_id", "left_semi")
        .join(cells.select("cell_id"), "cell_id", "left_semi")
        .join(reg.cell_region(regions, level), "cell_id")
        .withColumn("day", F.to_date("ts"))
    )
    per_cell = rows.groupBy("region_key", "day", "cell_id").agg(F.max("value").alias("_max"))
    exp = cell_exposure(exposure).select("cell_id", F.when(F.col("n_values") > 0, F.col("exposure")).alias("_exp"))
    agg = per_cell.join(exp, "cell_id", "left").groupBy("region_key", "day").agg(
        F.max("_max").alias("max_wind"), F.count(F.lit(1)).alias("n_cells"), F.sum("_exp").alias("exposure"))
    return agg.join(regions.select("region_key", "iso_a3"), "region_key").select(
        "region_key", "iso_a3", "day", "max_wind", "n_cells", "exposure")


def _gale_type1(series: DataFrame, threshold: float = GALE_MS) -> DataFrame:
    return series.where((F.col("type_id") == 1) & gale_filter(F.col("value"), threshold))


def approx_storm_footprint_size(series: DataFrame, threshold: float = GALE_MS, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct gale cells per storm and run (HyperLogLog++), with the exact row count."""
    return _gale_type1(series, threshold).groupBy("basetime", "storm_id").agg(
        F.approx_count_distinct("cell_id", rsd).cast("double").alias("n_cells"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_wind_quantiles(series: DataFrame, threshold: float = GALE_MS, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gale wind per storm and run."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return _gale_type1(series, threshold).groupBy("basetime", "storm_id").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")).select(
        "basetime", "storm_id", "n_values",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def coastal_gale_rows(series: DataFrame, cells: DataFrame, max_km: float = 50.0,
                      threshold: float = GALE_MS) -> DataFrame:
    """Gale rows in cells at most ``max_km`` from the coast, with that distance."""
    coast = cells.where(F.col("dist_coast").isNotNull() & (F.col("dist_coast") <= max_km)).select(
        "cell_id", "dist_coast")
    return _gale_type1(series, threshold).join(coast, "cell_id").select(
        "cell_id", "track_id", "value", "ts", "basetime", "storm_id", "dist_coast")


def exposure_timeline(tracks: DataFrame, series: DataFrame, cells: DataFrame, exposure: DataFrame,
                      threshold: float = GALE_MS, n: int = N_MEMBERS) -> DataFrame:
    """Per storm of the latest run and forecast time: when the exposure is hit.

    At each time a cell's share is the fraction of the n members with wind
    above the threshold there; expected_exposure sums share times the cell's
    exposure (0 when it has none).  Grouping keys include the cell until the
    last step, so a storm with a very large footprint still spreads over tasks.
    """
    run = latest_basetime(tracks)
    shares = (
        _gale_member_rows(tracks, series, run, threshold, n)
        .join(cells.select("cell_id"), "cell_id", "left_semi")
        .select("storm_id", "ts", "cell_id", "ensemble_no").distinct()
        .groupBy("storm_id", "ts", "cell_id").agg((F.count(F.lit(1)) / F.lit(float(n))).alias("share"))
    )
    exp = cell_exposure(exposure).select("cell_id", "exposure")
    rows = shares.join(exp, "cell_id", "left").withColumn("exposure", F.coalesce("exposure", F.lit(0.0)))
    return rows.groupBy("storm_id", "ts").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.max("share").alias("max_share"),
        F.sum(F.col("share") * F.col("exposure")).alias("expected_exposure"),
    ).select("storm_id", "ts", codes.hours_between(_ts_lit(run), F.col("ts")).alias("lead_hours"),
             "n_cells", "max_share", "expected_exposure")
