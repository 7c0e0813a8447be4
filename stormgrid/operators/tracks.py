"""Forecast-track operators: cleaning, resampling, motion and per-run summaries.

A track is one member of one storm in one run, keyed by ``TRACK_KEY``.  Every
per-track step is a window or aggregate partitioned by the full track key, so
the work spreads over members and runs even when one storm code (an invest
code recycled all year) holds a large share of the rows.  A track has at most a
few dozen points, so every window partition is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.functions import codes, geo, grid
from stormgrid.schemas import TRACK_KEY

STEP_HOURS = 3
_US_PER_HOUR = 3_600_000_000
_MODEL_INPUTS = ["lon", "lat", "p_centre", "p_env", "rmw_km"]


def _not_nan(c):
    return c.isNotNull() & ~F.isnan(c)


def distinct_storms(raw: DataFrame) -> DataFrame:
    """Sorted distinct storm codes."""
    return raw.select("storm_id").distinct().orderBy("storm_id")


def subset_tracks(raw: DataFrame, **attributes) -> DataFrame:
    """Tracks whose attributes equal the given values; None selects rows without a value."""
    for name, value in attributes.items():
        raw = raw.where(F.col(name).eqNullSafe(F.lit(value)))
    return raw


def unique_points(raw: DataFrame) -> DataFrame:
    """One row per track key and time.

    Repeated rows collapse.  Two different rows at the same key and time (a
    copy that differs only in basin or category, say) keep the smallest model
    input tuple, which is deterministic.  The result is hash partitioned on the
    track key, so the later per-track windows need no further shuffle.
    """
    meta = ["storm_name", "basin", "category", "landed_at"]
    return (
        raw.repartition(*TRACK_KEY)
        .groupBy(*TRACK_KEY, "ts")
        .agg(
            F.min(F.struct(*[F.col(c) for c in _MODEL_INPUTS])).alias("_p"),
            *[F.min(c).alias(c) for c in meta],
        )
        .select(*TRACK_KEY, "ts", *[F.col(f"_p.{c}").alias(c) for c in _MODEL_INPUTS], *meta)
    )


def kept_points(raw: DataFrame, min_steps: int = 2) -> DataFrame:
    """Unique points of tracks with at least ``min_steps`` distinct times."""
    w = Window.partitionBy(*TRACK_KEY)
    pts = unique_points(raw)
    return pts.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") >= min_steps).drop("_n")


def _micros(ts):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def resample_tracks(raw: DataFrame, step_hours: int = STEP_HOURS) -> DataFrame:
    """Interpolate tracks to equal steps anchored at each track's first time.

    Each segment [t_i, t_i+1) emits the grid times it holds; the last point is
    kept when it falls on the grid.  Position, pressures and radius are linear
    in time; longitude moves the short way round and is wrapped to [-180, 180).
    """
    step = step_hours * _US_PER_HOUR
    pts = kept_points(raw)
    w = Window.partitionBy(*TRACK_KEY).orderBy("ts")
    seg = (
        pts.withColumn("_t", _micros(F.col("ts")))
        .withColumn("_t0", F.min("_t").over(Window.partitionBy(*TRACK_KEY)))
        .select(
            *TRACK_KEY, "_t", "_t0",
            *[F.col(c) for c in _MODEL_INPUTS],
            F.lead("_t").over(w).alias("_t1"),
            *[F.lead(c).over(w).alias(f"_{c}1") for c in _MODEL_INPUTS],
        )
    )
    # Grid steps k with t0 + k*step in [t, t1); the last point has no t1.
    k_lo = F.ceil((F.col("_t") - F.col("_t0")) / F.lit(float(step))).cast("long")
    k_hi = F.when(
        F.col("_t1").isNotNull(),
        F.ceil((F.col("_t1") - F.col("_t0")) / F.lit(float(step))).cast("long") - 1,
    ).otherwise(
        F.when(F.pmod(F.col("_t") - F.col("_t0"), F.lit(step)) == 0, k_lo).otherwise(k_lo - 1)
    )
    exploded = seg.where(k_lo <= k_hi).withColumn("_k", F.explode(F.sequence(k_lo, k_hi)))
    tg = F.col("_t0") + F.col("_k") * F.lit(step)
    wgt = F.when(F.col("_t1").isNotNull(), (tg - F.col("_t")) / (F.col("_t1") - F.col("_t")).cast("double")) \
        .otherwise(F.lit(0.0))

    def blend(c):
        nxt = F.when(F.col("_t1").isNotNull(), F.col(f"_{c}1")).otherwise(F.col(c))
        return (F.lit(1.0) - wgt) * F.col(c) + wgt * nxt

    lon_next = F.when(F.col("_t1").isNotNull(), F.col("_lon1")).otherwise(F.col("lon"))
    lon = geo.wrap_lon(F.col("lon") + wgt * geo.short_dlon(lon_next - F.col("lon")))
    return exploded.select(
        *TRACK_KEY,
        F.timestamp_add("MICROSECOND", tg, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        lon.alias("lon"),
        blend("lat").alias("lat"),
        blend("p_centre").alias("p_centre"),
        blend("p_env").alias("p_env"),
        blend("rmw_km").alias("rmw_km"),
    )


def track_motion(points: DataFrame) -> DataFrame:
    """Forward speed (m/s), heading (deg) and pressure tendency (hPa/h) per point.

    Each point uses the pair (previous, this); the first point of a track uses
    (this, next).  ``points`` holds one row per track key and time.
    """
    w = Window.partitionBy(*TRACK_KEY).orderBy("ts")
    prev_ts, next_ts = F.lag("ts").over(w), F.lead("ts").over(w)
    prev_lon, next_lon = F.lag("lon").over(w), F.lead("lon").over(w)
    prev_lat, next_lat = F.lag("lat").over(w), F.lead("lat").over(w)
    prev_p, next_p = F.lag("p_centre").over(w), F.lead("p_centre").over(w)
    first = F.col("_pts").isNull()
    pairs = points.withColumn("_pts", prev_ts).select(
        "*",
        F.when(first, F.col("ts")).otherwise(F.col("_pts")).alias("_ta"),
        F.when(first, next_ts).otherwise(F.col("ts")).alias("_tb"),
        F.when(first, F.col("lon")).otherwise(prev_lon).alias("_xa"),
        F.when(first, next_lon).otherwise(F.col("lon")).alias("_xb"),
        F.when(first, F.col("lat")).otherwise(prev_lat).alias("_ya"),
        F.when(first, next_lat).otherwise(F.col("lat")).alias("_yb"),
        F.when(first, F.col("p_centre")).otherwise(prev_p).alias("_pa"),
        F.when(first, next_p).otherwise(F.col("p_centre")).alias("_pb"),
    )
    secs = codes.seconds_between(F.col("_ta"), F.col("_tb"))
    dist_m = geo.haversine_km(F.col("_ya"), F.col("_xa"), F.col("_yb"), F.col("_xb")) * F.lit(1000.0)
    same = (F.col("_xa") == F.col("_xb")) & (F.col("_ya") == F.col("_yb"))
    ok = secs > 0
    return pairs.select(
        *[c for c in points.columns],
        F.when(ok, dist_m / F.when(ok, secs)).alias("vt"),
        F.when(~same & ok, geo.bearing_deg(F.col("_ya"), F.col("_xa"), F.col("_yb"), F.col("_xb"))).alias("heading"),
        F.when(ok, (F.col("_pb") - F.col("_pa")) / F.when(ok, secs / F.lit(3600.0))).alias("dpdt"),
    )


def landed_motion(raw: DataFrame) -> DataFrame:
    """Motion at every landed point of every kept track."""
    return track_motion(kept_points(raw)).select(*TRACK_KEY, "ts", "vt", "heading", "dpdt")


def track_lines(raw: DataFrame) -> DataFrame:
    """One time-ordered array of distinct (ts, lon, lat) per track key."""
    return (
        raw.groupBy(*TRACK_KEY)
        .agg(F.array_sort(F.collect_set(F.struct("ts", "lon", "lat"))).alias("points"))
        .withColumn("n_points", F.size("points"))
    )


def _members(pts: DataFrame, max_member: int = 50) -> DataFrame:
    return pts.where(F.col("is_ensemble") & (F.col("ensemble_no") >= 1) & (F.col("ensemble_no") <= max_member))


def track_spread(raw: DataFrame, max_member: int = 50) -> DataFrame:
    """Member distance from the deterministic forecast position per storm, run and time."""
    pts = unique_points(raw)
    ref = pts.where((F.col("ensemble_no") == 0) & (F.col("is_ensemble") == F.lit(False))).select(
        "basetime", "storm_id", "ts", F.col("lon").alias("_rlon"), F.col("lat").alias("_rlat"))
    mem = _members(pts, max_member).select("basetime", "storm_id", "ts", "lon", "lat")
    joined = mem.join(ref, ["basetime", "storm_id", "ts"], "inner")
    dist = geo.haversine_km(F.col("lat"), F.col("lon"), F.col("_rlat"), F.col("_rlon"))
    return (
        joined.withColumn("_d", dist)
        .groupBy("basetime", "storm_id", "ts")
        .agg(F.count(F.lit(1)).alias("n_members"), F.avg("_d").alias("mean_km"), F.max("_d").alias("max_km"))
        .select("basetime", "storm_id", "ts", codes.hours_between(F.col("basetime"), F.col("ts")).alias("lead_hours"),
                "n_members", "mean_km", "max_km")
    )


def ensemble_mean_track(raw: DataFrame, max_member: int = 50) -> DataFrame:
    """Ensemble-mean position and pressure per storm, run and forecast time.

    Longitude is a circular mean, so a storm crossing the antimeridian keeps a
    sensible mean.
    """
    mem = _members(unique_points(raw), max_member)
    rad = F.radians("lon")
    p = F.when(_not_nan(F.col("p_centre")), F.col("p_centre"))
    return (
        mem.groupBy("basetime", "storm_id", "ts")
        .agg(
            F.avg(F.sin(rad)).alias("_s"),
            F.avg(F.cos(rad)).alias("_c"),
            F.avg("lat").alias("lat"),
            F.avg(p).alias("p_centre"),
            F.count(F.lit(1)).alias("n_members"),
        )
        .select("basetime", "storm_id", "ts", F.degrees(F.atan2("_s", "_c")).alias("lon"), "lat", "p_centre",
                "n_members")
    )


def storm_catalog(raw: DataFrame, max_member: int = 50) -> DataFrame:
    """One summary row per landed storm and run."""
    member = F.col("is_ensemble") & (F.col("ensemble_no") >= 1) & (F.col("ensemble_no") <= max_member)
    p = F.when(_not_nan(F.col("p_centre")), F.col("p_centre"))
    return raw.groupBy("basetime", "storm_id").agg(
        F.count_distinct(F.struct("ensemble_no", "is_ensemble")).alias("n_tracks"),
        F.count_distinct(F.when(member, F.col("ensemble_no"))).alias("n_members"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(p).alias("min_p_centre"),
        F.min("landed_at").alias("landed_at"),
    )


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Every landed row with the first rule it fails, or null when usable.

    Exact copies after the first are 'duplicate'; then 'no_position',
    'before_run', 'no_member_flag', 'no_model_input' and 'single_step'.
    """
    cols = raw.columns
    dup = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1))) > 1
    n_ts = F.size(F.collect_set("ts").over(Window.partitionBy(*TRACK_KEY)))
    lon, lat = F.col("lon"), F.col("lat")
    no_pos = (~_not_nan(lon)) | (~_not_nan(lat)) | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)

    def bad_input(c):
        x = F.col(c)
        return (~_not_nan(x)) | (x <= 0)

    reason = (
        F.when(F.col("_dup"), F.lit("duplicate"))
        .when(no_pos, F.lit("no_position"))
        .when(F.col("ts") < F.col("basetime"), F.lit("before_run"))
        .when(F.col("is_ensemble").isNull(), F.lit("no_member_flag"))
        .when(bad_input("p_centre") | bad_input("p_env") | bad_input("rmw_km"), F.lit("no_model_input"))
        .when(F.col("_nts") < 2, F.lit("single_step"))
    )
    return (
        raw.withColumn("_dup", dup)
        .withColumn("_nts", n_ts)
        .select(*TRACK_KEY, "ts", "lon", "lat", "p_centre", "p_env", "rmw_km",
                "storm_name", "basin", "category", "landed_at", reason.alias("reason"))
    )


QUARANTINE_COLUMNS = [*TRACK_KEY, "ts", "lon", "lat", "p_centre", "p_env", "rmw_km", "reason"]


def points_to_cells(raw: DataFrame, cells: DataFrame, level: int) -> DataFrame:
    """Tag each distinct landed row with the id of the level-``level`` cell holding it."""
    pts = raw.distinct().select(
        *TRACK_KEY, "ts", "lon", "lat",
        grid.point_to_cell(F.col("lon"), F.col("lat"), F.lit(level)).alias("cell_id"),
    )
    known = cells.select("cell_id").where(F.col("cell_id").isNotNull()).distinct().withColumn("in_grid", F.lit(True))
    return pts.join(known, "cell_id", "left").select(
        *TRACK_KEY, "ts", "lon", "lat", "cell_id", F.coalesce(F.col("in_grid"), F.lit(False)).alias("in_grid"))
