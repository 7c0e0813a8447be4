"""Scoring past forecasts against the positions that later runs analysed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormgrid.functions import codes, geo
from stormgrid.operators.views import N_MEMBERS
from stormgrid.operators.wind import DEFAULT_TILE_DEG, near_cells
from stormgrid.schemas import TRACK_KEY

STEP_HOURS, LAST_HOURS = 12, 240


def member_track_errors(raw: DataFrame, analyses: DataFrame) -> DataFrame:
    """Distance of each forecast point from the storm's position as analysed at that time.

    Storm codes are recycled: an analysis counts only if its storm was already there at the forecast's
    run time.  Points without an analysis give no row; repeated rows count once.
    """
    points = raw.select(*TRACK_KEY, "ts", "lon", "lat").distinct()
    found = analyses.select(
        "storm_id", F.col("basetime").alias("ts"), "first_basetime", F.col("lon").alias("_lon"), F.col("lat").alias("_lat")).distinct()
    same_storm = (F.col("ts") > F.col("basetime")) & (F.col("first_basetime") <= F.col("basetime"))
    return points.join(found, ["storm_id", "ts"]).where(same_storm).select(
        *TRACK_KEY, "ts", "lon", "lat", codes.hours_between("basetime", "ts").alias("lead_hours"),
        geo.haversine_km("lat", "lon", "_lat", "_lon").alias("error_km"))


def errors_by_lead_time(errors: DataFrame) -> DataFrame:
    """Mean error and number of forecast points per lead time."""
    return errors.groupBy("lead_hours").agg(F.avg("error_km").alias("mean_km"), F.count(F.lit(1)).alias("n_points"))


def forecast_cells(raw: DataFrame, analyses: DataFrame, cells: DataFrame, max_km: float = 120.0,
                   tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """Per forecast (run and storm) and cell: who reaches the cell at any 12th hour of the forecast.

    ``members`` has bit k set if member k does; ``arrival`` is the time of the first analysis that does, or
    null.  A position reaches the cells with their centre within ``max_km``.  Other cells are left out.
    """
    forecasts = raw.select("basetime", "storm_id").distinct()
    lead = codes.hours_between("basetime", "ts")
    member = F.col("is_ensemble") & F.col("ensemble_no").between(1, 50) & (lead > 0) & (lead <= LAST_HOURS) & (lead % STEP_HOURS == 0)
    struck = raw.where(member).select(
        "basetime", "storm_id", "lon", "lat", F.expr("shiftleft(1L, ensemble_no)").alias("members"), F.lit(None).cast("timestamp_ntz").alias("arrival"))
    hours = F.explode(F.sequence(F.lit(STEP_HOURS), F.lit(LAST_HOURS), F.lit(STEP_HOURS))).alias("lead")
    seen = analyses.distinct().select(F.col("basetime").alias("arrival"), "storm_id", "first_basetime", "lon", "lat", hours)
    seen = seen.withColumn("basetime", F.expr("timestampadd(HOUR, -lead, arrival)")).where("first_basetime <= basetime")
    came = seen.join(forecasts, ["basetime", "storm_id"], "left_semi").select(
        "basetime", "storm_id", "lon", "lat", F.lit(0).cast("long").alias("members"), "arrival")
    both = [F.bit_or("members").alias("members"), F.min("arrival").alias("arrival")]
    places = struck.unionByName(came).groupBy("basetime", "storm_id", "lon", "lat").agg(*both)
    return near_cells(places, cells, max_km, tile_deg).groupBy("basetime", "storm_id", "cell_id").agg(*both)


def analysed_forecasts(raw: DataFrame, until: _dt.datetime | None) -> DataFrame:
    """The landed tracks whose whole forecast span had passed at ``until``."""
    return raw.where(F.col("basetime") + F.expr(f"interval {LAST_HOURS} hours") <= codes.ntz_literal(until))


def strikes_and_hits(reached: DataFrame) -> DataFrame:
    """Per row of ``forecast_cells``: how many members strike the cell, and whether the storm came."""
    return reached.select(
        "basetime", "storm_id", "cell_id", F.bit_count("members").cast("int").alias("n_members"), F.col("arrival").isNotNull().alias("hit"))


def strike_reliability(pairs: DataFrame) -> DataFrame:
    """Of the cells that so many members put in a storm's path, how many it passed."""
    return pairs.groupBy("n_members").agg(F.count(F.lit(1)).alias("n_cells"), F.count_if("hit").alias("n_hits")) \
        .withColumn("hit_share", F.col("n_hits") / F.col("n_cells"))


def strike_calibration(reliability: DataFrame) -> DataFrame:
    """For 1 to 50 members that agree: the ``probability`` that the storm really comes.

    It is the curve that never falls as members are added and is nearest to the observed shares, by least
    squares weighted with the number of cells.  At each number of members that curve is the largest, over all
    starts up to there, of the smallest mean share from the start to any end from there on.  Numbers of
    members never seen take the value of the next smaller one seen, or else of the smallest.
    """
    upto = Window.orderBy("n_members").rowsBetween(Window.unboundedPreceding, 0)  # at most 50 rows
    sums = reliability.where("n_members > 0").select("n_members", F.sum("n_cells").over(upto).alias("cells"), F.sum("n_hits").over(upto).alias("hits"))
    seen = sums.agg(F.array_sort(F.collect_list(F.struct("n_members", "cells", "hits"))).alias("seen"))
    every = seen.select("seen", F.explode(F.sequence(F.lit(1), F.lit(N_MEMBERS))).alias("n_members"))
    at = F.greatest(F.lit(1), F.size(F.filter("seen", lambda s: s["n_members"] <= F.col("n_members"))))

    def mean_share(start: Column, end: Column) -> Column:
        before = lambda field: F.when(start > 1, F.get("seen", start - 2)[field]).otherwise(0)
        last = F.get("seen", end - 1)
        return (last["hits"] - before("hits")) / (last["cells"] - before("cells"))

    curve = F.array_max(F.transform(F.sequence(F.lit(1), at), lambda start: F.array_min(
        F.transform(F.sequence(at, F.size("seen")), lambda end: mean_share(start, end)))))
    return every.select("n_members", F.when(F.size("seen") > 0, curve).alias("probability"))


def calibrated_strikes(reached: DataFrame, calibration: DataFrame) -> DataFrame:
    """Strike probability per forecast and cell, as members agree and as such forecasts came true."""
    struck = strikes_and_hits(reached).where("n_members > 0")
    return struck.join(calibration, "n_members").select(
        "storm_id", "cell_id", "n_members", (F.col("n_members") / N_MEMBERS).alias("raw_probability"), "probability")


def trigger_backtest(reached: DataFrame, cell_regions: DataFrame) -> DataFrame:
    """Per country and number of members that must agree: right alarms, false alarms, misses and warning time.

    A member counts for a country if it strikes any of its cells.
    """
    own = reached.join(cell_regions.where("region_key is not null"), "cell_id").groupBy("basetime", "storm_id", "region_key").agg(
        F.bit_or("members").alias("members"), F.min("arrival").alias("arrival"))
    pairs = own.select("region_key", F.bit_count("members").alias("n"), codes.hours_between("basetime", "arrival").alias("lead"))
    counts = pairs.groupBy("region_key", "n").agg(F.count(F.lit(1)).alias("pairs"), F.count("lead").alias("came"), F.sum("lead").alias("hours"))
    levels = counts.withColumn("min_members", F.explode(F.sequence(F.lit(1), F.lit(N_MEMBERS))))
    alarm = F.col("n") >= F.col("min_members")
    total = lambda value, when: F.sum(F.when(when, value).otherwise(0))
    return levels.groupBy("region_key", "min_members").agg(
        total(F.col("came"), alarm).alias("n_hits"), total(F.col("pairs") - F.col("came"), alarm).alias("n_false"),
        total(F.col("came"), ~alarm).alias("n_missed"), F.try_divide(F.sum(F.when(alarm, F.col("hours"))), total(F.col("came"), alarm)).alias("mean_lead_hours"))
