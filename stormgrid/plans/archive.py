"""Keeping the series table small: old runs keep one summary row per storm, run and cell.

The order of steps makes a stop harmless.  Summaries are added first, then the rows that stay are stored
apart, then the runs to rewrite are listed, and only then is the series table touched.  The next call first
finishes listed runs.  A summary stored twice counts once, as its parts are merged whenever it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.functions.codes import ntz_literal
from stormgrid.operators.footprints import STORM_RUN, storm_run_cells
from stormgrid.operators.views import latest_basetime
from stormgrid.plans.store import Warehouse, replace_runs

SUMMARY = ("basetime timestamp_ntz, storm_id string, cell_id bigint, members bigint, max_value double, "
           "first_ts timestamp_ntz, last_ts timestamp_ntz")
WIND_TYPE = 1


def read_archive(wh: Warehouse) -> DataFrame:
    """All summaries: the members that brought gale-force wind, the strongest value, and the first and last time."""
    if wh.exists("series_archive"):
        parts = wh.spark.read.schema(SUMMARY).parquet(wh.path("series_archive"))
    else:
        parts = wh.spark.createDataFrame([], SUMMARY)
    merged = parts.groupBy(*STORM_RUN, "cell_id").agg(
        F.bit_or("members").alias("members"), F.max("max_value").alias("max_value"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return merged.select(
        *STORM_RUN, "cell_id", F.bit_count("members").cast("long").alias("n_members"), "max_value", "first_ts", "last_ts", "members")


def finish_removal(wh: Warehouse) -> None:
    """Rewrite the listed runs with the rows that stay, and empty the list."""
    if not wh.exists("archive_pending"):
        return
    runs = [r[0] for r in wh.spark.read.parquet(wh.path("archive_pending")).collect()]
    if runs:
        replace_runs(wh, "series", wh.spark.read.parquet(wh.path("archive_rest")), sorted(runs))
        wh.write("archive_pending", wh.spark.createDataFrame([], "basetime timestamp_ntz"))


def archive_runs(wh: Warehouse, age_days: int = 90) -> DataFrame:
    """Archive the wind values of runs more than ``age_days`` older than the newest, and return the archive.

    Series of other types stay, and so do wind values of unknown tracks.  Only runs with wind values to
    remove are rewritten, so a second call changes nothing.
    """
    finish_removal(wh)
    tracks, series = wh.read("tracks"), wh.read("series")
    newest = ntz_literal(latest_basetime(tracks))
    old = tracks.where(F.col("basetime") + F.expr(f"interval {age_days} days") < newest)
    ids = old.select("track_id").distinct()
    leaving = series.where(F.col("type_id") == WIND_TYPE).join(ids, "track_id", "left_semi")
    runs = leaving.select("basetime").distinct().collect()
    if runs:
        storm_run_cells(old, leaving).write.mode("append").parquet(wh.path("series_archive"))
        touched = series.where(F.col("basetime").isin([ntz_literal(r[0]) for r in runs]))
        stays = (F.col("type_id") != WIND_TYPE) | F.col("is_old").isNull()
        wh.write("archive_rest", touched.join(ids.withColumn("is_old", F.lit(True)), "track_id", "left").where(stays).select(series.columns))
        wh.write("archive_pending", wh.spark.createDataFrame(runs, "basetime timestamp_ntz"))
        finish_removal(wh)
    return read_archive(wh)
