"""Repairing stored tracks and series after reruns and failed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions import grid
from stormgrid.operators.wind import GALE_MS
from stormgrid.plans.store import SERIES_PARTITIONS, Warehouse
from stormgrid.schemas import TRACK_KEY
from stormgrid.session import cut_lineage

SERIES_KEY = ["cell_id", "track_id", "type_id", "ts"]
WIND_TYPE = 1


def kept_tracks(tracks: DataFrame) -> DataFrame:
    """Every stored track with ``kept_id``, the smallest id of its track key; a null member flag is a value."""
    return tracks.withColumn("kept_id", F.min("track_id").over(Window.partitionBy(*TRACK_KEY)))


def judge_series(series: DataFrame, tracks: DataFrame, cells: DataFrame, series_types: DataFrame) -> DataFrame:
    """Series rows moved to their kept track, with the ``reason`` to remove each, or null.

    ``tracks`` comes from ``kept_tracks``.  Run and storm are those of the track.  Of the sound rows of one
    cell, track, type and time, that with the largest value stays and the others are copies.
    """
    ids = tracks.select("track_id", "kept_id", F.col("basetime").alias("run"), F.col("storm_id").alias("storm")).dropDuplicates(["track_id"])
    known = lambda df, key, flag: df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    rows = series.join(ids, "track_id", "left").join(known(cells, "cell_id", "in_cells"), "cell_id", "left") \
        .join(known(series_types, "type_id", "in_types"), "type_id", "left")
    value = F.col("value")
    reason = (
        F.when(F.col("kept_id").isNull(), "unknown_track").when(F.col("in_cells").isNull(), "unknown_cell")
        .when(F.col("in_types").isNull(), "unknown_type").when(value.isNull() | F.isnan(value), "no_value")
        .when((F.col("type_id") == WIND_TYPE) & (value <= GALE_MS), "below_gale")
    )
    moved = rows.withColumn("reason", reason).select(
        "cell_id", F.coalesce("kept_id", "track_id").alias("track_id"), "type_id", "value", "ts",
        F.when(F.col("kept_id").isNull(), F.col("basetime")).otherwise(F.col("run")).alias("basetime"),
        F.when(F.col("kept_id").isNull(), F.col("storm_id")).otherwise(F.col("storm")).alias("storm_id"), "reason")
    # Sound rows with one key have one run, storm and band too.  So copies meet where rows lie as they are stored.
    band = F.floor(grid.centre_lat(F.col("cell_id")) / 10)
    spread = moved.withColumn("band", band).repartition(*SERIES_PARTITIONS, "band")
    best = Window.partitionBy(*SERIES_PARTITIONS, *SERIES_KEY, "band").orderBy(F.col("reason").isNotNull(), F.desc("value"))
    copy = F.col("reason").isNull() & (F.row_number().over(best) > 1)
    return spread.withColumn("reason", F.when(copy, "copy").otherwise(F.col("reason"))).drop("band")


def repair_warehouse(wh: Warehouse, cells: DataFrame, series_types: DataFrame) -> DataFrame:
    """Repair the warehouse's ``tracks`` and ``series`` in place, and return the repaired series.

    Each track key keeps one row, that with the smallest id.  Removed series rows are added to
    ``removed_series``, each with its reason.  Both results are written apart before they replace a table.
    Repairing repaired tables changes nothing.
    """
    tracks = cut_lineage(kept_tracks(wh.read("tracks")), "kept-tracks")
    judged = cut_lineage(judge_series(wh.read("series"), tracks, cells, series_types), "judged-series")
    removed = judged.where("reason is not null")
    if not removed.isEmpty():
        removed.write.mode("append").parquet(wh.path("removed_series"))
    kept = judged.where("reason is null").drop("reason")
    # The judged rows lie together by run and storm, so they are stored without another shuffle.
    kept.sortWithinPartitions(*SERIES_PARTITIONS, "cell_id").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*SERIES_PARTITIONS).parquet(wh.path("series"))
    wh.write("tracks", tracks.where("track_id = kept_id").select(*schemas.TRACKS.names))
    return wh.read("series")
