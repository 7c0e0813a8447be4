"""Which cells each stored forecast hits, as areas to warn and as map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.functions import grid, hexgrid
from stormgrid.operators.graph import components
from stormgrid.operators.views import N_MEMBERS, cell_exposure
from stormgrid.operators.wind import GALE_MS, gale_filter
from stormgrid.session import cut_lineage

STORM_RUN = ["basetime", "storm_id"]


def storm_run_cells(tracks: DataFrame, series: DataFrame, threshold: float = GALE_MS) -> DataFrame:
    """Per storm run and cell with gale-force wind on any track: who brings it, how strong and when.

    ``members`` has bit k set if ensemble member k does, so runs loaded twice count once and summaries can
    be merged.  Run and storm are those of the track.
    """
    member = F.when(F.col("is_ensemble") & (F.col("ensemble_no") <= N_MEMBERS), F.expr("shiftleft(1L, ensemble_no)")).otherwise(0)
    wind = series.where((F.col("type_id") == 1) & gale_filter(F.col("value"), threshold)).select("track_id", "cell_id", "ts", "value")
    return wind.join(tracks.select("track_id", *STORM_RUN, member.alias("members")), "track_id").groupBy(*STORM_RUN, "cell_id").agg(
        F.bit_or("members").alias("members"), F.max("value").alias("max_value"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def hit_cells(tracks: DataFrame, series: DataFrame) -> DataFrame:
    """The ``members`` that bring gale-force wind, per storm run and cell that at least one hits."""
    return storm_run_cells(tracks, series).where("members != 0").select(*STORM_RUN, "cell_id", "members")


def area_cells(hit: DataFrame, min_members: int = 5) -> DataFrame:
    """The area of each cell that at least ``min_members`` hit.

    Cells of a storm run that share an edge, also across the date line, are in one area.  It is named
    after its smallest cell.
    """
    risk = hit.select(*STORM_RUN, "cell_id", F.bit_count("members").cast("long").alias("n_members")).where(F.col("n_members") >= min_members)
    risk = cut_lineage(risk.withColumn("node", F.monotonically_increasing_id()), "cells-at-risk")
    level, row, col = grid.cell_level("cell_id"), grid.cell_row("cell_id"), grid.cell_col("cell_id")
    beside = F.array(grid.make_cell_id(level, row, (col + 1) % grid.n_cols(level)), grid.make_cell_id(level, row + 1, col))
    links = risk.select(*STORM_RUN, F.col("node").alias("from"), F.explode(beside).alias("cell_id")).join(risk, [*STORM_RUN, "cell_id"])
    placed = risk.join(components(links.select("from", "node")).toDF("node", "first"), "node", "left").withColumn("first", F.coalesce("first", "node"))
    names = placed.groupBy("first").agg(F.min("cell_id").alias("area_id"))
    return placed.join(names, "first").select(*STORM_RUN, "cell_id", "area_id", "n_members")


def warning_areas(cells: DataFrame, exposure: DataFrame) -> DataFrame:
    """Size, largest number of members and exposure of each area from ``area_cells``."""
    return cells.join(cell_exposure(exposure), "cell_id", "left").groupBy(*STORM_RUN, "area_id").agg(
        F.count(F.lit(1)).alias("n_cells"), F.max("n_members").alias("max_members"), F.coalesce(F.sum("exposure"), F.lit(0.0)).alias("exposure"))


def map_layers(hit: DataFrame, exposure: DataFrame, places: DataFrame) -> DataFrame:
    """Strike probability and expected exposure of each storm run per hexagon of every resolution.

    ``places`` gives the finest hexagon (``hex_id``) of each cell.  Cells are summed up there before the sums
    go to the coarser hexagons around, so every resolution has the same total.
    """
    expected = F.bit_count("members") / N_MEMBERS * F.coalesce("exposure", F.lit(0.0))
    finest = hit.join(places, "cell_id").join(cell_exposure(exposure), "cell_id", "left").groupBy(*STORM_RUN, "hex_id").agg(
        F.bit_or("members").alias("members"), F.sum(expected).alias("expected"))
    above = finest.withColumn("hex_id", F.explode(hexgrid.self_and_ancestors(F.col("hex_id"))))
    layers = above.groupBy(*STORM_RUN, "hex_id").agg(
        F.bit_count(F.bit_or("members")).cast("long").alias("n_members"), F.sum("expected").alias("expected_exposure"))
    return layers.select(
        *STORM_RUN, "hex_id", hexgrid.resolution(F.col("hex_id")).alias("resolution"), "n_members",
        (F.col("n_members") / N_MEMBERS).alias("probability"), "expected_exposure")
