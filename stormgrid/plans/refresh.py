"""Materialised latest-run tables read by map and BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormgrid.operators import views
from stormgrid.plans.store import Warehouse
from stormgrid.sources.sinks import overwrite_table


def refresh_latest(wh: Warehouse, tracks: DataFrame, series: DataFrame, cells: DataFrame, exposure: DataFrame,
                   regions: DataFrame, level: int, cell_regions: DataFrame | None = None) -> DataFrame:
    """Replace the latest-run tracks and intensity tables; return the stored intensities.

    The latest run is the greatest basetime in ``tracks``, so a late, older run
    stored later never replaces it.
    """
    overwrite_table(views.latest_run_tracks(tracks), wh.path("latest_run_tracks"))
    overwrite_table(views.latest_intensity(tracks, series, cells, exposure, regions, level, cell_regions),
                    wh.path("latest_intensity"))
    return wh.spark.read.parquet(wh.path("latest_intensity"))
