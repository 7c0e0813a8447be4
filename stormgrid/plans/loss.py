"""The loss job: landed tracks in, a stored impact series and losses per country out."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.operators import losses
from stormgrid.plans import forecast as fc
from stormgrid.plans.registry import register_series_type
from stormgrid.plans.store import Warehouse

IMPACT = ("impact", "loss at a track's peak wind")


def forecast_losses(wh: Warehouse, raw: DataFrame, cells: DataFrame, exposure: DataFrame, cell_regions: DataFrame,
                    insert_time: _dt.datetime, coast_km: float = 300.0) -> DataFrame:
    """Compute the landed tracks' wind near the coast, store its losses per cell, and return them per country.

    The losses are stored under an impact series type of their own, beside any wind series of the same
    tracks.  Running the same tracks again replaces their losses.
    """
    types = register_series_type(wh, *IMPACT)
    type_id = types.where((F.col("kind") == IMPACT[0]) & (F.col("description") == IMPACT[1])).agg(F.min("type_id")).first()[0]
    near = cells.where(F.col("dist_coast") <= F.lit(coast_km))
    out = fc.run_forecast(raw, near, wh.read("tracks"), insert_time)
    lost = losses.track_losses(out.series, exposure, type_id)
    stored = fc.publish_with_tracks(wh, out.tracks, lost, near, types, type_id).published
    wh.remove_own(out.scratch)
    return losses.losses_by_region(stored, wh.read("tracks"), cell_regions)
