"""Loss that each forecast track's wind would cause, per cell and per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormgrid.operators.views import cell_exposure
from stormgrid.schemas import TRACK_KEY

NO_DAMAGE_MS, HALF_DAMAGE_MS = 25.7, 74.7  # wind below which nothing is lost, and at which half of the value is


def damage_share(wind: Column) -> Column:
    """Share of the exposed value lost at a wind speed: a cubic curve that levels off at one."""
    x = F.greatest(wind - NO_DAMAGE_MS, F.lit(0.0)) / (HALF_DAMAGE_MS - NO_DAMAGE_MS)
    return x * x * x / (1 + x * x * x)


def track_losses(series: DataFrame, exposure: DataFrame, type_id: int) -> DataFrame:
    """One row per track and cell with exposure, in the stored series schema: the loss at the track's peak wind.

    ``ts`` is the time of the peak, the latest if there are several.  A peak too weak for damage gives 0.
    """
    peaks = series.groupBy("cell_id", "track_id", "basetime", "storm_id").agg(F.max(F.struct("value", "ts")).alias("peak"))
    exposed = cell_exposure(exposure).where("n_values > 0").select("cell_id", "exposure")
    return peaks.join(exposed, "cell_id").select(
        "cell_id", "track_id", F.lit(type_id).cast("int").alias("type_id"),
        (F.col("exposure") * damage_share(F.col("peak.value"))).alias("value"), "peak.ts", "basetime", "storm_id")


def losses_by_region(losses: DataFrame, tracks: DataFrame, cell_regions: DataFrame) -> DataFrame:
    """Each track's loss and number of exposed cells per country; cells outside all countries share a null key."""
    members = tracks.select("track_id", *TRACK_KEY[2:])
    return (
        losses.join(members, "track_id").join(cell_regions.select("cell_id", "region_key"), "cell_id", "left")
        .groupBy(*TRACK_KEY, "region_key").agg(F.count(F.lit(1)).alias("n_cells"), F.sum("value").alias("loss"))
    )
