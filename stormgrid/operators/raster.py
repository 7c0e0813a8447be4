"""Raster operators: pixels to points, coarsening, sampling and per-cell totals.

A raster is a table of (row, col, value) pixels with an origin at its
north-western corner and a square pixel size.  A pixel owns its western and
northern edges: pixel (row, col) covers lon [x0 + col*p, x0 + (col+1)*p) and
lat (y0 - (row+1)*p, y0 - row*p].
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.functions import grid

NO_DATA = -9999.0


@dataclass(frozen=True)
class RasterSpec:
    """Origin (west, north) and pixel size in degrees, plus the no-data marker."""

    west: float
    north: float
    pixel_deg: float
    no_data: float = NO_DATA


def asset_spec(level: int) -> RasterSpec:
    """The asset raster: pixels half a grid cell wide, origin at (-180, 50)."""
    return RasterSpec(west=-180.0, north=50.0, pixel_deg=4.0 / (2 ** level) / 2.0)


def with_data(pixels: DataFrame, spec: RasterSpec) -> DataFrame:
    return pixels.where(F.col("value") != F.lit(spec.no_data))


def raster_points(pixels: DataFrame, spec: RasterSpec) -> DataFrame:
    """One point per pixel with data, at the pixel centre."""
    p = spec.pixel_deg
    return with_data(pixels, spec).select(
        "row", "col",
        (F.lit(spec.west) + (F.col("col") + F.lit(0.5)) * F.lit(p)).alias("lon"),
        (F.lit(spec.north) - (F.col("row") + F.lit(0.5)) * F.lit(p)).alias("lat"),
        "value",
    )


def coarsen(pixels: DataFrame, spec: RasterSpec, factor: int, how: str = "sum") -> DataFrame:
    """Coarsen by an integer factor: sum (assets) or mean (distance-like layers)."""
    if factor < 1:
        raise ValueError("factor must be at least 1")
    agg = {"sum": F.sum("value"), "mean": F.avg("value")}.get(how)
    if agg is None:
        raise ValueError("how must be 'sum' or 'mean'")
    return (
        with_data(pixels, spec)
        .groupBy(F.floor(F.col("row") / factor).cast("int").alias("row"),
                 F.floor(F.col("col") / factor).cast("int").alias("col"))
        .agg(agg.alias("value"), F.count(F.lit(1)).alias("n_pixels"))
    )


def pixel_of(lon, lat, spec: RasterSpec):
    """(row, col) of the pixel holding a point, honouring the western/northern edge rule."""
    p = spec.pixel_deg
    row = F.floor((F.lit(spec.north) - lat) / F.lit(p)).cast("int")
    col = F.floor((lon - F.lit(spec.west)) / F.lit(p)).cast("int")
    return row, col


def sample_raster(points: DataFrame, pixels: DataFrame, spec: RasterSpec, out: str = "sampled") -> DataFrame:
    """Value of the pixel under each point; null off the raster, where unlisted, or no-data."""
    row, col = pixel_of(F.col("lon"), F.col("lat"), spec)
    keyed = points.withColumn("_row", row).withColumn("_col", col)
    px = with_data(pixels, spec).select(F.col("row").alias("_row"), F.col("col").alias("_col"),
                                        F.col("value").alias(out))
    return keyed.join(px, ["_row", "_col"], "left").drop("_row", "_col")


def cell_totals(pixels: DataFrame, spec: RasterSpec, level: int) -> DataFrame:
    """Sum and count of pixel values per level-``level`` cell holding each pixel centre."""
    pts = raster_points(pixels, spec)
    cell = grid.point_to_cell(F.col("lon"), F.col("lat"), F.lit(level))
    return pts.groupBy(cell.alias("cell_id")).agg(F.sum("value").alias("total"),
                                                  F.count(F.lit(1)).alias("n_pixels"))
