"""Grid preparation: the operational cell table and compacted region covers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.functions import grid
from stormgrid.operators import raster, regions as reg
from stormgrid.sources.cell_codes import parse_cell_codes


class PreparedCells(NamedTuple):
    cells: DataFrame     # (cell_id, lon, lat, asset_value, region_key)
    rejected: DataFrame  # (reason, n_texts)


def prepare_cells(codes: DataFrame, pixels: DataFrame, regions: DataFrame, level: int) -> PreparedCells:
    """Build grid cells from listed id texts: centre, asset value under the centre, one region.

    ``level`` is the grid level that fixes the asset raster's pixel size (half a
    cell), whatever levels the listed ids have.  Countries are filled at that
    level only; the centres of all other cells are looked up one by one.
    """
    parsed = parse_cell_codes(codes, require_grid=True)
    ids = parsed.ids.select("cell_id").withColumn("_lvl", grid.cell_level(F.col("cell_id")))
    spec = raster.asset_spec(level)
    pts = ids.select("cell_id", "_lvl", grid.centre_lon(F.col("cell_id")).alias("lon"),
                     grid.centre_lat(F.col("cell_id")).alias("lat"))
    sampled = raster.sample_raster(pts, pixels, spec, out="asset_value")
    others = reg.points_in_regions(pts.where(F.col("_lvl") != level), regions, ["cell_id"])
    filled = reg.cell_region(regions, level).unionByName(others.groupBy("cell_id").agg(F.min("region_key").alias("region_key")))
    out = sampled.join(filled, "cell_id", "left")
    return PreparedCells(out.select("cell_id", "lon", "lat", "asset_value", "region_key"), parsed.rejected)


def build_region_covers(regions: DataFrame, cells: DataFrame, level: int, checkpoint: bool = False) -> DataFrame:
    """Compacted cover of each region over the listed cells: (region_key, cell_id, level).

    The fill is restricted to cells present in ``cells``; compaction replaces
    every complete set of four siblings by its parent, level by level.
    """
    fill = reg.fill_cells(regions, level).join(cells.select("cell_id"), "cell_id", "left_semi")
    return reg.compact_cells(fill, level, checkpoint=checkpoint)
