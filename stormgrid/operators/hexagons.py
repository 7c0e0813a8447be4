"""Countries and assets on a hexagonal grid that is given by its cells' centres."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid.functions import geo, hexgrid
from stormgrid.operators.regions import points_in_regions
from stormgrid.operators.wind import near_cells
from stormgrid.session import cut_lineage


def nearest_hexagons(points: DataFrame, hexagons: DataFrame, key: str) -> DataFrame:
    """The hexagon whose centre is nearest to each point, by great circle; ties go to the smallest id.

    ``points`` has ``key``, ``lon`` and ``lat``.  Centres within a little more than a cell's width are
    compared; points without any search again twice as far, so irregular grids lose none.
    """
    count = hexagons.count()
    if not count:
        return points.select(key, F.lit(None).cast("long").alias("hex_id")).where("false")
    centres = hexagons.select(F.col("hex_id").alias("cell_id"), "lon", "lat")
    reach = 0.75 * math.sqrt(4 * math.pi / count) * geo.EARTH_RADIUS_KM
    left, found = points.select(key, "lon", "lat"), []
    while True:
        tile = next(t for t in (1.0, 2.0, 4.0, 10.0, 30.0, 90.0, 360.0) if t * geo.KM_PER_DEG > reach or t == 360.0)
        pairs = near_cells(left, centres, reach, tile).select(key, F.struct("_r_km", "cell_id").alias("hit"))
        found.append(cut_lineage(pairs.groupBy(key).agg(F.min("hit").alias("hit")), "nearest-hexagons"))
        left = cut_lineage(left.join(found[-1], key, "left_anti"), "far-points")
        if left.isEmpty() or reach > math.pi * geo.EARTH_RADIUS_KM:
            break
        reach *= 2
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every.select(key, F.col("hit.cell_id").alias("hex_id"))


def hexagon_covers(regions: DataFrame, hexagons: DataFrame, res: int) -> DataFrame:
    """Each region's hexagons by centre, with every complete set of siblings replaced by its parent, repeatedly."""
    filled = points_in_regions(hexagons, regions, ["hex_id"]).select("region_key", "hex_id")
    current, done = cut_lineage(filled, "hexagon-fill"), []
    for r in range(res, 0, -1):
        parent = hexgrid.ancestor(F.col("hex_id"), F.lit(r - 1))
        rows = current.withColumn("parent", parent)
        whole = rows.groupBy("region_key", "parent").count().where(F.col("count") == hexgrid.n_children(F.col("parent")))
        done.append(rows.join(whole, ["region_key", "parent"], "left_anti").select("region_key", "hex_id"))
        current = cut_lineage(whole.select("region_key", F.col("parent").alias("hex_id")), "hexagon-fill")
    for part in done:
        current = current.unionByName(part)
    return current


def hexagon_assets(pixel_points: DataFrame, hexagons: DataFrame) -> DataFrame:
    """Asset value of every hexagon of any resolution that holds pixels: each pixel counts for its nearest one."""
    keyed = pixel_points.withColumn("pixel", F.shiftleft(F.col("row").cast("long"), 32) + F.col("col"))
    placed = nearest_hexagons(keyed, hexagons, "pixel").join(keyed.select("pixel", "value"), "pixel")
    finest = placed.groupBy("hex_id").agg(F.sum("value").alias("asset_value"))
    return finest.select(F.explode(hexgrid.self_and_ancestors(F.col("hex_id"))).alias("hex_id"), "asset_value").groupBy("hex_id").agg(
        F.sum("asset_value").alias("asset_value"))


def countries_of_hexagons(hexagons: DataFrame, covers: DataFrame) -> DataFrame:
    """The regions whose stored cover (region_key, cover) holds each hexagon or one of its ancestors."""
    above = hexagons.select("hex_id", F.explode(hexgrid.self_and_ancestors(F.col("hex_id"))).alias("held"))
    return above.join(covers.select("region_key", F.explode("cover").alias("held")), "held").select("hex_id", "region_key").distinct()
