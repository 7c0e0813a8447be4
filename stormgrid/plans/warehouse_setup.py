"""Setting up a lasting warehouse: the global grid with its attributes, exposure and countries.

The grid is exchanged as a list of cell ids and the countries as a boundary file, the forms in which both
come from outside.  Everything is generated, joined and written in Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions import codes, grid
from stormgrid.operators import raster
from stormgrid.operators import regions as reg
from stormgrid.plans.store import Warehouse
from stormgrid.sources.cell_codes import parse_cell_codes, read_cell_id_csv
from stormgrid.sources.regions_geojson import read_regions_geojson

ID_FILE, BOUNDARY_FILE = "grid_ids.csv", "boundaries.geojson"


def write_grid_ids(wh: Warehouse, level: int) -> str:
    """Write the ids of all cells of a level as text, under the header ``idx``; return the file's path."""
    path = wh.path(ID_FILE)
    ids = reg.generate_grid(wh.spark, level).select(codes.cell_to_text("cell_id").alias("idx"))
    ids.write.mode("overwrite").option("header", "true").csv(path)
    return path


def setup_warehouse(wh: Warehouse, id_file: str, boundary_file: str, coast: DataFrame, pixels: DataFrame,
                    level: int) -> DataFrame:
    """Load grid and countries from their files, attach coast distance, asset value and country, and store it all.

    ``coast`` holds ``cell_id`` and ``dist_coast``.  Writes the tables ``cells``, ``exposure``, ``regions`` and
    ``cell_regions``, in which later jobs with the same warehouse look first, and returns them joined.  A
    second run with the same input leaves the same tables.
    """
    spark = wh.spark
    wh.write("regions", read_regions_geojson(spark, boundary_file).select(*schemas.REGIONS.names))
    ids = parse_cell_codes(read_cell_id_csv(spark, id_file), require_grid=True).ids.select("cell_id")
    centres = ids.select("cell_id", grid.centre_lon("cell_id").alias("lon"), grid.centre_lat("cell_id").alias("lat"))
    distances = coast.groupBy("cell_id").agg(F.min("dist_coast").alias("dist_coast"))
    # Neighbouring cells share files, so that a job on one basin reads little of the grid.
    wh.write("cells", reg.operational_cells(centres.join(distances, "cell_id", "left")).repartitionByRange("cell_id").sortWithinPartitions("cell_id"))
    cells = wh.read("cells")
    totals = raster.cell_totals(pixels, raster.asset_spec(level), level).select("cell_id", F.col("total").alias("exposure"))
    for name, attributes in (("exposure", totals), ("cell_regions", reg.cell_region(wh.read("regions"), level))):
        wh.write(name, reg.attach_cell_attributes(cells.select("cell_id"), attributes))
    return cells.join(wh.read("exposure"), "cell_id", "left").join(wh.read("cell_regions"), "cell_id", "left")
