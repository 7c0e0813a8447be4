"""Exports of the ensemble impact for map and BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from stormgrid.operators import views
from stormgrid.sources import sinks
from stormgrid.sources.tables import Tables

EXPORT_SCHEMA = StructType([
    StructField("cell_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("intensity", DoubleType()),
    StructField("density", LongType()),
    StructField("probability", DoubleType()),
    StructField("exposure", DoubleType()),
    StructField("epoch", DoubleType()),
    StructField("map_cell", LongType()),
])


def impact_rows(t: Tables, storm_name: str | None, map_level: int) -> DataFrame:
    """Ensemble impact of one storm with the cell centre added."""
    impact = views.ensemble_impact(t.tracks, t.series, t.cells, t.exposure, storm_name, map_level)
    return impact.join(t.cells.select("cell_id", "lon", "lat"), "cell_id").select(*EXPORT_SCHEMA.fieldNames())


def export_impact(t: Tables, storm_name: str | None, map_level: int, csv_path: str, geojson_path: str) -> None:
    """Write the rows once to Parquet, then as CSV (with header) and as GeoJSON lines."""
    rows = impact_rows(t, storm_name, map_level)
    staged = csv_path.rstrip("/") + ".rows"
    rows.write.mode("overwrite").parquet(staged)
    stored = t.spark.read.schema(EXPORT_SCHEMA).parquet(staged)
    sinks.export_csv(stored, csv_path)
    sinks.export_geojson(stored, geojson_path)
