"""Country outlines from GeoJSON features (one Feature per line, or a FeatureCollection file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructField, StructType

POLYGON = ArrayType(ArrayType(ArrayType(DoubleType())))
MULTIPOLYGON = ArrayType(POLYGON)

# Coordinates stay raw JSON text (their nesting depends on the geometry type) and
# properties a string map (their names vary in case between sources).
FEATURE = StructType([
    StructField("type", StringType()),
    StructField("properties", MapType(StringType(), StringType())),
    StructField("geometry", StructType([StructField("type", StringType()),
                                        StructField("coordinates", StringType())])),
])
COLLECTION = StructType([StructField("features", ArrayType(FEATURE))])


def read_regions_geojson(spark: SparkSession, path: str, key: str = "region_key",
                         collection: bool = False) -> DataFrame:
    """Regions with (region_key, iso_a3, iso_n3, name, geometry) from GeoJSON.

    Polygons are lifted to one-part multipolygons, so every geometry has the
    nesting polygon / ring / vertex / [lon, lat].  Properties ``ISO_A3``,
    ``ISO_N3`` and ``NAME`` are read in either case.  With ``collection`` the
    files hold FeatureCollections rather than one Feature per line.
    """
    if collection:
        raw = spark.read.schema(COLLECTION).option("multiLine", "true").json(path).select(
            F.explode("features").alias("f")).select("f.*")
    else:
        raw = spark.read.schema(FEATURE).json(path)
    props = F.transform_keys("properties", lambda k, v: F.lower(k)).alias("p")
    coords = F.col("geometry.coordinates")
    geom = F.when(F.col("geometry.type") == "Polygon", F.array(F.from_json(coords, POLYGON))) \
        .otherwise(F.from_json(coords, MULTIPOLYGON))
    keyed = raw.select(props, geom.alias("geometry"))
    return keyed.select(
        F.col("p")[key.lower()].cast("int").alias("region_key"),
        F.col("p")["iso_a3"].alias("iso_a3"),
        F.col("p")["iso_n3"].alias("iso_n3"),
        F.col("p")["name"].alias("name"),
        "geometry",
    )


def write_regions_geojson(regions: DataFrame, path: str) -> None:
    """Regions as a boundary file that ``read_regions_geojson`` and map tools read: one Feature per line."""
    geometry = F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates"))
    feature = F.struct(
        F.lit("Feature").alias("type"), F.struct("region_key", "iso_a3", "iso_n3", "name").alias("properties"), geometry.alias("geometry"))
    regions.select(F.to_json(feature).alias("value")).write.mode("overwrite").text(path)
