"""Writers: appends, replacement, clustering, and exports for map/BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def append_table(df: DataFrame, path: str, schema: StructType | None = None,
                 partition_by: list[str] | None = None) -> None:
    """Append rows, matched to the table's columns by name."""
    out = df.select(*[f.name for f in schema.fields]) if schema is not None else df
    w = out.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a whole table (used for materialised views)."""
    df.write.mode("overwrite").parquet(path)


def cluster_table(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str]) -> None:
    """Rewrite rows partitioned by ``partition_by`` and sorted by ``sort_by`` within each file.

    Sorted files carry tight min/max statistics per row group, so a filter on
    the sort keys skips most files and row groups.  Range-partitioning on the
    partition columns plus the leading sort key keeps one big run from landing
    in a single task.
    """
    (df.repartitionByRange(*[F.col(c) for c in partition_by + sort_by[:1]])
     .sortWithinPartitions(*partition_by, *sort_by)
     .write.mode("overwrite").partitionBy(*partition_by).parquet(path))


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; text with commas or quotes is quoted; null is an empty field."""
    (df.write.mode("overwrite").option("header", "true").option("nullValue", "")
     .option("emptyValue", '""').option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def geojson_lines(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """One GeoJSON Feature per row (column ``value``): a Point geometry, other columns as properties."""
    props = [c for c in df.columns if c not in (lon, lat)]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates"))
        .alias("geometry"),
        F.struct(*[F.col(c) for c in props]).alias("properties"),
    )
    return df.select(F.to_json(feature, {"ignoreNullFields": "false",
                                         "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("value"))


def export_geojson(df: DataFrame, path: str, lon: str = "lon", lat: str = "lat") -> None:
    """Line-delimited GeoJSON: one Feature per line."""
    geojson_lines(df, lon, lat).write.mode("overwrite").text(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("nullValue", "")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def read_geojson_export(spark: SparkSession, path: str, schema: StructType, lon: str = "lon",
                        lat: str = "lat") -> DataFrame:
    """Read line-delimited GeoJSON back into rows of ``schema``."""
    props = StructType([f for f in schema.fields if f.name not in (lon, lat)])
    from pyspark.sql.types import ArrayType, DoubleType, StructField, StringType
    feature = StructType([
        StructField("type", StringType()),
        StructField("geometry", StructType([StructField("type", StringType()),
                                            StructField("coordinates", ArrayType(DoubleType()))])),
        StructField("properties", props),
    ])
    raw = spark.read.schema(feature).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    cols = []
    for f in schema.fields:
        if f.name == lon:
            cols.append(F.col("geometry.coordinates")[0].alias(lon))
        elif f.name == lat:
            cols.append(F.col("geometry.coordinates")[1].alias(lat))
        else:
            cols.append(F.col(f"properties.{f.name}").alias(f.name))
    return raw.select(*cols)
