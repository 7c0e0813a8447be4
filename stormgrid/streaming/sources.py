"""Streaming readers for landed and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid import schemas
from stormgrid.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<root>/<name>.parquet`` with the declared schema.

    A folder of files streams as new files land in it; a single file is
    streamed from its parent folder through a file-name filter.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
