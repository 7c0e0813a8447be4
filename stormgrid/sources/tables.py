"""Readers for stored and landed tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files).  The
declared schema is always passed, so nothing is inferred and pruning and
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions.codes import ntz_literal


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_forecast_run(spark: SparkSession, root: str, run: _dt.datetime | str | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Landed ensemble tracks of every run, or of the run whose basetime is ``run``.

    Rows are returned as landed: copies stay, nulls stay.  The run filter is a
    literal comparison, so it becomes a Parquet pushed filter (and a partition
    filter when the landing folder is partitioned by ``basetime``).
    """
    path = table_path(root, "raw_tracks") if fmt == "parquet" else root
    reader = spark.read.schema(schemas.RAW_TRACKS).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(path)
    if run is not None:
        if isinstance(run, str):
            run = _dt.datetime.fromisoformat(run)
        df = df.where(F.col("basetime") == ntz_literal(run))
    return df


class Tables:
    """Lazy access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
