"""The stored tables of one warehouse folder, and publishing staged series into it.

Layout under ``root``:

* ``tracks/``        track metadata, appended per load
* ``track_points/``  resampled points, partitioned by basetime and storm_id
* ``series/``        published wind series, partitioned by basetime and storm_id
* ``series_types/``, ``cells/``, ``exposure/``, ``regions/``  lookup tables
* ``staging/<id>/``  series staged by one job run, removed once published
* ``latest_run_tracks/``, ``latest_intensity/``  materialised latest-run views

There is no multi-table transaction on Parquet: writers put series and
points down before track metadata is visible to readers.  A rerun replaces
the rows of the tracks it computed, so it neither duplicates rows nor loses
those of tracks that did not land again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions import grid
from stormgrid.functions.codes import ntz_literal
from stormgrid.session import work_path

SERIES_PARTITIONS = ["basetime", "storm_id"]
SERIES_ORDER = ("cell_id", "track_id")
RUNS_AT_ONCE = 8  # stored runs that are overwritten at the same time
CHECKS = ["track_fk", "cell_fk", "type_fk"]


class Warehouse:
    """Paths and readers for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A new, empty warehouse in the shared work folder."""
        return cls(spark, work_path(spark, name))

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None, name: str) -> "Warehouse":
        """The lasting warehouse in ``folder``, or without one a new, empty warehouse for one run."""
        return cls(spark, folder) if folder else cls.scratch(spark, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(p)

    def read(self, name: str, schema_name: str | None = None) -> DataFrame:
        schema = schemas.TABLES[schema_name or name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write(self, name: str, df: DataFrame, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def prefer(self, name: str, other: DataFrame) -> DataFrame:
        """The warehouse's own table, or ``other`` if it has none."""
        return self.read(name) if self.exists(name) else other

    def seed(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Start a table from ``df``, unless the warehouse already has it."""
        if not self.exists(name):
            self.write(name, df, "overwrite", partition_by)

    def remove_own(self, path: str) -> None:
        """Delete a folder this process created in the same run (staging only)."""
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(p, True)


class PublishResult(NamedTuple):
    published: DataFrame   # the rows now stored for the runs that were staged
    rejected: DataFrame    # (check, n_rows) rows refused by each foreign-key check


def stage_series(wh: Warehouse, series: DataFrame) -> str:
    """Write series rows to a fresh, unchecked staging folder and return its path."""
    path = wh.path(f"staging/series-{uuid.uuid4().hex[:12]}")
    series.select(*[f.name for f in schemas.SERIES.fields]).write.mode("overwrite").parquet(path)
    return path


def flag_series(staged: DataFrame, tracks: DataFrame, cells: DataFrame, series_types: DataFrame) -> DataFrame:
    """The staged rows with a flag per foreign key that they break; a null key passes its check."""
    flagged = staged
    for key, parent, name in [("track_id", tracks, "track_fk"), ("cell_id", cells, "cell_fk"),
                              ("type_id", series_types, "type_fk")]:
        keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))
        flagged = flagged.join(keys, key, "left").withColumn(name, F.col(key).isNotNull() & F.col(name).isNull())
    return flagged


def distinct_series(rows: DataFrame) -> DataFrame:
    """Each different row once, in the order in which runs are stored.

    Rows lie together by run, storm and ten-degree band of latitude, so that writing them by run makes few
    files.  Copies are found in the sorted rows, so the sort that storing needs is the only one.
    """
    band = F.floor(grid.centre_lat(F.col("cell_id")) / 10)
    spread = rows.withColumn("_band", band).repartition(*SERIES_PARTITIONS, "_band")
    same = Window.partitionBy(*SERIES_PARTITIONS, *SERIES_ORDER, "type_id", "ts", "value", "_band").orderBy("ts")
    return spread.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*schemas.SERIES.names)


def split_series(flagged: DataFrame) -> PublishResult:
    """The different rows of ``flag_series`` that pass every check, and the number of rows each check refuses."""
    published = distinct_series(flagged.where(~F.greatest(*CHECKS)).select(*schemas.SERIES.names))
    counts = flagged.agg(*[F.count_if(c).alias(c) for c in CHECKS])
    return PublishResult(published, counts.unpivot([], CHECKS, "check", "n_rows"))


def run_folder(run: _dt.datetime) -> str:
    """Partition folder name Spark uses for a timestamp partition value."""
    text = run.strftime("%Y-%m-%d %H:%M:%S")
    if run.microsecond:
        text += f".{run.microsecond:06d}".rstrip("0")
    return "basetime=" + text.replace(":", "%3A")


def replace_runs(wh: Warehouse, name: str, rows: DataFrame, runs: list[_dt.datetime],
                 only: DataFrame | None = None, order: tuple[str, ...] = ()) -> None:
    """Make ``rows`` the whole content of each listed run; other runs keep theirs.

    With ``only``, stored rows of a listed run whose keys are not in it stay as well.  Files are sorted by
    storm and ``order``.

    Runs not yet stored are written together in one job.  The new content of runs that are already stored is
    written apart in one job, by run.  Then each run's folder is overwritten as a unit from its own part, so a
    storm that vanished leaves no stale rows.  These last steps are short, and several run at a time.
    """
    stored = [r for r in runs if wh.exists(f"{name}/{run_folder(r)}")]
    known = set(stored)
    fresh = [r for r in runs if r not in known]
    if fresh:
        (rows.where(F.col("basetime").isin([ntz_literal(r) for r in fresh])).sortWithinPartitions(*SERIES_PARTITIONS, *order)
         .write.mode("append").partitionBy(*SERIES_PARTITIONS).parquet(wh.path(name)))
    if not stored:
        return
    listed = F.col("basetime").isin([ntz_literal(r) for r in stored])
    content = rows.where(listed)
    if only is not None:
        content = content.unionByName(wh.read(name).where(listed).join(only, only.columns, "left_anti"))
    apart = Warehouse.scratch(wh.spark, "replaced-runs")
    apart.write("runs", content.hint("rebalance", *SERIES_PARTITIONS), partition_by=["basetime"])
    schema = content.drop("basetime").schema
    nothing = wh.spark.createDataFrame([], schema).where(F.lit(False))  # the filter makes it a plan without tasks

    def overwrite(run: _dt.datetime) -> None:
        folder = f"runs/{run_folder(run)}"
        part = wh.spark.read.schema(schema).parquet(apart.path(folder)) if apart.exists(folder) else nothing
        (part.sortWithinPartitions("storm_id", *order).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("storm_id").parquet(f"{wh.path(name)}/{run_folder(run)}"))

    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(wh.spark)(overwrite), stored))
    wh.remove_own(apart.root)


def publish_series(wh: Warehouse, staging_path: str, tracks: DataFrame, cells: DataFrame,
                   series_types: DataFrame, remove_staging: bool = True, only: DataFrame | None = None) -> PublishResult:
    """Move staged rows into ``series``: foreign keys applied, runs replaced whole, staging emptied.

    With ``only`` (basetime, track_id, type_id), the rows of these tracks and types are replaced and
    returned, and other rows of their runs stay.
    """
    staged = wh.spark.read.schema(schemas.SERIES).parquet(staging_path)
    result = split_series(flag_series(staged, tracks, cells, series_types))
    staged_runs = staged.select("basetime") if only is None else staged.select("basetime").union(only.select("basetime"))
    runs = [r["basetime"] for r in staged_runs.distinct().collect() if r["basetime"] is not None]
    keys = None if only is None else only.select("track_id", "type_id")
    replace_runs(wh, "series", result.published, sorted(runs), keys, SERIES_ORDER)
    # The counts are a three-row summary; keep them before the staged files go.
    rejected = wh.spark.createDataFrame(result.rejected.collect(), "check string, n_rows long")
    rejected.withColumn("published_at", F.lit(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
                        .cast("timestamp_ntz")).write.mode("append").parquet(wh.path("publish_rejects"))
    if remove_staging:
        wh.remove_own(staging_path)
    stored = wh.read("series")
    if runs:
        stored = stored.where(F.col("basetime").isin([ntz_literal(r) for r in runs]))
    else:
        stored = stored.limit(0)
    if keys is not None:
        stored = stored.join(keys, keys.columns, "left_semi").select(*schemas.SERIES.names)
    return PublishResult(stored, rejected)
