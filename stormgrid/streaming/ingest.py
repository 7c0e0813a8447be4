"""Incremental forecast ingestion: each newly landed run is processed once, as a whole.

The landing folder is read as a file stream.  Each micro-batch holds whole
runs (the forecast centre delivers one file per run).  One forecast job stores
tracks, points and series of all runs of a batch, so a backlog of runs takes
no longer than its rows need; new tracks are numbered in landing order.  Then
the latest-run tables are refreshed: runs that are stored together become
visible together, and only the newest can be the latest.  The latest run is
always the greatest stored basetime, so a late, older run is stored but never
becomes latest.

Restart safety: the stream checkpoint records which files were processed;
a replayed run reuses the stored ids of its track keys and replaces its own
partitions, so it adds no row twice and loses none.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormgrid import schemas
from stormgrid.functions import grid
from stormgrid.functions.codes import ntz_literal
from stormgrid.operators import regions as reg
from stormgrid.plans import forecast as fc
from stormgrid.plans.refresh import refresh_latest
from stormgrid.plans.store import Warehouse
from stormgrid.session import cut_lineage
from stormgrid.sources.tables import Tables
from stormgrid.streaming.sources import stream_table


def process_batch(wh: Warehouse, cells: DataFrame, exposure: DataFrame, regions: DataFrame,
                  series_types: DataFrame, level: int):
    """foreachBatch function: run the forecast job over all runs of the batch, then refresh the latest-run tables."""
    assigned = {}

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if "cells" not in assigned:
            # The region of each cell does not change between runs: store it once per query.
            assigned["cells"] = cut_lineage(reg.cell_region(regions, level), "cell_regions")
        # Landed rows stay, so that a run of which a part lands again is rebuilt from all of them.
        # A batch that is replayed replaces its own rows.
        landed = wh.path(f"landed/batch={batch_id}")
        batch.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("basetime").parquet(landed)
        rows = spark.read.schema(schemas.RAW_TRACKS).parquet(landed)
        everything = spark.read.schema(schemas.RAW_TRACKS).parquet(wh.path("landed")).select(rows.columns)
        # One row per run in the batch: a short list that fixes the order of new track ids.
        runs = [r["basetime"] for r in rows.groupBy("basetime").agg(F.min("landed_at").alias("first_landed")).orderBy(
            "first_landed", "basetime").collect()]
        if not runs:
            return
        order = spark.createDataFrame([(run, place) for place, run in enumerate(runs)], "basetime timestamp_ntz, place int")
        out = fc.run_forecast(everything.where(F.col("basetime").isin([ntz_literal(r) for r in runs])), cells, wh.read("tracks"),
                              _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), run_order=order)
        fc.store_forecast(wh, out, cells, series_types)
        refresh_latest(wh, wh.read("tracks"), wh.read("series"), cells, exposure, regions, level, assigned["cells"])

    return process


def start_ingest(source: DataFrame, wh: Warehouse, checkpoint: str, cells: DataFrame, exposure: DataFrame,
                 regions: DataFrame, series_types: DataFrame, level: int,
                 available_now: bool = True) -> StreamingQuery:
    w = source.writeStream.foreachBatch(process_batch(wh, cells, exposure, regions, series_types, level)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 minutes")
    return w.start()


def stored_series_by_key(wh: Warehouse) -> DataFrame:
    """The stored series identified by track key instead of track id."""
    tracks = wh.read("tracks").select("track_id", "ensemble_no", "is_ensemble")
    return wh.read("series").join(tracks, "track_id").select(
        "basetime", "storm_id", "ensemble_no", "is_ensemble", "ts", "cell_id", "value", "track_id")


def ingest_runs(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Start from the stored tracks under ``root`` and ingest every landed run incrementally."""
    t = Tables(spark, root)
    wh = warehouse or Warehouse.scratch(spark, "ingest")
    if not wh.exists("tracks"):
        wh.seed("tracks", t.tracks)
    level = grid.grid_level(t.cells, default=3)
    q = start_ingest(stream_table(spark, root, "raw_tracks"), wh, wh.path("_checkpoint"), t.cells, t.exposure,
                     t.regions, t.series_types, level)
    q.awaitTermination()
    return stored_series_by_key(wh)
