"""Releasing forecast runs that land in pieces: each is handed on once, when all that was announced is there.

Landed rows are kept by batch, so a batch that is replayed after a stop replaces its own rows.  A run is
released by writing it as one partition, which later jobs such as the forecast ingestion can stream from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid import schemas
from stormgrid.functions.codes import ntz_literal
from stormgrid.plans.store import Warehouse, run_folder

STORM = ["basetime", "storm_id"]


def completeness(rows: DataFrame, manifests: DataFrame) -> DataFrame:
    """Announced and landed points of each storm and run, and whether the storm and its whole run are complete.

    The latest manifest of a storm counts, and of equally late ones that with most points.  A storm
    without a manifest is never complete.
    """
    announced = manifests.groupBy(*STORM).agg(F.max(F.struct("sent_at", "n_points")).alias("last"))
    landed = rows.groupBy(*STORM).agg(F.count_distinct(F.struct("ensemble_no", "ts")).alias("n_landed"))
    both = announced.select(*STORM, F.col("last.n_points").alias("n_announced")).join(landed, STORM, "full")
    both = both.withColumn("n_landed", F.coalesce("n_landed", F.lit(0)))
    both = both.withColumn("complete", F.coalesce(F.col("n_landed") >= F.col("n_announced"), F.lit(False)))
    whole = both.groupBy("basetime").agg(F.bool_and("complete").alias("released"))
    return both.join(whole, "basetime").select(*STORM, "n_announced", "n_landed", "complete", "released")


def release_batch(wh: Warehouse, manifests: DataFrame):
    """foreachBatch function: keep what landed, and release the runs that it completed."""

    def process(batch: DataFrame, batch_id: int) -> None:
        static = batch.write.mode("overwrite").option("partitionOverwriteMode", "static")
        static.partitionBy("basetime").parquet(wh.path(f"landed/batch={batch_id}"))
        runs = [r[0] for r in batch.select("basetime").distinct().collect()]
        waiting = [ntz_literal(r) for r in runs if not wh.exists(f"released/{run_folder(r)}")]
        if not waiting:
            return
        mine = lambda df: df.where(F.col("basetime").isin(waiting))
        rows = mine(landed_rows(wh))
        ready = completeness(rows, mine(manifests)).where("released").select("basetime").distinct()
        whole = rows.join(ready, "basetime", "left_semi").distinct().repartition("basetime")
        whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("basetime").parquet(wh.path("released"))

    return process


def landed_rows(wh: Warehouse) -> DataFrame:
    return wh.spark.read.schema(schemas.RAW_TRACKS).parquet(wh.path("landed")).select(*schemas.RAW_TRACKS.names)


def release_runs(source: DataFrame, manifests: DataFrame, wh: Warehouse) -> DataFrame:
    """Process what has landed since the last call; return the completeness of every run so far."""
    query = source.writeStream.foreachBatch(release_batch(wh, manifests)).option("checkpointLocation", wh.path("_release_checkpoint"))
    query.trigger(availableNow=True).start().awaitTermination()
    rows = landed_rows(wh) if wh.exists("landed") else wh.spark.createDataFrame([], schemas.RAW_TRACKS)
    return completeness(rows, manifests)
