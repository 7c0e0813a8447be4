"""Hurricane-force wind alerts kept current as stored wind values stream in.

State lives in a table of per-track partial alerts partitioned by run: each
micro-batch folds its rows into the partials of the runs it touches (earliest
time, peak) and replaces those runs.  Min and max are idempotent, so a
replayed batch leaves the table unchanged; the alert per (run, storm, cell)
is read from the partials, counting tracks exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormgrid.functions.codes import ntz_literal
from stormgrid.plans.store import Warehouse, replace_runs
from stormgrid.streaming.sources import stream_table

HURRICANE_MS = 33.0
_KEY = ["basetime", "storm_id", "cell_id", "track_id"]


def alert_rows(series: DataFrame, threshold: float = HURRICANE_MS) -> DataFrame:
    v = F.col("value")
    return series.where((F.col("type_id") == 1) & v.isNotNull() & ~F.isnan(v) & (v >= F.lit(threshold)))


def _partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY).agg(F.min("ts").alias("first_ts"), F.max("value").alias("peak"))


def fold_into(wh: Warehouse, name: str = "alert_parts", threshold: float = HURRICANE_MS):
    """foreachBatch function merging a batch into the partial-alert table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _partials(alert_rows(batch, threshold))
        runs = sorted(r["basetime"] for r in new.select("basetime").distinct().collect())
        if not runs:
            return
        merged = new
        if wh.exists(name):
            old = spark.read.parquet(wh.path(name)).where(
                F.col("basetime").isin([ntz_literal(r) for r in runs]))
            merged = _partials(new.select(*_KEY, F.col("first_ts").alias("ts"), F.col("peak").alias("value"))
                               .unionByName(old.select(*_KEY, F.col("first_ts").alias("ts"),
                                                       F.col("peak").alias("value"))))
        # Stage the merged rows so replacing a run never reads what it overwrites.
        stage = wh.path(f"staging/alerts-{batch_id}")
        merged.write.mode("overwrite").parquet(stage)
        replace_runs(wh, name, spark.read.parquet(stage), runs)
        wh.remove_own(stage)

    return write


def alerts(parts: DataFrame) -> DataFrame:
    """One alert per (run, storm, cell): first time, peak and number of tracks."""
    return parts.groupBy("basetime", "storm_id", "cell_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("peak").alias("peak"),
        F.count_distinct("track_id").alias("n_tracks"))


def start_wind_alerts(source: DataFrame, wh: Warehouse, checkpoint: str,
                      threshold: float = HURRICANE_MS) -> StreamingQuery:
    return (source.writeStream.foreachBatch(fold_into(wh, threshold=threshold))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def wind_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored series through the alert fold and return the alerts."""
    wh = Warehouse.scratch(spark, "wind_alerts")
    q = start_wind_alerts(stream_table(spark, root, "series"), wh, wh.path("_checkpoint"))
    q.awaitTermination()
    if not wh.exists("alert_parts"):
        return alerts(spark.createDataFrame([], "basetime timestamp_ntz, storm_id string, cell_id long, "
                                                "track_id long, first_ts timestamp_ntz, peak double"))
    parts = spark.read.schema("cell_id long, track_id long, first_ts timestamp_ntz, peak double, "
                              "basetime timestamp_ntz, storm_id string").parquet(wh.path("alert_parts"))
    return alerts(parts)
