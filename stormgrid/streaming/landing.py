"""Streaming jobs over landed track rows: a clean landing table and a late-run audit.

Both keep their durable state in tables and in the query checkpoint, so a
restart neither loses nor repeats rows, and a micro-batch that is replayed
after a failure writes the same result again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormgrid import schemas
from stormgrid.plans.store import Warehouse
from stormgrid.streaming.sources import stream_table


def dedup_into(landing_path: str):
    """foreachBatch function appending the batch's rows not yet in the landing table.

    The landing table is partitioned by run, and only the runs present in the
    batch are read for the anti-join, so the check stays proportional to the
    batch.  Equality is null-safe and NaN equals NaN.
    """
    cols = schemas.RAW_TRACKS.fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.distinct()
        wh_exists = _exists(spark, landing_path)
        if wh_exists:
            runs = rows.select("basetime").distinct()
            stored = spark.read.schema(schemas.RAW_TRACKS).parquet(landing_path).join(runs, "basetime", "left_semi")
            cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(stored[c]) for c in cols])
            rows = rows.join(stored, cond, "left_anti")
        rows.select(*cols).write.mode("append").partitionBy("basetime").parquet(landing_path)

    return write


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def start_landing_dedup(source: DataFrame, landing_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    w = source.writeStream.foreachBatch(dedup_into(landing_path)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def landing_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed rows into a fresh landing table and return it."""
    wh = Warehouse.scratch(spark, "landing")
    q = start_landing_dedup(stream_table(spark, root, "raw_tracks"), wh.path("landing"), wh.path("_checkpoint"))
    q.awaitTermination()
    return spark.read.schema(schemas.RAW_TRACKS).parquet(wh.path("landing")).select(*schemas.RAW_TRACKS.fieldNames())


def run_arrivals(source: DataFrame) -> DataFrame:
    """Streaming aggregate per run: first landing time and row count (state: one row per run)."""
    return source.groupBy("basetime").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_rows"))


def start_run_arrivals(source: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the per-run arrival table current (complete mode: the small table is rewritten)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (run_arrivals(source).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def flag_late_runs(arrivals: DataFrame) -> DataFrame:
    """late: some run with a greater basetime landed strictly earlier; such a run never becomes latest.

    One row per run, so the ordered window over all runs is small.
    """
    newer = Window.orderBy(F.col("basetime").desc()).rowsBetween(Window.unboundedPreceding, -1)
    earliest_newer = F.min("landed_at").over(newer)
    late = F.coalesce(earliest_newer < F.col("landed_at"), F.lit(False))
    return arrivals.withColumn("late", late).withColumn("becomes_latest", ~F.col("late")).select(
        "basetime", "landed_at", "n_rows", "late", "becomes_latest")


def late_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed rows into the per-run arrival table, then flag late runs."""
    wh = Warehouse.scratch(spark, "late_run_audit")
    q = start_run_arrivals(stream_table(spark, root, "raw_tracks"), wh.path("arrivals"), wh.path("_checkpoint"))
    q.awaitTermination()
    return flag_late_runs(spark.read.parquet(wh.path("arrivals")))
