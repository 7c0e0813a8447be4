"""Session construction and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  It is read from the session; a folder of our
own is only made when the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
WHILE_STORING = {
    SHUFFLE_CLEANUP: "true",  # the stored rows replace the shuffle files
    BATCH_BYTES: "4m",  # a batch of long texts lies in memory several times, in the JVM and in Python
}
ROWS_BEFORE_PAGES_END = ("parquet.page.size.row.check.min", "2")  # pages of large values would else hold 100 rows at least


def build_session(master: str = "local[8]", app: str = "stormgrid", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: UTC, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  In local mode
    with no setting, a fresh folder is made and registered, as tests do.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stormgrid jobs")
        configured = tempfile.mkdtemp(prefix="stormgrid-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work area for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/stormgrid-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage", path: str | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Later steps read the stored rows instead of recomputing the plan, and the
    files survive executor loss.  (A reliable ``checkpoint()`` would compute
    the plan twice unless it were also cached.)
    """
    spark = df.sparkSession
    path = path or work_path(spark, name)
    before = {key: spark.conf.get(key) for key in WHILE_STORING}
    try:
        for key, value in WHILE_STORING.items():
            spark.conf.set(key, value)
        df.write.mode("overwrite").option(*ROWS_BEFORE_PAGES_END).parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
