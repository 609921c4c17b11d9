"""Spark session settings and the shared working folder."""

from __future__ import annotations

import gc
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster deployment passes its own
# master, memory and partition counts on top of these.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # finished checkpoints are deleted once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "auditlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the project's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names for checkpoints.

    Streaming checkpoints, findings tables and lineage cuts go under it, so they survive the loss of any
    executor.  It comes from ``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``.  Only a session that
    runs in a single process gets a temporary folder if neither is set.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("No checkpoint directory is set: set spark.checkpoint.dir to a shared folder")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="auditlens-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used where one intermediate result feeds two branches of a plan.  The checkpoint is reliable (it survives
    executor loss) and keeps the partitioning, so later aggregations on the same keys need no shuffle.  Streams
    are returned unchanged.
    """
    if df.isStreaming:
        return df
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints that nothing refers to any more.

    It does so when the garbage of the driver's JVM is collected, which can be long after a job of many steps has filled
    the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Intermediate tables of one run, written as Parquet under the checkpoint root and deleted after their last use.

    They are compressed, which checkpoints are not by default, and neither they nor the shuffle files behind them wait
    for garbage collection.  Like checkpoints, they survive the loss of any executor.
    """

    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self._paths = spark, run_folder(spark, name), {}

    def write(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once and read it back."""
        path, before = f"{self.folder}/{uuid.uuid4().hex}", self.spark.conf.get(self._CLEANUP)
        self.spark.conf.set(self._CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(self._CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = table, path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that `write` returned; nothing that is still to be computed may read them."""
        for table in tables:
            _, path = self._paths.pop(id(table))
            where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
