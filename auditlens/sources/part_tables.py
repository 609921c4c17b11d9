"""Output tables whose parts, such as months, are replaced whole.

Each run writes a part into a folder of its own, and readers take the latest complete run of each part.  A rerun
therefore replaces its part at once, also with no rows at all, and a failed run changes nothing.  Nothing is deleted:
older runs can be removed when nobody reads them any more.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPLETE = "_SUCCESS"


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(context._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []


class PartTable:
    """A Parquet table under ``root`` with the folders ``part=<name>/run=<time>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def replace(self, part: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of one part; other parts stay as they are."""
        rows.write.parquet(f"{self.root}/part={part}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def latest_runs(self) -> list[str]:
        found = []
        for part in child_names(self.spark, self.root):
            runs = [run for run in child_names(self.spark, f"{self.root}/{part}")
                    if COMPLETE in child_names(self.spark, f"{self.root}/{part}/{run}")]
            found += [f"{self.root}/{part}/{runs[-1]}"] if runs else []
        return found

    def read(self, schema: T.StructType) -> DataFrame:
        """The rows of all parts, with the column ``part``."""
        full, folders = T.StructType([*schema.fields, T.StructField("part", T.StringType())]), self.latest_runs()
        if not folders:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*folders).select(*full.names)
