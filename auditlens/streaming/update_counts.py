"""Key-object updates per account, second and action, each group reported once when its second closes.

Two queries work one after the other.  The first leaves out late messages, exactly and in delivery order, and lands the
updates that remain.  The second counts them in Spark's windowed aggregation: its checkpointed state holds the seconds
that on-time updates can still reach, and a group is written when the watermark passes its second.  What is still open
can be read from that state at any time without closing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.functions.event_time import local_fields
from auditlens.operators import lookups, normalize
from auditlens.plans import presets
from auditlens.sources import tables
from auditlens.streaming.monitor import OnTime
from auditlens.streaming.source import even_parts

UPDATE_SCHEMA = T.StructType([T.StructField("raw_user_id", T.StringType()), T.StructField("action", T.StringType()), T.StructField("event_time", T.TimestampType())])
CLOSED_SCHEMA = "raw_user_id string, action string, second timestamp, count bigint"


class OnTimeUpdates:
    """``foreachBatch`` function landing each batch's on-time updates by key objects in a folder of its own.

    A row without an account carries the latest event time, so that seconds also close while nobody updates anything.
    """

    def __init__(self, root: str, tables_dir: str, lateness_ms: int):
        self.root, self.tables_dir, self.on_time = root, tables_dir, OnTime(root, lateness_ms)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        unified = normalize.unify_log_fields(even_parts(batch.select("msg_offset", "arrival_time", "value")), with_optional=False).persist()
        try:
            fam = presets.Families(self.on_time.keep(unified, batch_id))
            watch = tables.watch_list_scan(batch.sparkSession, self.tables_dir)
            updates = lookups.key_object_updates(fam.access, watch).select(*UPDATE_SCHEMA.names)
            routed = F.col("is_login") | F.col("is_auth") | F.col("is_access")
            clock = unified.where(routed).agg(F.max("event_time").alias("event_time")).where("event_time is not null")
            updates.unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(f"{self.root}/updates/batch={batch_id}")
        finally:
            unified.unpersist()


def landed_updates(spark: SparkSession, root: str) -> DataFrame:
    """The landed updates as a stream."""
    return spark.readStream.schema(UPDATE_SCHEMA).parquet(f"{root}/updates/batch=*")


def count_seconds(updates: DataFrame, lateness_ms: int) -> DataFrame:
    """Groups whose second has closed, with their counts."""
    counted = (updates.withWatermark("event_time", f"{lateness_ms} milliseconds")
               .groupBy(F.window("event_time", "1 second"), "raw_user_id", "action").agg(F.count(F.lit(1)).alias("count")))
    return counted.select("raw_user_id", "action", F.col("window.start").alias("second"), "count")


def open_seconds(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Groups that the query still counts, as its last committed state has them."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.raw_user_id", "key.action", F.col("key.window.start").alias("second"), F.col("value.count").alias("count"))


def with_local_second(groups: DataFrame, tz: str = "UTC") -> DataFrame:
    """``raw_user_id, local_second, action, count`` of the groups that have an account."""
    return groups.where("raw_user_id is not null").select(
        "raw_user_id", local_fields(F.unix_millis("second"), tz)["local_second"].alias("local_second"), "action", "count")
