"""Rule monitors over the log stream, with exactly-once findings tables.

A monitor is a ``foreachBatch`` function.  For each micro-batch it

1. flattens the messages once and keeps the columns that rules read in the shared checkpoint folder until the batch ends,
   with a number of parts for this and all later steps that follows the batch's text;
2. if a lateness is set, leaves out messages that arrive later than that behind the largest event time delivered before
   them (exact, in delivery order: within the batch by offset, across batches through the running maximum stored with
   the previous batch);
3. re-reads the lookup tables, so directory and watch-list edits apply from the next micro-batch on;
4. writes each rule's rows to that rule's own table.

The tables replace the rows of a batch that is retried or replayed, and the query checkpoint makes a restarted query
resume at the first uncommitted batch, so each finding is stored exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.operators import lookups, normalize, quality
from auditlens.plans import presets
from auditlens.session import Scratch
from auditlens.sources import tables
from auditlens.streaming import counters as stream_counters
from auditlens.streaming.batch_tables import BatchTable, latest_per_key
from auditlens.streaming.source import part_count, shuffle_parts

PREDICATE_RULES = ["off_hours_login", "off_hours_authorization", "unchanged_permission_grant",
                   "large_result_query", "delete_operation", "ddl_operation", "api_call_audit"]
DIRECTORY_RULES = {"departed_user_login", "non_directory_account"}
WATCH_RULES = {"key_object_authorization", "db_os_user_change"}
MONITOR_COLUMNS = ["rule", "msg_offset", "is_violation", "running_count", "incident_tag"]
HOUR_MS = 3_600_000

PROGRESS_SCHEMA = T.StructType([T.StructField("max_event_ms", T.LongType())])
FINDING_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("log_id", T.StringType()),
    T.StructField("interface_no", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("is_violation", T.IntegerType()),
    T.StructField("running_count", T.LongType()),
    T.StructField("incident_tag", T.StringType()),
])
DIRECTORY_FINDING_SCHEMA = T.StructType([*FINDING_SCHEMA.fields, T.StructField("hr_status", T.StringType())])
UPDATE_KEY = ["raw_user_id", "local_second", "action"]
UPDATE_COUNT_SCHEMA = T.StructType([*[T.StructField(name, T.StringType()) for name in UPDATE_KEY], T.StructField("count", T.LongType())])
HOURLY_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("violations", T.LongType()),
    T.StructField("accounts", T.LongType()),
])
UPSERT_KEY = ["rule", "interface_no", "log_id", "ts_text"]
UPSERT_SCHEMA = T.StructType([
    *[T.StructField(name, T.StringType()) for name in UPSERT_KEY],
    T.StructField("msg_offset", T.LongType()),
    T.StructField("is_violation", T.IntegerType()),
    T.StructField("incident_tag", T.StringType()),
])


def findings_table(spark: SparkSession, root: str, rule: str) -> BatchTable:
    """A rule's findings.  Later batches may count a row of a counter rule again; the latest count holds."""
    schema = DIRECTORY_FINDING_SCHEMA if rule == "departed_user_login" else FINDING_SCHEMA
    return BatchTable(spark, f"{root}/{rule}", schema, keys=["msg_offset"] if rule in presets.COUNTER_RULES else None)


def update_counts_table(spark: SparkSession, root: str) -> BatchTable:
    """Key-object updates per account, local second and action."""
    return BatchTable(spark, f"{root}/key_object_update_counts", UPDATE_COUNT_SCHEMA, keys=UPDATE_KEY)


def hourly_table(spark: SparkSession, root: str) -> BatchTable:
    """Findings, violations and violating accounts per rule and hour."""
    return BatchTable(spark, f"{root}/hourly_counts", HOURLY_SCHEMA, keys=["rule", "hour"])


def current_table(spark: SparkSession, root: str, rule: str) -> BatchTable:
    """A rule's findings with one row per log event."""
    return BatchTable(spark, f"{root}/{rule}_current", UPSERT_SCHEMA, keys=UPSERT_KEY)


class OnTime:
    """Tells which messages of a stream arrive within the allowed lateness."""

    def __init__(self, root: str, lateness_ms: int):
        self.root, self.lateness_ms = root, lateness_ms

    def keep(self, unified: DataFrame, batch_id: int) -> DataFrame:
        """The batch's messages that are not late; also stores the largest event time delivered so far."""
        spark = unified.sparkSession
        progress = BatchTable(spark, f"{self.root}/_progress", PROGRESS_SCHEMA)
        before = progress.batch(batch_id - 1).first()["max_event_ms"] if batch_id else None
        routed = F.col("is_login") | F.col("is_auth") | F.col("is_access")
        largest = unified.where(routed).agg(F.greatest(F.max("event_ms"), F.lit(before).cast("bigint")).alias("max_event_ms"))
        progress.write(largest, batch_id)
        late = quality.late_event_report(unified, self.lateness_ms, carry_ms=before).select("msg_offset")
        return unified.join(late, "msg_offset", "left_anti")


class RuleMonitor:
    """``foreachBatch`` function writing the findings of ``rules`` for each micro-batch."""

    def __init__(self, sink_root: str, rules: list[str], tables_dir: str, tz: str = "UTC", lateness_ms: int | None = None,
                 key_update_counts: bool = False, hourly_counts: bool = False):
        self.root, self.rules, self.tables_dir, self.tz = sink_root.rstrip("/"), rules, tables_dir, tz
        self.on_time = None if lateness_ms is None else OnTime(self.root, lateness_ms)
        self.key_update_counts, self.hourly_counts = key_update_counts, hourly_counts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        messages = batch.select("msg_offset", "arrival_time", "value")
        parts = part_count(messages)
        with shuffle_parts(spark, parts):
            self.find(messages.repartition(parts), batch_id)

    def find(self, messages: DataFrame, batch_id: int) -> None:
        """Write the findings of one micro-batch."""
        spark, kept = messages.sparkSession, []
        scratch = Scratch(spark, "micro-batches")

        def keep(rows: DataFrame) -> DataFrame:
            kept.append(scratch.write(rows))
            return kept[-1]

        try:
            unified = keep(presets.rule_inputs(normalize.unify_log_fields(messages, with_optional=False)))
            if self.on_time:
                unified = keep(self.on_time.keep(unified, batch_id))
            fam = presets.Families(unified)
            directory = tables.user_directory_scan(spark, self.tables_dir) if DIRECTORY_RULES & set(self.rules) else None
            watch = tables.watch_list_scan(spark, self.tables_dir) if WATCH_RULES & set(self.rules) or self.key_update_counts else None
            counted = [r for r in self.rules if r in presets.COUNTER_RULES]
            state = stream_counters.CounterState(spark, self.root, keep)
            if counted:
                state.store_inputs(fam, batch_id)
            for rule in self.rules:
                table = findings_table(spark, self.root, rule)
                rows = stream_counters.recount_rule(state, rule, batch_id, self.tz) if rule in counted else \
                    presets.rule_rows(rule, fam, directory, watch, self.tz)
                table.write(spark.createDataFrame([], table.schema) if rows is None else rows.select(*monitor_columns(rule, rows)), batch_id)
            if self.key_update_counts:
                self.add_update_counts(lookups.key_object_update_counts(fam.access, watch, self.tz), batch_id)
            if self.hourly_counts:
                self.count_hours(spark, batch_id)
        finally:
            scratch.drop(*kept)

    def add_update_counts(self, counts: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to those of the same groups in earlier batches."""
        table = update_counts_table(counts.sparkSession, self.root)
        before = table.upto(batch_id).select(*UPDATE_KEY, F.col("count").alias("before"))
        table.write(counts.join(before, UPDATE_KEY, "left").withColumn("count", F.col("count") + F.coalesce("before", F.lit(0))), batch_id)

    def count_hours(self, spark: SparkSession, batch_id: int) -> None:
        """Count the hours again in which this batch added or changed findings, and no others."""
        hour = F.timestamp_millis(F.floor(F.unix_millis("event_time") / HOUR_MS).cast("bigint") * HOUR_MS)
        parts = []
        for rule in self.rules:
            table = findings_table(spark, self.root, rule)
            touched = table.batch(batch_id).where("event_time is not null").select(hour.alias("hour")).distinct()
            rows = table.upto(batch_id + 1).where("event_time is not null").select(hour.alias("hour"), "user_id", "is_violation")
            parts.append(rows.join(touched, "hour", "left_semi").select(F.lit(rule).alias("rule"), "*"))
        hourly_table(spark, self.root).write(reduce(DataFrame.unionByName, parts).groupBy("rule", "hour").agg(
            F.count(F.lit(1)).alias("events"), F.sum("is_violation").cast("bigint").alias("violations"),
            F.count_distinct(F.when(F.col("is_violation") == 1, F.col("user_id"))).alias("accounts")), batch_id)


def monitor_columns(rule: str, rows: DataFrame) -> list:
    """Columns stored for a rule: its own findings columns, as the batch rule returns them."""
    running = F.col("running_count") if rule in presets.COUNTER_RULES else F.lit(None).cast("bigint")
    tag = F.col("incident_tag") if "incident_tag" in rows.columns else F.lit(None).cast("string")
    user = F.col("user_id") if "user_id" in rows.columns else F.col("raw_user_id")
    extra = [F.col("hr_status")] if "hr_status" in rows.columns else []
    return [F.col("msg_offset"), F.col("log_id"), F.col("interface_no"), user.alias("user_id"), F.col("event_time"),
            F.col("is_violation").cast("int").alias("is_violation"), running.alias("running_count"),
            tag.alias("incident_tag"), *extra]


def read_findings(spark: SparkSession, sink_root: str, rules: list[str]) -> DataFrame:
    """Union of the rules' tables in the common monitor shape."""
    return reduce(DataFrame.unionByName, [
        findings_table(spark, sink_root, rule).current().select(F.lit(rule).alias("rule"), *FINDING_SCHEMA.names, "batch_id") for rule in rules])


class UpsertMonitor:
    """``foreachBatch`` function keeping a rule's current findings, one row per log event.

    Of findings with the same key, the one of the latest batch counts, and within a batch the one with the largest
    offset.  Replaying a batch changes nothing.
    """

    def __init__(self, sink_root: str, rule: str, tz: str = "UTC"):
        self.root, self.rule, self.tz = sink_root.rstrip("/"), rule, tz

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        unified = normalize.unify_log_fields(batch.select("msg_offset", "value"), with_optional=False)
        rows = presets.rule_rows(self.rule, presets.Families(unified), tz=self.tz).select(
            F.lit(self.rule).alias("rule"), "interface_no", "log_id", "ts_text", "msg_offset",
            F.col("is_violation").cast("int").alias("is_violation"), "incident_tag", F.lit(batch_id).alias("batch_id"))
        current_table(batch.sparkSession, self.root, self.rule).write(latest_per_key(rows, UPSERT_KEY), batch_id)
