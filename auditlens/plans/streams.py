"""Streaming jobs over the landed log topic.

Each job starts its query over the topic, runs it until it has caught up
with everything available (``availableNow``), and returns what its sink
holds, read back as a batch DataFrame.  The query checkpoint and the sink
live in a fresh folder under the session's shared checkpoint folder, or
under ``run_dir`` when given; calling a job again with the same ``run_dir``
resumes the same query from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditlens.operators import quality
from auditlens.plans import presets
from auditlens.session import run_folder
from auditlens.sources.tables import MESSAGE_SCHEMA
from auditlens.streaming import landing, monitor, once, source, update_counts


def _folder(spark: SparkSession, name: str, run_dir: str | None) -> str:
    return run_dir.rstrip("/") if run_dir else run_folder(spark, name)


def _stream(spark: SparkSession, tables_dir: str, messages_path: str | None, max_files_per_trigger: int | None) -> DataFrame:
    return source.message_stream(spark, messages_path, max_files_per_trigger) if messages_path \
        else source.log_stream(spark, tables_dir, max_files_per_trigger)


def _run(stream: DataFrame, for_each_batch, folder: str) -> None:
    """Run ``for_each_batch`` over the stream until caught up."""
    source.run_until_caught_up(stream.writeStream.foreachBatch(for_each_batch), f"{folder}/checkpoint")


def log_stream_source(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                      messages_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every delivered message, unchanged, landed by a checkpointed stream."""
    folder = _folder(spark, "log_stream_source", run_dir)
    writer = _stream(spark, tables_dir, messages_path, max_files_per_trigger).writeStream.format("parquet").option("path", f"{folder}/messages")
    source.run_until_caught_up(writer, f"{folder}/checkpoint")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder}/messages")


def log_landing(spark: SparkSession, tables_dir: str, run_dir: str | None = None, messages_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Logs landed by event date, each text once, and with a reason the messages that cannot be filed."""
    folder = _folder(spark, "log_landing", run_dir)
    _run(_stream(spark, tables_dir, messages_path, max_files_per_trigger), landing.LogLanding(folder), folder)
    landed = landing.landed_table(spark, folder).current().selectExpr("msg_offset", "value", "log_date", "'' as reason")
    return landed.unionByName(landing.quarantine_table(spark, folder).current().selectExpr("msg_offset", "value", "cast(null as date) as log_date", "reason"))


def _monitor_job(spark, tables_dir, name, rules, run_dir, messages_path, max_files_per_trigger, tz="UTC", **options) -> str:
    folder = _folder(spark, name, run_dir)
    rule_monitor = monitor.RuleMonitor(f"{folder}/findings", rules, tables_dir, tz, **options)
    _run(_stream(spark, tables_dir, messages_path, max_files_per_trigger), rule_monitor, folder)
    return f"{folder}/findings"


def streaming_predicate_rules(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                              messages_path: str | None = None, max_files_per_trigger: int | None = None,
                              tz: str = "UTC") -> DataFrame:
    """The seven single-row rules applied to each micro-batch as it arrives."""
    sink = _monitor_job(spark, tables_dir, "streaming_predicate_rules", monitor.PREDICATE_RULES, run_dir,
                        messages_path, max_files_per_trigger, tz)
    return monitor.read_findings(spark, sink, monitor.PREDICATE_RULES).select(
        "rule", "msg_offset", "is_violation", "incident_tag")


def _preset_monitor(spark, tables_dir, name, rules, run_dir, messages_path, max_files_per_trigger, tz, **options):
    sink = _monitor_job(spark, tables_dir, name, rules, run_dir, messages_path, max_files_per_trigger, tz, **options)
    return monitor.read_findings(spark, sink, rules).select(*monitor.MONITOR_COLUMNS)


def authorization_monitor(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                          messages_path: str | None = None, max_files_per_trigger: int | None = None,
                          tz: str = "UTC") -> DataFrame:
    """Authorization rules over the stream, one findings table per rule."""
    return _preset_monitor(spark, tables_dir, "authorization_monitor", presets.AUTHORIZATION_RULES, run_dir,
                           messages_path, max_files_per_trigger, tz)


def watch_list_monitor(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                       messages_path: str | None = None, max_files_per_trigger: int | None = None,
                       tz: str = "UTC") -> DataFrame:
    """Watch-list and directory rules over the stream; key-object update counts in their own table."""
    return _preset_monitor(spark, tables_dir, "watch_list_monitor", presets.WATCH_LIST_RULES, run_dir,
                           messages_path, max_files_per_trigger, tz, key_update_counts=True)


def streaming_departed_user_login(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                  messages_path: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Logins by inactive directory users, with the directory re-read every micro-batch."""
    sink = _monitor_job(spark, tables_dir, "streaming_departed_user_login", ["departed_user_login"], run_dir,
                        messages_path, max_files_per_trigger)
    return monitor.findings_table(spark, sink, "departed_user_login").current().select(
        "msg_offset", "user_id", "hr_status", "is_violation", "incident_tag")


def streaming_key_update_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                                messages_path: str | None = None, max_files_per_trigger: int | None = None,
                                lateness_ms: int = 3_600_000, tz: str = "UTC") -> DataFrame:
    """Abnormal key-object updates per account, second and action, late rows left out.

    Closed groups come from the table ``closed`` in the run's folder, which has each of them once, and those of the last
    ``lateness_ms`` from the state of the query that counts them.
    """
    folder = _folder(spark, "streaming_key_update_counts", run_dir)
    _run(_stream(spark, tables_dir, messages_path, max_files_per_trigger), update_counts.OnTimeUpdates(folder, tables_dir, lateness_ms), folder)
    counted = update_counts.count_seconds(update_counts.landed_updates(spark, folder), lateness_ms)
    source.run_until_caught_up(counted.writeStream.format("parquet").option("path", f"{folder}/closed"), f"{folder}/counting")
    closed = spark.read.schema(update_counts.CLOSED_SCHEMA).parquet(f"{folder}/closed")
    return update_counts.with_local_second(closed.unionByName(update_counts.open_seconds(spark, f"{folder}/counting")), tz)


def emit_once(spark: SparkSession, tables_dir: str, run_dir: str | None = None, messages_path: str | None = None,
              max_files_per_trigger: int | None = None, lateness_ms: int = once.COPY_LATENESS_MS) -> DataFrame:
    """Each distinct message text once, at its first delivery, whatever the micro-batches.

    The table ``messages`` in the run's folder has each text once per time that it comes up; one that comes again after
    more than the lateness is there again.  The result keeps the first.
    """
    folder = _folder(spark, "emit_once", run_dir)
    firsts = once.first_deliveries(_stream(spark, tables_dir, messages_path, max_files_per_trigger), lateness_ms)
    source.run_until_caught_up(firsts.writeStream.format("parquet").option("path", f"{folder}/messages"), f"{folder}/checkpoint")
    reported = spark.read.schema(once.FIRST_DELIVERY).parquet(f"{folder}/messages")
    return quality.emit_once(reported.unionByName(once.open_deliveries(spark, f"{folder}/checkpoint")))


def findings_sink(spark: SparkSession, tables_dir: str, run_dir: str | None = None, rule: str = "off_hours_login",
                  messages_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One rule's findings written batch by batch, read back with their batch ids."""
    sink = _monitor_job(spark, tables_dir, "findings_sink", [rule], run_dir, messages_path, max_files_per_trigger)
    return monitor.findings_table(spark, sink, rule).current().select("batch_id", "msg_offset", "is_violation", "incident_tag")


def findings_upsert(spark: SparkSession, tables_dir: str, run_dir: str | None = None, rule: str = "off_hours_login",
                    messages_path: str | None = None, max_files_per_trigger: int | None = None,
                    tz: str = "UTC") -> DataFrame:
    """A rule's current findings, one row per log event key, maintained across micro-batches."""
    folder = _folder(spark, "findings_upsert", run_dir)
    _run(_stream(spark, tables_dir, messages_path, max_files_per_trigger), monitor.UpsertMonitor(f"{folder}/findings", rule, tz), folder)
    return monitor.current_table(spark, f"{folder}/findings", rule).current().drop("batch_id")


def login_monitor(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                  messages_path: str | None = None, max_files_per_trigger: int | None = None,
                  tz: str = "UTC") -> DataFrame:
    """Login rules over the stream, counters included, one findings table per rule."""
    return _preset_monitor(spark, tables_dir, "login_monitor", presets.LOGIN_RULES, run_dir, messages_path,
                           max_files_per_trigger, tz)


def access_monitor(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                   messages_path: str | None = None, max_files_per_trigger: int | None = None,
                   tz: str = "UTC") -> DataFrame:
    """Data-access rules over the stream, counters included, one findings table per rule."""
    return _preset_monitor(spark, tables_dir, "access_monitor", presets.ACCESS_RULES, run_dir, messages_path,
                           max_files_per_trigger, tz)


def audit_monitor(spark: SparkSession, tables_dir: str, preset: str = "login", run_dir: str | None = None,
                  messages_path: str | None = None, max_files_per_trigger: int | None = None,
                  tz: str = "UTC") -> DataFrame:
    """A chosen preset of rules (login, authorization or access) over the stream."""
    return _preset_monitor(spark, tables_dir, f"audit_monitor_{preset}", presets.PRESETS[preset], run_dir,
                           messages_path, max_files_per_trigger, tz)


def streaming_user_counters(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                            messages_path: str | None = None, max_files_per_trigger: int | None = None,
                            lateness_ms: int = 3_600_000, tz: str = "UTC") -> DataFrame:
    """The six counter rules over the stream, late rows left out, counts carried across micro-batches."""
    rules = sorted(presets.COUNTER_RULES)
    sink = _monitor_job(spark, tables_dir, "streaming_user_counters", rules, run_dir, messages_path,
                        max_files_per_trigger, tz, lateness_ms=lateness_ms)
    return monitor.read_findings(spark, sink, rules).select(
        "msg_offset", "log_id", "user_id", "interface_no", "event_time", "running_count", "is_violation",
        "incident_tag", "rule")


def streaming_violation_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                               messages_path: str | None = None, max_files_per_trigger: int | None = None,
                               tz: str = "UTC") -> DataFrame:
    """Rows, violations and violating accounts per rule and UTC event hour over the three presets."""
    rules = presets.all_preset_rules()
    sink = _monitor_job(spark, tables_dir, "streaming_violation_counts", rules, run_dir, messages_path,
                        max_files_per_trigger, tz, hourly_counts=True)
    return monitor.hourly_table(spark, sink).current().drop("batch_id")


def start_audit_monitor(spark: SparkSession, tables_dir: str, run_dir: str, preset: str = "login", messages_path: str | None = None,
                        max_files_per_trigger: int | None = None, tz: str = "UTC", interval: str = source.TRIGGER_INTERVAL) -> StreamingQuery:
    """Start a preset's monitor and let it run, with a micro-batch each ``interval``.

    Its findings are in the folder ``findings`` under ``run_dir``.  Started again with the same folder, it goes on where it
    stopped, also if ``audit_monitor`` has caught up in between.
    """
    rule_monitor = monitor.RuleMonitor(f"{run_dir}/findings", presets.PRESETS[preset], tables_dir, tz)
    writer = _stream(spark, tables_dir, messages_path, max_files_per_trigger).writeStream.foreachBatch(rule_monitor)
    return source.start_continuous(writer, f"{run_dir}/checkpoint", interval)
