"""Batch jobs over a folder of tables, one function per named job.

Every job takes ``(spark, tables_dir, **parameters)`` and returns a lazy
DataFrame with its documented columns.  The folder holds ``log_messages``,
``log_archive``, ``user_directory`` and ``watch_list`` as Parquet.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_fields
from auditlens.operators import (activity, cases, counters, deliveries, exports, graph, lookups, models, normalize, quality, reports, rules, sketches,
                                 tuning)
from auditlens.session import materialize, run_folder
from auditlens.plans import presets
from auditlens.sources import tables
from auditlens.sources.part_tables import PartTable

RULE_COLUMNS = ["msg_offset", "log_id", "user_id", "interface_no", "event_time", "is_violation", "incident_tag"]


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.log_messages(spark, tables_dir).select("msg_offset", "value")


def _unified(spark: SparkSession, tables_dir: str, with_optional: bool = True) -> DataFrame:
    return normalize.unify_log_fields(_messages(spark, tables_dir), with_optional=with_optional)


def _logins(spark, tables_dir, with_optional=False):
    return normalize.normalize_login_logs(_messages(spark, tables_dir), with_optional=with_optional)


def _auths(spark, tables_dir, with_optional=False):
    return normalize.normalize_auth_logs(_messages(spark, tables_dir), with_optional=with_optional)


def _access(spark, tables_dir, with_optional=False):
    return normalize.normalize_access_logs(_messages(spark, tables_dir), with_optional=with_optional)


def _stored(spark: SparkSession, name: str, part: str, rows: DataFrame, table_dir: str | None) -> DataFrame:
    """Replace one part of an output table, by default a fresh one, and return that part as it is stored."""
    table = PartTable(spark, table_dir or run_folder(spark, name))
    table.replace(part, rows)
    return table.read(rows.schema).where(F.col("part") == part).drop("part")


# --- parsing and normalisation -------------------------------------------------

def unify_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as one flat record of all known fields."""
    return _unified(spark, tables_dir).select("msg_offset", *normalize.UNIFIED_COLUMNS)


def route_log_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login, authorization and access membership of every message."""
    return _unified(spark, tables_dir, with_optional=False).select("msg_offset", *normalize.FAMILY_COLUMNS)


def normalize_login_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed login table."""
    return normalize.normalize_login_logs(_messages(spark, tables_dir)) \
        .select("msg_offset", *normalize.LOGIN_COLUMNS)


def normalize_auth_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed authorization table."""
    return normalize.normalize_auth_logs(_messages(spark, tables_dir)) \
        .select("msg_offset", *normalize.AUTH_COLUMNS)


def normalize_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed data-access table."""
    return normalize.normalize_access_logs(_messages(spark, tables_dir)) \
        .select("msg_offset", *normalize.ACCESS_COLUMNS)


def attribute_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw user id split into account and notification recipient."""
    return _unified(spark, tables_dir, with_optional=False).select("msg_offset", "raw_user_id", "user_id", "send_to")


def normalize_event_time(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Producer epoch text as event milliseconds, instant and local fields."""
    df = _unified(spark, tables_dir, with_optional=False)
    return df.select("msg_offset", "ts_text", "event_ms", "event_time",
                     *[c.alias(n) for n, c in local_fields(F.col("event_ms"), tz).items()])


def clean_log_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restored quotes, numeric data class and rows affected, parse errors."""
    return _unified(spark, tables_dir).select(
        "msg_offset", "command", "target_user_id", "target_role_ids", "data_class", "rows_affected", "parse_error")


# --- single-row rules -------------------------------------------------------------

def off_hours_login(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return rules.off_hours_login(_logins(spark, tables_dir), tz).select(*RULE_COLUMNS)


def off_hours_authorization(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return rules.off_hours_authorization(_auths(spark, tables_dir), tz).select(*RULE_COLUMNS)


def unchanged_permission_grant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.unchanged_permission_grant(_auths(spark, tables_dir)) \
        .select(*RULE_COLUMNS, "perm_before", "perm_after")


def large_result_query(spark: SparkSession, tables_dir: str, threshold: int = rules.LARGE_RESULT_ROWS) -> DataFrame:
    return rules.large_result_query(_access(spark, tables_dir), threshold).select(*RULE_COLUMNS, "rows_affected")


def delete_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.delete_operation(_access(spark, tables_dir)).select(*RULE_COLUMNS, "action")


def ddl_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.ddl_operation(_access(spark, tables_dir)).select(*RULE_COLUMNS, "action")


def api_call_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.api_call_audit(_access(spark, tables_dir)).select(*RULE_COLUMNS)


# --- lookup rules -------------------------------------------------------------------

def user_directory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.user_directory_scan(spark, tables_dir)


def watch_list_scan(spark: SparkSession, tables_dir: str, watch_type: int | None = None) -> DataFrame:
    return tables.watch_list_scan(spark, tables_dir, watch_type)


def departed_user_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = lookups.departed_user_login(_logins(spark, tables_dir), tables.user_directory_scan(spark, tables_dir))
    return found.select(*RULE_COLUMNS, "hr_status")


WATCH_COLUMNS = ["msg_offset", "log_id", "raw_user_id", "event_time", "watch_type", "abnormal", "is_violation"]


def key_object_authorization(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = lookups.key_object_authorization(_auths(spark, tables_dir), tables.watch_list_scan(spark, tables_dir))
    return found.select(*WATCH_COLUMNS)


def db_os_user_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = lookups.db_os_user_change(_auths(spark, tables_dir), tables.watch_list_scan(spark, tables_dir))
    return found.select(*WATCH_COLUMNS)


def non_directory_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = lookups.non_directory_account(_auths(spark, tables_dir), tables.user_directory_scan(spark, tables_dir))
    return found.select("msg_offset", "log_id", "raw_user_id", "event_time", "is_violation")


def key_object_update_counts(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    return lookups.key_object_update_counts(_access(spark, tables_dir), tables.watch_list_scan(spark, tables_dir), tz)


def departed_user_any_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = lookups.departed_user_any_activity(_unified(spark, tables_dir, with_optional=False),
                                               tables.user_directory_scan(spark, tables_dir))
    return found.select("msg_offset", "family", "user_id", "hr_status", "is_violation")


# --- archive ----------------------------------------------------------------------------

def archive_period_scan(spark: SparkSession, tables_dir: str, as_of: str = "2026-05-10",
                        month: str | None = None, row_key_pattern: str | None = None) -> DataFrame:
    return tables.archive_period_scan(spark, tables_dir, as_of=as_of, month=month, row_key_pattern=row_key_pattern)




# --- counter rules ------------------------------------------------------------------------

def _login_counter(spark, tables_dir, rule, extra=(), **params):
    logins = _logins(spark, tables_dir).select(
        "msg_offset", "raw_user_id", "user_id", "send_to", "event_ms", "event_time", "log_id", "raw_log",
        "ts_text", "interface_no", "result")
    return getattr(counters, rule)(logins, **params).select(*counters.COUNTER_COLUMNS, *extra)


def _access_counter(spark, tables_dir, rule, **params):
    access = _access(spark, tables_dir).select(
        "msg_offset", "user_id", "log_type", "action", "event_ms", "event_time", "log_id", "raw_log",
        "ts_text", "interface_no")
    return getattr(counters, rule)(access, **params).select(*counters.COUNTER_COLUMNS)


def daily_login_failures(spark: SparkSession, tables_dir: str, threshold: int = counters.DAILY_LOGIN_FAILURES,
                         tz: str = "UTC") -> DataFrame:
    return _login_counter(spark, tables_dir, "daily_login_failures", threshold=threshold, tz=tz)


def hourly_login_failures(spark: SparkSession, tables_dir: str,
                          threshold: int = counters.HOURLY_LOGIN_FAILURES) -> DataFrame:
    return _login_counter(spark, tables_dir, "hourly_login_failures", threshold=threshold)


def burst_login_failures(spark: SparkSession, tables_dir: str,
                         threshold: int = counters.BURST_LOGIN_FAILURES) -> DataFrame:
    return _login_counter(spark, tables_dir, "burst_login_failures", extra=("send_to",), threshold=threshold)


def consecutive_login_failures(spark: SparkSession, tables_dir: str,
                               threshold: int = counters.CONSECUTIVE_LOGIN_FAILURES) -> DataFrame:
    return _login_counter(spark, tables_dir, "consecutive_login_failures", threshold=threshold)


def daily_query_count(spark: SparkSession, tables_dir: str, threshold: int = counters.DAILY_QUERY_COUNT,
                      tz: str = "UTC") -> DataFrame:
    return _access_counter(spark, tables_dir, "daily_query_count", threshold=threshold, tz=tz)


def insert_burst(spark: SparkSession, tables_dir: str, threshold: int = counters.INSERT_BURST) -> DataFrame:
    return _access_counter(spark, tables_dir, "insert_burst", threshold=threshold)


COUNTED_RULES = ("daily_login_failures", "hourly_login_failures", "burst_login_failures",
                 "daily_query_count", "insert_burst")


def incident_tagging(spark: SparkSession, tables_dir: str, rule: str = "hourly_login_failures",
                     threshold: int | None = None) -> DataFrame:
    """Incident tags of one counter rule's counted rows, violating or not."""
    if rule not in COUNTED_RULES:
        raise ValueError(f"incident tags are defined for {', '.join(COUNTED_RULES)}")
    params = {} if threshold is None else {"threshold": threshold}
    found = globals()[rule](spark, tables_dir, **params)
    return found.where(F.col("running_count") > 0).select("msg_offset", "user_id", "running_count", "incident_tag")


# --- reports over all rules -------------------------------------------------------------

def all_findings(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Findings of every rule of the login, authorization and access presets."""
    return presets.preset_findings(_messages(spark, tables_dir), presets.all_preset_rules(),
                                   directory=tables.user_directory_scan(spark, tables_dir), tz=tz)


def violation_daily_summary(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Per rule and local day: findings, violations and violating accounts."""
    return reports.violation_daily_summary(all_findings(spark, tables_dir, tz), tz)


def user_risk_ranking(spark: SparkSession, tables_dir: str, k: int = reports.RISK_RANKING_SIZE) -> DataFrame:
    """Top ``k`` accounts by distinct violated rules, then by violations."""
    return reports.user_risk_ranking(all_findings(spark, tables_dir), k)


# --- account activity ---------------------------------------------------------------------

def query_volume_rollup(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Queries and rows read per account by day, week and month."""
    access = _access(spark, tables_dir).select("raw_log", "user_id", "action", "rows_affected", "event_ms")
    return activity.query_volume_rollup(access, tz)


def grant_revoke_same_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permissions granted and revoked again within 24 hours."""
    return activity.grant_revoke_same_day(_auths(spark, tables_dir))


def failures_then_success_login(spark: SparkSession, tables_dir: str,
                                n: int = activity.GUESSED_PASSWORD_FAILURES,
                                window_ms: int = activity.GUESSED_PASSWORD_WINDOW_MS) -> DataFrame:
    """Successful logins right after a run of failures."""
    return activity.failures_then_success_login(_logins(spark, tables_dir), n, window_ms)


def login_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login sessions from login to logout."""
    return activity.login_sessions(_logins(spark, tables_dir))


def new_ip_for_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sighting of each account from each source address."""
    return activity.new_ip_for_account(_unified(spark, tables_dir, with_optional=False))


def shared_ip_accounts(spark: SparkSession, tables_dir: str,
                       min_accounts: int = activity.SHARED_IP_MIN_ACCOUNTS, tz: str = "UTC") -> DataFrame:
    """Source addresses used by many accounts on one day."""
    return activity.shared_ip_accounts(_unified(spark, tables_dir, with_optional=False), min_accounts, tz)


def dormant_account_reactivation(spark: SparkSession, tables_dir: str,
                                 gap_days: int = activity.DORMANT_GAP_DAYS) -> DataFrame:
    """Accounts active again after a long silence."""
    return activity.dormant_account_reactivation(_unified(spark, tables_dir, with_optional=False), gap_days)


def permission_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's permission changes in order."""
    return activity.permission_change_history(_auths(spark, tables_dir))


# --- data quality ---------------------------------------------------------------------------

def _delivered(spark: SparkSession, tables_dir: str, with_optional: bool = True,
               keep_containers: bool = False) -> DataFrame:
    messages = tables.log_messages(spark, tables_dir).select("msg_offset", "arrival_time", "value")
    return normalize.unify_log_fields(messages, with_optional=with_optional, keep_containers=keep_containers)


def malformed_log_quarantine(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Messages that fail validation, with the reason, as written to the quarantine table."""
    return _stored(spark, "quarantine", "topic", quality.malformed_log_quarantine(_unified(spark, tables_dir)), table_dir)


def parse_error_rate_by_interface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rejected messages per producer and arrival day."""
    return quality.parse_error_rate_by_interface(_delivered(spark, tables_dir))


def producer_key_spelling_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key spellings used per producer and container."""
    return quality.producer_key_spelling_profile(_delivered(spark, tables_dir, keep_containers=True))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message texts delivered more than once."""
    return quality.redelivery_report(tables.log_messages(spark, tables_dir))


def emit_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message text once, at its first delivery."""
    return quality.emit_once(tables.log_messages(spark, tables_dir))


def producer_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery lag per producer and event day."""
    return quality.producer_arrival_lag(_delivered(spark, tables_dir, with_optional=False))


def late_event_report(spark: SparkSession, tables_dir: str,
                      lateness_ms: int = quality.ALLOWED_LATENESS_MS) -> DataFrame:
    """Messages arriving later than the allowed lateness behind the stream's event time."""
    return quality.late_event_report(_delivered(spark, tables_dir, with_optional=False), lateness_ms)


# --- sketches and statistics -----------------------------------------------------------------

def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per producer and day."""
    return sketches.approx_distinct_accounts(_unified(spark, tables_dir, with_optional=False))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery-lag quantiles per producer."""
    return sketches.arrival_lag_quantiles(_delivered(spark, tables_dir, with_optional=False))


def rows_affected_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account percentiles of rows returned by selects."""
    return sketches.rows_affected_quantiles(_access(spark, tables_dir))


def heavy_hitter_accounts(spark: SparkSession, tables_dir: str,
                          share: float = sketches.HEAVY_HITTER_SHARE) -> DataFrame:
    """Accounts sending more than ``share`` of all routed logs."""
    counts = materialize(sketches.account_counts(_unified(spark, tables_dir, with_optional=False)))
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return sketches.heavy_hitters(counts, total, share)


def account_activity_outliers(spark: SparkSession, tables_dir: str, z: float = sketches.OUTLIER_Z,
                              min_days: int = sketches.OUTLIER_MIN_DAYS, tz: str = "UTC") -> DataFrame:
    """Account-days far above the account's own baseline."""
    return sketches.account_activity_outliers(_unified(spark, tables_dir, with_optional=False), z, min_days, tz)


# --- grant graph and models ------------------------------------------------------------------

def grant_chain_reach(spark: SparkSession, tables_dir: str, start: str | None = None) -> DataFrame:
    """Accounts that gained permissions from ``start`` directly or through others.

    Without ``start`` the account with the most distinct grantees is used.
    """
    edges = materialize(graph.grant_edges(_auths(spark, tables_dir)))
    if start is None:
        start = graph.busiest_grantor(edges)
    if start is None:
        return spark.createDataFrame([], "user_id string, hops int")
    return graph.grant_chain_reach(edges, start)


def account_behavior_clusters(spark: SparkSession, tables_dir: str, k: int = models.CLUSTERS) -> DataFrame:
    """Accounts grouped by behaviour profile, with unusual accounts marked."""
    return models.account_behavior_clusters(materialize(_unified(spark, tables_dir)), k)


def abnormal_event_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unflagged events scored by similarity to producer-flagged abnormal ones."""
    messages = tables.log_messages(spark, tables_dir).select("msg_offset", "value")
    return models.abnormal_event_model(materialize(normalize.unify_log_fields(messages)))


# --- archive exports and backfills -----------------------------------------------------------

ARCHIVE_AS_OF = "2026-05-10"


def _archive(spark: SparkSession, tables_dir: str, as_of: str, with_optional: bool) -> DataFrame:
    archived = tables.archive_period_scan(spark, tables_dir, as_of=as_of).select("row_key", "value")
    return normalize.unify_log_fields(archived, with_optional=with_optional)


def _month(as_of: str) -> str:
    return f"{tables.previous_month(dt.date.fromisoformat(as_of))[0]:%Y-%m}"


def monthly_access_export(spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF,
                          tz: str = "UTC", table_dir: str | None = None) -> DataFrame:
    """Last month's sensitive-data logs in the audit export layout, as written to the export table.

    Another run for the same month replaces it in ``table_dir``.
    """
    fam = presets.Families(_archive(spark, tables_dir, as_of, with_optional=False))
    return _stored(spark, "access_export", _month(as_of), exports.monthly_access_export(fam.access, tz), table_dir)


def monthly_authorization_export(spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF,
                                 tz: str = "UTC", table_dir: str | None = None) -> DataFrame:
    """Last month's authorization logs in the user-authority layout, as written to the export table.

    Another run for the same month replaces it in ``table_dir``.
    """
    fam = presets.Families(_archive(spark, tables_dir, as_of, with_optional=True))
    return _stored(spark, "authorization_export", _month(as_of), exports.monthly_authorization_export(fam.auths, tz), table_dir)


def archive_rule_replay(spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF,
                        tz: str = "UTC", table_dir: str | None = None) -> DataFrame:
    """Stateless and lookup rules re-run over last month's archive, as written to the table of archive findings.

    Another run for the same month replaces it in ``table_dir``.
    """
    fam = presets.Families(materialize(presets.rule_inputs(_archive(spark, tables_dir, as_of, with_optional=False))))
    found = exports.archive_rule_replay(fam, tables.user_directory_scan(spark, tables_dir), tz)
    return _stored(spark, "archive_findings", _month(as_of), found, table_dir)


# --- cases, deliveries and thresholds ---------------------------------------------------------

def incident_cases(spark: SparkSession, tables_dir: str, gap_ms: int = cases.CASE_GAP_MS, tz: str = "UTC") -> DataFrame:
    """Violations of all preset rules, joined into cases of one account each."""
    unified = _unified(spark, tables_dir, with_optional=False).withColumn("text_digest", deliveries.text_digest(F.col("raw_log")))
    fam, directory = presets.Families(materialize(presets.rule_inputs(unified))), tables.user_directory_scan(spark, tables_dir)
    found = [presets.rule_rows(rule, fam, directory, tz=tz).where("is_violation = 1")
             .select(F.lit(rule).alias("rule"), "text_digest", "user_id", "send_to", "event_ms") for rule in presets.all_preset_rules()]
    return cases.incident_cases(reduce(DataFrame.unionByName, found), gap_ms)


def threshold_impact(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """What each threshold rule would report at lower and higher thresholds."""
    fam = presets.Families(materialize(presets.rule_inputs(_unified(spark, tables_dir, with_optional=False))))
    return tuning.threshold_impact(fam.logins, fam.access, tz)


def producer_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per producer and event hour, and the silent hours that follow."""
    return deliveries.producer_hourly_volume(_unified(spark, tables_dir, with_optional=False))


def archive_gap_report(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Logs per producer and day that the topic delivered and the archive holds.

    Logs that the archive lacks are written to the table in ``table_dir``, each once.
    """
    archive = normalize.unify_log_fields(tables.read_table(spark, tables_dir, "log_archive").select("value"), with_optional=False)
    compared = materialize(deliveries.compare_with_archive(_unified(spark, tables_dir, with_optional=False), archive))
    _stored(spark, "missing_logs", "topic", deliveries.missing_logs(compared, _messages(spark, tables_dir)), table_dir)
    return deliveries.archive_gap_report(compared)
