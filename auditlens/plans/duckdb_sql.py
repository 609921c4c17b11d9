"""The same queries written as DuckDB SQL over the tables registered as views.

They state what the Spark jobs must return in a second, independent engine,
so the test suite can compare the two row for row.  ``sql/unified_logs.sql``
holds the shared flattening steps as common table expressions; each query
below selects from its last step, ``stamped``.
"""

from __future__ import annotations

from pathlib import Path

from auditlens.functions.json_fields import CONTAINER_KEYS

UNIFIED_STEPS = (Path(__file__).with_name("sql") / "unified_logs.sql").read_text()


def over_logs(select: str) -> str:
    """A full statement: the flattening steps over ``log_messages``, then ``select``."""
    return ("WITH messages AS (SELECT msg_offset, value FROM log_messages),\n"
            f"{UNIFIED_STEPS}\n{select}")


def over_logs_with(ctes: str, select: str) -> str:
    """Like ``over_logs`` with further common table expressions after ``stamped``."""
    return over_logs(f",\n{ctes}\n{select}")


COMMON = ("msg_offset, log_type, interface_no, raw_user_id, user_id, send_to, user_type, hostname, client, ip, "
          "ts_text, event_ms, event_time, command_text AS command, log_id, op_type, abnormal, action, data_class, "
          "table_name, database_name, field_name, "
          "(NOT json_ok) OR (class_text <> '' AND data_class IS NULL) OR (affect_text <> '' AND rows_affected IS NULL) "
          "OR (ts_text <> '' AND event_ms IS NULL) AS parse_error, raw_log")
RULE = "msg_offset, log_id, user_id, interface_no, event_time"

UNIFY_LOG_FIELDS = over_logs(
    f"SELECT {COMMON}, result, target_user_text AS target_user_id, target_roles_text AS target_role_ids, "
    "perm_before, perm_after, use_time, rows_affected FROM stamped")
ROUTE_LOG_FAMILIES = over_logs("SELECT msg_offset, is_login, is_auth, is_access FROM stamped")
NORMALIZE_LOGIN_LOGS = over_logs(f"SELECT {COMMON}, result FROM stamped WHERE is_login")
NORMALIZE_AUTH_LOGS = over_logs(
    f"SELECT {COMMON}, target_user_text AS target_user_id, target_roles_text AS target_role_ids, "
    "perm_before, perm_after FROM stamped WHERE is_auth")
NORMALIZE_ACCESS_LOGS = over_logs(f"SELECT {COMMON}, use_time, rows_affected FROM stamped WHERE is_access")
ATTRIBUTE_ACCOUNTS = over_logs("SELECT msg_offset, raw_user_id, user_id, send_to FROM stamped")
NORMALIZE_EVENT_TIME = over_logs(
    "SELECT msg_offset, ts_text, event_ms, event_time, strftime(event_time, '%Y%m%d%H%M%S') AS local_text, "
    "strftime(event_time, '%Y-%m-%d %H:%M:%S') AS local_second, CAST(local_hour AS INTEGER) AS local_hour "
    "FROM stamped")
CLEAN_LOG_VALUES = over_logs(
    "SELECT msg_offset, command_text AS command, target_user_text AS target_user_id, "
    "target_roles_text AS target_role_ids, data_class, rows_affected, "
    "(NOT json_ok) OR (class_text <> '' AND data_class IS NULL) OR (affect_text <> '' AND rows_affected IS NULL) "
    "OR (ts_text <> '' AND event_ms IS NULL) AS parse_error FROM stamped")

OFF_HOURS = "coalesce(local_hour < 9 OR local_hour >= 18, false)"
OFF_HOURS_LOGIN = over_logs(
    f"SELECT {RULE}, CAST({OFF_HOURS} AS INTEGER) AS is_violation, "
    f"CASE WHEN {OFF_HOURS} THEN ts_text || interface_no ELSE '' END AS incident_tag "
    "FROM stamped WHERE is_login AND raw_user_id <> ''")
OFF_HOURS_AUTHORIZATION = over_logs(
    f"SELECT {RULE}, CAST({OFF_HOURS} AS INTEGER) AS is_violation, "
    f"CASE WHEN {OFF_HOURS} THEN stamp ELSE '' END AS incident_tag "
    "FROM stamped WHERE is_auth AND raw_user_id <> ''")
SAME_PERMS = "(perm_before = perm_after AND perm_before <> '')"
UNCHANGED_PERMISSION_GRANT = over_logs(
    f"SELECT {RULE}, CAST({SAME_PERMS} AS INTEGER) AS is_violation, "
    f"CASE WHEN {SAME_PERMS} THEN stamp ELSE '' END AS incident_tag, perm_before, perm_after "
    "FROM stamped WHERE is_auth AND raw_user_id <> ''")
LARGE = "coalesce(rows_affected >= 100000, false)"
LARGE_RESULT_QUERY = over_logs(
    f"SELECT {RULE}, CAST({LARGE} AS INTEGER) AS is_violation, "
    f"CASE WHEN {LARGE} THEN stamp ELSE '' END AS incident_tag, rows_affected "
    "FROM stamped WHERE is_access AND lower(log_type) = 'sensitivelog' AND action = 'select'")
DELETE_OPERATION = over_logs(
    f"SELECT {RULE}, CAST(action = 'delete' AS INTEGER) AS is_violation, "
    "CASE WHEN action = 'delete' THEN stamp ELSE '' END AS incident_tag, action "
    "FROM stamped WHERE is_access AND lower(log_type) = 'sensitivelog'")
DDL_OPERATION = over_logs(
    f"SELECT {RULE}, CAST(action = 'other' AS INTEGER) AS is_violation, "
    "CASE WHEN action = 'other' THEN stamp ELSE '' END AS incident_tag, action "
    "FROM stamped WHERE is_access AND lower(log_type) = 'sensitivelog'")
API_CALL_AUDIT = over_logs(
    f"SELECT {RULE}, 0 AS is_violation, stamp AS incident_tag "
    "FROM stamped WHERE is_access AND lower(log_type) = 'apilog'")

DEPARTED = "coalesce(d.hr_status <> 'A', true)"
DEPARTED_USER_LOGIN = over_logs(
    f"SELECT s.msg_offset, s.log_id, s.user_id, s.interface_no, s.event_time, "
    f"CAST({DEPARTED} AS INTEGER) AS is_violation, CASE WHEN {DEPARTED} THEN s.stamp ELSE '' END AS incident_tag, "
    "d.hr_status FROM stamped s JOIN user_directory d ON d.username = s.user_id "
    "WHERE s.is_login AND s.raw_user_id <> ''")
DEPARTED_USER_ANY_ACTIVITY = over_logs(
    "SELECT s.msg_offset, CASE WHEN s.is_login THEN 'login' WHEN s.is_auth THEN 'auth' ELSE 'access' END AS family, "
    f"s.user_id, d.hr_status, CAST({DEPARTED} AS INTEGER) AS is_violation "
    "FROM stamped s JOIN user_directory d ON d.username = s.user_id "
    "WHERE (s.is_login OR s.is_auth OR s.is_access) AND s.raw_user_id <> ''")
NON_DIRECTORY_ACCOUNT = over_logs(
    "SELECT s.msg_offset, s.log_id, s.raw_user_id, s.event_time, CAST(d.username IS NULL AS INTEGER) AS is_violation "
    "FROM stamped s LEFT JOIN user_directory d ON d.username = s.raw_user_id "
    "WHERE s.is_auth AND s.raw_user_id <> ''")


def watched_authorization(watch_type: int) -> str:
    flagged = f"coalesce(w.user_type = {watch_type} AND s.abnormal <> '', false)"
    return over_logs(
        "SELECT s.msg_offset, s.log_id, s.raw_user_id, s.event_time, w.user_type AS watch_type, s.abnormal, "
        f"CAST({flagged} AS INTEGER) AS is_violation "
        "FROM stamped s JOIN watch_list w ON w.username = s.raw_user_id "
        "WHERE s.is_auth AND s.raw_user_id <> ''")


KEY_OBJECT_AUTHORIZATION = watched_authorization(3)
DB_OS_USER_CHANGE = watched_authorization(2)
KEY_OBJECT_UPDATE_COUNTS = over_logs(
    "SELECT raw_user_id, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS local_second, action, count(*) AS count "
    "FROM stamped WHERE is_access AND raw_user_id <> '' AND action = 'update' AND abnormal <> '' "
    "AND event_ms IS NOT NULL "
    "AND raw_user_id IN (SELECT CAST(user_id AS VARCHAR) FROM watch_list WHERE user_type = 3) "
    "GROUP BY 1, 2, 3")
USER_DIRECTORY_SCAN = "SELECT username, hr_status FROM user_directory"
WATCH_LIST_SCAN = "SELECT user_id, username, user_type AS watch_type FROM watch_list"
ARCHIVE_PERIOD_SCAN = ("SELECT row_key, value, log_date FROM log_archive "
                       "WHERE log_date >= DATE '2026-04-01' AND log_date < DATE '2026-05-01'")

ANY_FAMILY = "(is_login OR is_auth OR is_access) AND user_id <> '' AND event_ms IS NOT NULL"
SEQUENCE_ORDER = "ORDER BY event_ms, log_id, raw_log, msg_offset"

NEW_IP_FOR_ACCOUNT = over_logs_with(
    f"seen AS (SELECT user_id, ip, event_ms, msg_offset FROM stamped WHERE {ANY_FAMILY} AND ip <> ''),\n"
    "firsts AS (SELECT user_id, ip, min(event_ms) AS first_ms FROM seen GROUP BY user_id, ip)",
    "SELECT f.user_id, f.ip, epoch_ms(f.first_ms) AS first_seen, "
    "(SELECT min(s.msg_offset) FROM seen s WHERE s.user_id = f.user_id AND s.ip = f.ip "
    " AND s.event_ms = f.first_ms) AS msg_offset, "
    "EXISTS (SELECT 1 FROM seen s WHERE s.user_id = f.user_id AND s.ip <> f.ip AND s.event_ms < f.first_ms) AS is_new "
    "FROM firsts f")
SHARED_IP_ACCOUNTS = over_logs(
    "SELECT ip, CAST(event_time AS DATE) AS local_date, count(DISTINCT user_id) AS accounts, count(*) AS events "
    f"FROM stamped WHERE {ANY_FAMILY} AND ip <> '' GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 5")
DORMANT_ACCOUNT_REACTIVATION = over_logs_with(
    "ordered AS (SELECT msg_offset, user_id, event_ms, "
    f"lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, msg_offset) AS prev_ms FROM stamped WHERE {ANY_FAMILY})",
    "SELECT msg_offset, user_id, epoch_ms(prev_ms) AS previous_time, epoch_ms(event_ms) AS event_time "
    "FROM ordered WHERE event_ms - prev_ms > 2592000000")
PERMISSION_CHANGE_HISTORY = over_logs_with(
    "changes AS (SELECT min(msg_offset) AS msg_offset, target_user_text AS target_user_id, user_id, action, "
    "perm_before, perm_after, event_ms, log_id, raw_log FROM stamped "
    "WHERE is_auth AND target_user_text <> '' AND event_ms IS NOT NULL "
    "GROUP BY target_user_text, user_id, action, perm_before, perm_after, event_ms, log_id, raw_log),\n"
    "ordered AS (SELECT *, row_number() OVER w AS seq, lag(perm_after) OVER w AS prev_after FROM changes "
    f"WINDOW w AS (PARTITION BY target_user_id {SEQUENCE_ORDER}))",
    "SELECT msg_offset, target_user_id, user_id, action, perm_before, perm_after, epoch_ms(event_ms) AS event_time, "
    "seq, coalesce(perm_before <> prev_after, false) AS mismatch FROM ordered")
LOGIN_SESSIONS = over_logs_with(
    "marks AS (SELECT min(msg_offset) AS msg_offset, user_id, action, event_ms, log_id, raw_log, interface_no "
    "FROM stamped WHERE is_login AND raw_user_id <> '' AND event_ms IS NOT NULL AND result = 'success' "
    "AND action IN ('login', 'logout') GROUP BY user_id, action, event_ms, log_id, raw_log, interface_no),\n"
    "ordered AS (SELECT *, lead(action) OVER w AS next_action, lead(event_ms) OVER w AS next_ms FROM marks "
    f"WINDOW w AS (PARTITION BY user_id {SEQUENCE_ORDER}))",
    "SELECT msg_offset, user_id, epoch_ms(event_ms) AS start_time, "
    "CASE WHEN next_action = 'logout' THEN epoch_ms(next_ms) ELSE epoch_ms(event_ms) END AS end_time, "
    "coalesce(next_action = 'logout', false) AS ended, interface_no FROM ordered WHERE action = 'login'")
FAILURES_THEN_SUCCESS_LOGIN = over_logs_with(
    "attempts AS (SELECT min(msg_offset) AS msg_offset, user_id, result, event_ms, log_id, raw_log "
    "FROM stamped WHERE is_login AND raw_user_id <> '' AND event_ms IS NOT NULL "
    "GROUP BY user_id, result, event_ms, log_id, raw_log),\n"
    "ordered AS (SELECT *, row_number() OVER w AS rn, "
    "max(CASE WHEN result <> 'fail' THEN rn0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS break_rn "
    "FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ms, log_id, raw_log, msg_offset) AS rn0 "
    "FROM attempts) "
    f"WINDOW w AS (PARTITION BY user_id {SEQUENCE_ORDER}))",
    "SELECT s.msg_offset, s.user_id, epoch_ms(s.event_ms) AS event_time, count(*) AS failures, "
    "epoch_ms(min(f.event_ms)) AS first_failure FROM ordered s JOIN ordered f "
    "ON f.user_id = s.user_id AND f.rn > coalesce(s.break_rn, 0) AND f.rn < s.rn "
    "AND f.event_ms >= s.event_ms - 600000 "
    "WHERE s.result = 'success' GROUP BY s.msg_offset, s.user_id, s.event_ms HAVING count(*) >= 5")
GRANT_REVOKE_SAME_DAY = over_logs_with(
    "changes AS (SELECT min(msg_offset) AS msg_offset, target_user_text AS target, user_id, action, event_ms "
    "FROM stamped WHERE is_auth AND target_user_text <> '' AND event_ms IS NOT NULL AND action IN ('add', 'del') "
    "GROUP BY raw_log, target_user_text, user_id, action, event_ms)",
    "SELECT g.target AS target_user_id, g.msg_offset AS grant_offset, r.msg_offset AS revoke_offset, "
    "g.user_id AS grant_user, r.user_id AS revoke_user, r.event_ms - g.event_ms AS gap_ms "
    "FROM changes g JOIN changes r ON g.target = r.target AND g.action = 'add' AND r.action = 'del' "
    "AND r.event_ms > g.event_ms AND r.event_ms - g.event_ms <= 86400000 "
    "WHERE NOT EXISTS (SELECT 1 FROM changes x WHERE x.target = g.target "
    "AND x.event_ms > g.event_ms AND x.event_ms < r.event_ms)")
QUERY_VOLUME_ROLLUP = over_logs_with(
    "reads AS (SELECT DISTINCT raw_log, user_id, rows_affected, CAST(event_time AS DATE) AS day FROM stamped "
    "WHERE is_access AND action IN ('select', 'export') AND rows_affected IS NOT NULL AND event_ms IS NOT NULL)",
    "SELECT user_id, 'day' AS grain, day AS period_start, count(*) AS queries, "
    "CAST(sum(rows_affected) AS BIGINT) AS rows_read FROM reads GROUP BY 1, 3 "
    "UNION ALL SELECT user_id, 'week', CAST(date_trunc('week', day) AS DATE), count(*), "
    "CAST(sum(rows_affected) AS BIGINT) FROM reads GROUP BY 1, 3 "
    "UNION ALL SELECT user_id, 'month', CAST(date_trunc('month', day) AS DATE), count(*), "
    "CAST(sum(rows_affected) AS BIGINT) FROM reads GROUP BY 1, 3")

ROUTED = "(is_login OR is_auth OR is_access)"
REASON = (f"CASE WHEN NOT json_ok THEN 'malformed' WHEN NOT {ROUTED} THEN 'no_family' "
          "WHEN event_ms IS NULL THEN 'bad_time' "
          "WHEN (class_text <> '' AND data_class IS NULL) OR (affect_text <> '' AND rows_affected IS NULL) "
          "THEN 'bad_number' END")
MALFORMED_LOG_QUARANTINE = over_logs_with(
    f"checked AS (SELECT msg_offset, raw_log AS value, {REASON} AS reason FROM stamped)",
    "SELECT msg_offset, value, reason FROM checked WHERE reason IS NOT NULL")
PARSE_ERROR_RATE_BY_INTERFACE = (
    "WITH messages AS (SELECT msg_offset, value, arrival_time FROM log_messages),\n"
    f"{UNIFIED_STEPS},\nchecked AS (SELECT interface_no, CAST(arrival_time AS DATE) AS arrival_date, "
    f"{REASON} AS reason FROM stamped)\n"
    "SELECT interface_no, arrival_date, count(*) AS messages, count(reason) AS rejected, "
    "count(*) FILTER (WHERE reason = 'malformed') AS malformed, count(*) FILTER (WHERE reason = 'no_family') "
    "AS no_family, count(*) FILTER (WHERE reason = 'bad_time') AS bad_time, "
    "count(*) FILTER (WHERE reason = 'bad_number') AS bad_number, count(reason) / count(*) AS rejected_share "
    "FROM checked GROUP BY 1, 2")
REDELIVERY_REPORT = (
    "SELECT value, count(*) AS copies, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, "
    "min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival FROM log_messages "
    "WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2")
EMIT_ONCE = (
    "SELECT min(msg_offset) AS msg_offset, value, arg_min(arrival_time, msg_offset) AS arrival_time "
    "FROM log_messages WHERE value IS NOT NULL GROUP BY value")
PRODUCER_ARRIVAL_LAG = (
    "WITH messages AS (SELECT msg_offset, value, arrival_time FROM log_messages),\n"
    f"{UNIFIED_STEPS},\nlags AS (SELECT interface_no, CAST(event_time AS DATE) AS event_date, "
    f"epoch_ms(arrival_time) - event_ms AS lag_ms FROM stamped WHERE {ROUTED} AND event_ms IS NOT NULL)\n"
    "SELECT interface_no, event_date, count(*) AS messages, count(*) FILTER (WHERE lag_ms > 600000) "
    "AS late_messages, max(lag_ms) AS max_lag_ms, min(lag_ms) AS min_lag_ms FROM lags GROUP BY 1, 2")
LATE_EVENT_REPORT = (
    "WITH messages AS (SELECT msg_offset, value, arrival_time FROM log_messages),\n"
    f"{UNIFIED_STEPS},\nmarked AS (SELECT msg_offset, interface_no, event_ms, arrival_time, "
    f"max(CASE WHEN {ROUTED} THEN event_ms END) OVER (ORDER BY msg_offset "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before FROM stamped)\n"
    "SELECT msg_offset, interface_no, epoch_ms(event_ms) AS event_time, arrival_time, "
    "max_before - event_ms AS delay_ms FROM marked "
    "WHERE event_ms IS NOT NULL AND event_ms < max_before - 3600000")


def _key_case(container: str) -> str:
    whens = " ".join(f"WHEN '{name}' THEN '{field}'" for field, names in CONTAINER_KEYS[container].items()
                     for name in names)
    return f"CASE spelling {whens} ELSE '(unknown)' END"


_CONTAINER_OBJECTS = {"root": "root_obj", "base": "base_obj", "operation": "operation_obj",
                      "act": "act_obj", "optional": "opt_obj"}
PRODUCER_KEY_SPELLING_PROFILE = over_logs_with(
    "found AS (" + " UNION ALL ".join(
        f"SELECT msg_offset, interface_no, '{c}' AS container, unnest(list_distinct(json_keys({obj}))) AS spelling "
        f"FROM stamped WHERE json_ok AND {obj} IS NOT NULL" for c, obj in _CONTAINER_OBJECTS.items()) + "),\n"
    "named AS (SELECT interface_no, container, CASE container " + " ".join(
        f"WHEN '{c}' THEN {_key_case(c)}" for c in _CONTAINER_OBJECTS) + " END AS key, spelling FROM found)",
    "SELECT interface_no, container, key, spelling, count(*) AS messages FROM named GROUP BY 1, 2, 3, 4")

ACCOUNT_ACTIVITY_OUTLIERS = over_logs_with(
    "daily AS (SELECT user_id, CAST(event_time AS DATE) AS local_date, count(*) AS events FROM stamped "
    f"WHERE {ROUTED} AND user_id <> '' AND event_ms IS NOT NULL GROUP BY 1, 2),\n"
    "spans AS (SELECT user_id, min(local_date) AS first_day, max(local_date) AS last_day FROM daily GROUP BY 1),\n"
    "calendar AS (SELECT s.user_id, CAST(d AS DATE) AS local_date, coalesce(y.events, 0) AS events FROM spans s, "
    "generate_series(CAST(s.first_day AS TIMESTAMP), CAST(s.last_day AS TIMESTAMP), INTERVAL 1 DAY) t(d) "
    "LEFT JOIN daily y ON y.user_id = s.user_id AND y.local_date = CAST(d AS DATE)),\n"
    "stats AS (SELECT user_id, avg(events) AS mean, stddev_pop(events) AS stddev, count(*) AS days "
    "FROM calendar GROUP BY 1)",
    "SELECT d.user_id, d.local_date, d.events, s.mean, s.stddev FROM daily d JOIN stats s USING (user_id) "
    "WHERE s.days >= 7 AND s.stddev > 0 AND d.events > s.mean + 4 * s.stddev")
GRANT_EDGES = over_logs(
    "SELECT DISTINCT user_id AS src, target_user_text AS dst FROM stamped "
    "WHERE is_auth AND action = 'add' AND user_id <> '' AND target_user_text <> ''")
ROUTED_ACCOUNT_ROWS = over_logs(
    f"SELECT user_id, count(*) AS n FROM stamped WHERE {ROUTED} AND user_id <> '' GROUP BY 1")
ROUTED_LAGS = (
    "WITH messages AS (SELECT msg_offset, value, arrival_time FROM log_messages),\n"
    f"{UNIFIED_STEPS}\nSELECT interface_no, epoch_ms(arrival_time) - event_ms AS lag_ms FROM stamped "
    f"WHERE {ROUTED} AND event_ms IS NOT NULL")
DISTINCT_ACCOUNTS = over_logs(
    "SELECT interface_no, CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS accounts "
    f"FROM stamped WHERE {ROUTED} AND user_id <> '' AND event_ms IS NOT NULL GROUP BY 1, 2")
SELECT_ROWS_AFFECTED = over_logs(
    "SELECT user_id, rows_affected FROM (SELECT DISTINCT raw_log, user_id, rows_affected FROM stamped "
    "WHERE is_access AND action = 'select' AND rows_affected IS NOT NULL)")

def over_archive(select: str, start: str = "2026-04-01", end: str = "2026-05-01") -> str:
    """The flattening steps over one month of ``log_archive``, then ``select``."""
    return ("WITH messages AS (SELECT row_key, value FROM log_archive "
            f"WHERE log_date >= DATE '{start}' AND log_date < DATE '{end}'),\n{UNIFIED_STEPS}\n{select}")


LOCAL_SECOND = "CASE WHEN event_ms IS NOT NULL THEN strftime(event_time, '%Y-%m-%d %H:%M:%S') END"
MONTHLY_ACCESS_EXPORT = over_archive(
    "SELECT row_key, interface_no AS platform, log_id AS original_log_id, raw_user_id AS account, "
    f"user_type AS account_type, action AS cmd, {LOCAL_SECOND} AS start_time, rows_affected AS output, "
    "hostname AS device, client FROM stamped WHERE is_access AND lower(log_type) = 'sensitivelog'")
MONTHLY_AUTHORIZATION_EXPORT = over_archive(
    "SELECT row_key, log_type AS infotype, interface_no AS interface, raw_user_id AS user_id, user_type, hostname, "
    f"client, ip, {LOCAL_SECOND} AS timestamp, log_id AS original_log_id, command_text AS original_cmd, "
    "op_type AS type, action AS do, target_user_text AS target_user_id, perm_before AS original, "
    "perm_after AS now, abnormal, data_class AS classes, database_name, table_name, field_name "
    "FROM stamped WHERE is_auth AND lower(log_type) = 'authlog'")
ARCHIVE_RULE_REPLAY = over_archive(
    f"SELECT 'off_hours_login' AS rule, row_key, CAST({OFF_HOURS} AS INTEGER) AS is_violation, "
    f"CASE WHEN {OFF_HOURS} THEN ts_text || interface_no ELSE '' END AS incident_tag "
    "FROM stamped WHERE is_login AND raw_user_id <> '' "
    f"UNION ALL SELECT 'off_hours_authorization', row_key, CAST({OFF_HOURS} AS INTEGER), "
    f"CASE WHEN {OFF_HOURS} THEN stamp ELSE '' END FROM stamped WHERE is_auth AND raw_user_id <> '' "
    f"UNION ALL SELECT 'unchanged_permission_grant', row_key, CAST({SAME_PERMS} AS INTEGER), "
    f"CASE WHEN {SAME_PERMS} THEN stamp ELSE '' END FROM stamped WHERE is_auth AND raw_user_id <> '' "
    f"UNION ALL SELECT 'large_result_query', row_key, CAST({LARGE} AS INTEGER), CASE WHEN {LARGE} THEN stamp "
    "ELSE '' END FROM stamped WHERE is_access AND lower(log_type) = 'sensitivelog' AND action = 'select' "
    "UNION ALL SELECT 'delete_operation', row_key, CAST(action = 'delete' AS INTEGER), "
    "CASE WHEN action = 'delete' THEN stamp ELSE '' END FROM stamped "
    "WHERE is_access AND lower(log_type) = 'sensitivelog' "
    "UNION ALL SELECT 'ddl_operation', row_key, CAST(action = 'other' AS INTEGER), "
    "CASE WHEN action = 'other' THEN stamp ELSE '' END FROM stamped "
    "WHERE is_access AND lower(log_type) = 'sensitivelog' "
    "UNION ALL SELECT 'api_call_audit', row_key, 0, stamp FROM stamped WHERE is_access AND lower(log_type) = 'apilog' "
    f"UNION ALL SELECT 'departed_user_login', s.row_key, CAST({DEPARTED} AS INTEGER), "
    f"CASE WHEN {DEPARTED} THEN s.stamp ELSE '' END FROM stamped s JOIN user_directory d ON d.username = s.user_id "
    "WHERE s.is_login AND s.raw_user_id <> ''")

QUERIES = {
    "monthly_access_export": MONTHLY_ACCESS_EXPORT,
    "monthly_authorization_export": MONTHLY_AUTHORIZATION_EXPORT,
    "archive_rule_replay": ARCHIVE_RULE_REPLAY,
    "account_activity_outliers": ACCOUNT_ACTIVITY_OUTLIERS,
    "malformed_log_quarantine": MALFORMED_LOG_QUARANTINE,
    "parse_error_rate_by_interface": PARSE_ERROR_RATE_BY_INTERFACE,
    "redelivery_report": REDELIVERY_REPORT,
    "emit_once": EMIT_ONCE,
    "producer_arrival_lag": PRODUCER_ARRIVAL_LAG,
    "late_event_report": LATE_EVENT_REPORT,
    "producer_key_spelling_profile": PRODUCER_KEY_SPELLING_PROFILE,
    "new_ip_for_account": NEW_IP_FOR_ACCOUNT,
    "shared_ip_accounts": SHARED_IP_ACCOUNTS,
    "dormant_account_reactivation": DORMANT_ACCOUNT_REACTIVATION,
    "permission_change_history": PERMISSION_CHANGE_HISTORY,
    "login_sessions": LOGIN_SESSIONS,
    "failures_then_success_login": FAILURES_THEN_SUCCESS_LOGIN,
    "grant_revoke_same_day": GRANT_REVOKE_SAME_DAY,
    "query_volume_rollup": QUERY_VOLUME_ROLLUP,
    "unify_log_fields": UNIFY_LOG_FIELDS,
    "route_log_families": ROUTE_LOG_FAMILIES,
    "normalize_login_logs": NORMALIZE_LOGIN_LOGS,
    "normalize_auth_logs": NORMALIZE_AUTH_LOGS,
    "normalize_access_logs": NORMALIZE_ACCESS_LOGS,
    "attribute_accounts": ATTRIBUTE_ACCOUNTS,
    "normalize_event_time": NORMALIZE_EVENT_TIME,
    "clean_log_values": CLEAN_LOG_VALUES,
    "off_hours_login": OFF_HOURS_LOGIN,
    "off_hours_authorization": OFF_HOURS_AUTHORIZATION,
    "unchanged_permission_grant": UNCHANGED_PERMISSION_GRANT,
    "large_result_query": LARGE_RESULT_QUERY,
    "delete_operation": DELETE_OPERATION,
    "ddl_operation": DDL_OPERATION,
    "api_call_audit": API_CALL_AUDIT,
    "departed_user_login": DEPARTED_USER_LOGIN,
    "departed_user_any_activity": DEPARTED_USER_ANY_ACTIVITY,
    "non_directory_account": NON_DIRECTORY_ACCOUNT,
    "key_object_authorization": KEY_OBJECT_AUTHORIZATION,
    "db_os_user_change": DB_OS_USER_CHANGE,
    "key_object_update_counts": KEY_OBJECT_UPDATE_COUNTS,
    "user_directory_scan": USER_DIRECTORY_SCAN,
    "watch_list_scan": WATCH_LIST_SCAN,
    "archive_period_scan": ARCHIVE_PERIOD_SCAN,
}
