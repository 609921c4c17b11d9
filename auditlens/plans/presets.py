"""Rule presets: which rules run together over one log source.

Rules of a preset share one parse of the messages.  ``preset_findings``
flattens the messages once, keeps the flat rows in the shared checkpoint
folder, and derives every rule's rows from them, so ``n`` rules cost one
JSON parse instead of ``n``.  The output has one row per rule row with
the rule's name, its account and time (for reports) and its verdict.
The message texts, which only put events with the same time in order, are
sorted once for all counter rules and not kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.operators import counters, lookups, normalize, rules
from auditlens.session import materialize

LOGIN_RULES = ["off_hours_login", "departed_user_login", "daily_login_failures", "hourly_login_failures",
               "burst_login_failures", "consecutive_login_failures"]
AUTHORIZATION_RULES = ["off_hours_authorization", "unchanged_permission_grant"]
ACCESS_RULES = ["large_result_query", "delete_operation", "ddl_operation", "api_call_audit",
                "daily_query_count", "insert_burst"]
WATCH_LIST_RULES = ["key_object_authorization", "db_os_user_change", "non_directory_account"]
PRESETS = {
    "login": LOGIN_RULES,
    "authorization": AUTHORIZATION_RULES,
    "access": ACCESS_RULES,
    "watch_list": WATCH_LIST_RULES,
}
COUNTER_RULES = {"daily_login_failures", "hourly_login_failures", "burst_login_failures",
                 "consecutive_login_failures", "daily_query_count", "insert_burst"}
FINDING_COLUMNS = ["rule", "msg_offset", "user_id", "event_ms", "is_violation", "running_count", "incident_tag"]


# Flat columns that the rules read.
RULE_INPUTS = ["log_type", "interface_no", "raw_user_id", "user_id", "send_to", "ts_text", "event_ms", "event_time", "log_id", "abnormal",
               "action", "raw_log", "result", "perm_before", "perm_after", "rows_affected", *normalize.FAMILY_COLUMNS]


def rule_inputs(unified: DataFrame) -> DataFrame:
    """Flattened messages without the columns that no rule reads; columns of the caller's own are kept."""
    flat = {*normalize.UNIFIED_COLUMNS, "json_ok"} - set(RULE_INPUTS)
    return unified.select(*[c for c in unified.columns if c not in flat])


class Families:
    """The three family tables of one flattened source, cut from one parse."""

    def __init__(self, unified: DataFrame):
        self.unified = unified

    def family(self, flag: str, columns: list[str]) -> DataFrame:
        extra = [c for c in self.unified.columns
                 if c not in normalize.UNIFIED_COLUMNS + normalize.FAMILY_COLUMNS + ["json_ok"]]
        return self.unified.where(F.col(flag)).select(*extra, *[c for c in columns if c in self.unified.columns])

    @property
    def logins(self) -> DataFrame:
        return self.family("is_login", normalize.LOGIN_COLUMNS)

    @property
    def auths(self) -> DataFrame:
        return self.family("is_auth", normalize.AUTH_COLUMNS)

    @property
    def access(self) -> DataFrame:
        return self.family("is_access", normalize.ACCESS_COLUMNS)


def rule_rows(name: str, fam: Families, directory: DataFrame | None = None,
              watch: DataFrame | None = None, tz: str = "UTC") -> DataFrame:
    """Rows of one rule, with the rule's own columns."""
    makers: dict[str, Callable[[], DataFrame]] = {
        "off_hours_login": lambda: rules.off_hours_login(fam.logins, tz),
        "off_hours_authorization": lambda: rules.off_hours_authorization(fam.auths, tz),
        "unchanged_permission_grant": lambda: rules.unchanged_permission_grant(fam.auths),
        "large_result_query": lambda: rules.large_result_query(fam.access),
        "delete_operation": lambda: rules.delete_operation(fam.access),
        "ddl_operation": lambda: rules.ddl_operation(fam.access),
        "api_call_audit": lambda: rules.api_call_audit(fam.access),
        "departed_user_login": lambda: lookups.departed_user_login(fam.logins, directory),
        "daily_login_failures": lambda: counters.daily_login_failures(fam.logins, tz=tz),
        "hourly_login_failures": lambda: counters.hourly_login_failures(fam.logins),
        "burst_login_failures": lambda: counters.burst_login_failures(fam.logins),
        "consecutive_login_failures": lambda: counters.consecutive_login_failures(fam.logins),
        "daily_query_count": lambda: counters.daily_query_count(fam.access, tz=tz),
        "insert_burst": lambda: counters.insert_burst(fam.access),
        "key_object_authorization": lambda: lookups.key_object_authorization(fam.auths, watch),
        "db_os_user_change": lambda: lookups.db_os_user_change(fam.auths, watch),
        "non_directory_account": lambda: lookups.non_directory_account(fam.auths, directory),
    }
    return makers[name]()


def as_findings(name: str, rows: DataFrame) -> DataFrame:
    """One rule's rows in the common findings shape."""
    running = F.col("running_count") if name in COUNTER_RULES else F.lit(None).cast("bigint")
    tag = F.col("incident_tag") if "incident_tag" in rows.columns else F.lit(None).cast("string")
    user = F.col("user_id") if "user_id" in rows.columns else F.col("raw_user_id")
    event_ms = F.col("event_ms") if "event_ms" in rows.columns else \
        F.unix_millis(F.col("event_time"))
    return rows.select(F.lit(name).alias("rule"), "msg_offset", user.alias("user_id"), event_ms.alias("event_ms"),
                       F.col("is_violation").cast("int").alias("is_violation"),
                       running.alias("running_count"), tag.alias("incident_tag"))


def preset_findings(messages: DataFrame, rule_names: list[str], directory: DataFrame | None = None,
                    watch: DataFrame | None = None, tz: str = "UTC") -> DataFrame:
    """Union of the named rules' findings over ``messages`` (parsed once)."""
    inputs = rule_inputs(normalize.unify_log_fields(messages, with_optional=False))
    inputs = counters.in_order(inputs) if COUNTER_RULES & set(rule_names) else inputs.drop("raw_log")
    unified = materialize(inputs.drop("log_id", "send_to", "event_time"))
    fam, counted = Families(unified), Families(unified.drop("abnormal", "perm_before", "perm_after", "rows_affected"))
    parts = [as_findings(n, rule_rows(n, counted if n in COUNTER_RULES else fam, directory, watch, tz)) for n in rule_names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_preset_rules() -> list[str]:
    return LOGIN_RULES + AUTHORIZATION_RULES + ACCESS_RULES
