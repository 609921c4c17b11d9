"""Monthly audit exports and rule backfills over the log archive.

The archive is read one calendar month at a time (the month predicate
reaches the scan, so only that month's partitions are read).  Exports are
plain projections of the normalised rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_fields
from auditlens.plans import presets

REPLAY_RULES = ["off_hours_login", "off_hours_authorization", "unchanged_permission_grant", "large_result_query",
                "delete_operation", "ddl_operation", "api_call_audit", "departed_user_login"]


def _local_second(tz: str):
    return F.when(F.col("event_ms").isNotNull(), local_fields(F.col("event_ms"), tz)["local_second"])


def monthly_access_export(access: DataFrame, tz: str = "UTC") -> DataFrame:
    """Sensitive-data logs in the audit export layout."""
    rows = access.where(F.lower(F.col("log_type")) == "sensitivelog")
    return rows.select(
        "row_key", F.col("interface_no").alias("platform"), F.col("log_id").alias("original_log_id"),
        F.col("raw_user_id").alias("account"), F.col("user_type").alias("account_type"),
        F.col("action").alias("cmd"), _local_second(tz).alias("start_time"), F.col("rows_affected").alias("output"),
        F.col("hostname").alias("device"), "client")


def monthly_authorization_export(auths: DataFrame, tz: str = "UTC") -> DataFrame:
    """Authorization logs (``authlog`` only) in the user-authority layout."""
    rows = auths.where(F.lower(F.col("log_type")) == "authlog")
    return rows.select(
        "row_key", F.col("log_type").alias("infotype"), F.col("interface_no").alias("interface"),
        F.col("raw_user_id").alias("user_id"), "user_type", "hostname", "client", "ip",
        _local_second(tz).alias("timestamp"), F.col("log_id").alias("original_log_id"),
        F.col("command").alias("original_cmd"), F.col("op_type").alias("type"), F.col("action").alias("do"),
        "target_user_id", F.col("perm_before").alias("original"), F.col("perm_after").alias("now"), "abnormal",
        F.col("data_class").alias("classes"), "database_name", "table_name", "field_name")


def archive_rule_replay(fam: presets.Families, directory: DataFrame, tz: str = "UTC",
                        rules: list[str] = REPLAY_RULES) -> DataFrame:
    """The stateless and lookup rules over archived rows, keyed by row key."""
    parts = [presets.rule_rows(r, fam, directory, None, tz).select(
        F.lit(r).alias("rule"), "row_key", F.col("is_violation").cast("int"), "incident_tag") for r in rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
