"""Single-row audit rules.

Each rule takes a normalised family table and returns every in-scope row
with a 0/1 ``is_violation`` verdict and an ``incident_tag``.  The rules are
pure column expressions: no shuffle, no state, so the same function serves
batch DataFrames, archived months and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_fields

# Working hours are 09:00:00 to 17:59:59 local time.
WORK_START_HOUR = 9
WORK_END_HOUR = 18
# A select returning at least this many rows is a large result.
LARGE_RESULT_ROWS = 100000


def stamp() -> Column:
    """Event stamp: timestamp text and producer, joined by an underscore."""
    return F.concat(F.col("ts_text"), F.lit("_"), F.col("interface_no"))


def with_user(df: DataFrame) -> DataFrame:
    """Keep rows that carry a raw user id (non-members of a family carry none)."""
    return df.where(F.col("raw_user_id") != "")


def _verdict(df: DataFrame, flagged: Column, tag: Column | None = None) -> DataFrame:
    flagged = F.coalesce(flagged, F.lit(False))
    tag = stamp() if tag is None else tag
    return df.withColumns({
        "is_violation": flagged.cast("int"),
        "incident_tag": F.when(flagged, tag).otherwise(F.lit("")),
    })


def outside_working_hours(tz: str = "UTC") -> Column:
    hour = local_fields(F.col("event_ms"), tz)["local_hour"]
    return F.when(F.col("event_ms").isNotNull(), (hour < WORK_START_HOUR) | (hour >= WORK_END_HOUR))


def off_hours_login(logins: DataFrame, tz: str = "UTC") -> DataFrame:
    """Login events, logouts and failures included, outside working hours.

    The tag of this rule joins timestamp text and producer with no separator.
    """
    tag = F.concat(F.col("ts_text"), F.col("interface_no"))
    return _verdict(with_user(logins), outside_working_hours(tz), tag)


def off_hours_authorization(auths: DataFrame, tz: str = "UTC") -> DataFrame:
    """Authorization events outside working hours."""
    return _verdict(with_user(auths), outside_working_hours(tz))


def unchanged_permission_grant(auths: DataFrame) -> DataFrame:
    """Authorization events whose permissions before and after are equal and set."""
    same = (F.col("perm_before") == F.col("perm_after")) & (F.col("perm_before") != "")
    return _verdict(with_user(auths), same)


def _sensitive(access: DataFrame) -> DataFrame:
    return access.where(F.lower(F.col("log_type")) == "sensitivelog")


def large_result_query(access: DataFrame, threshold: int = LARGE_RESULT_ROWS) -> DataFrame:
    """Sensitive-data selects returning at least ``threshold`` rows."""
    selects = _sensitive(access).where(F.col("action") == "select")
    return _verdict(selects, F.col("rows_affected") >= F.lit(threshold))


def delete_operation(access: DataFrame) -> DataFrame:
    """Sensitive-data operations whose action is exactly ``delete``."""
    return _verdict(_sensitive(access), F.col("action") == "delete")


def ddl_operation(access: DataFrame) -> DataFrame:
    """Sensitive-data operations whose action is ``other`` (schema changes)."""
    return _verdict(_sensitive(access), F.col("action") == "other")


def api_call_audit(access: DataFrame) -> DataFrame:
    """Every API call, recorded with verdict 0 and its stamp."""
    calls = access.where(F.lower(F.col("log_type")) == "apilog")
    return calls.withColumns({"is_violation": F.lit(0), "incident_tag": stamp()})
