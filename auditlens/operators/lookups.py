"""Rules that join log events with the user directory or the watch list.

Lookup tables grow with the number of accounts, not with the number of log
events, but they are not bounded by construction.  ``lookup_join`` counts the
lookup side and broadcasts it only under a row bound; beyond it the join is a
shuffle join on the account key, and adaptive execution splits a hot
account's partition (skew join) instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_fields
from auditlens.operators.rules import stamp, with_user

# Largest lookup broadcast to every executor; a directory entry is ~50 bytes.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the lookup holds at most ``max_rows`` rows."""
    if lookup.isStreaming:
        return lookup
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def lookup_join(events: DataFrame, lookup: DataFrame, on: Column, how: str,
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    return events.join(bounded_broadcast(lookup, max_rows), on, how)


def departed_user_login(logins: DataFrame, directory: DataFrame) -> DataFrame:
    """Logins of directory users whose HR status is not exactly ``A``.

    Unlisted users give no row; a name listed twice gives two rows.
    """
    d = directory.select(F.col("username").alias("__dir_user"), "hr_status")
    joined = lookup_join(with_user(logins), d, F.col("user_id") == F.col("__dir_user"), "inner")
    flagged = ~F.coalesce(F.col("hr_status") == "A", F.lit(False))
    return joined.drop("__dir_user").withColumns({
        "is_violation": flagged.cast("int"),
        "incident_tag": F.when(flagged, stamp()).otherwise(F.lit("")),
    })


def _watched_authorization(auths: DataFrame, watch: DataFrame, watch_type: int) -> DataFrame:
    w = watch.select(F.col("username").alias("__watch_user"), "watch_type")
    joined = lookup_join(with_user(auths), w, F.col("raw_user_id") == F.col("__watch_user"), "inner")
    flagged = F.coalesce((F.col("watch_type") == watch_type) & (F.col("abnormal") != ""), F.lit(False))
    return joined.drop("__watch_user").withColumn("is_violation", flagged.cast("int"))


def key_object_authorization(auths: DataFrame, watch: DataFrame) -> DataFrame:
    """Abnormal authorization events by key-object (type 3) watched accounts."""
    return _watched_authorization(auths, watch, 3)


def db_os_user_change(auths: DataFrame, watch: DataFrame) -> DataFrame:
    """Abnormal authorization events by database or OS (type 2) watched accounts."""
    return _watched_authorization(auths, watch, 2)


def non_directory_account(auths: DataFrame, directory: DataFrame) -> DataFrame:
    """Authorization events whose unsplit actor id is not in the directory.

    A left join keeps the clean rows too: one row per matching directory
    entry, or one flagged row when there is none.
    """
    d = directory.select(F.col("username").alias("__dir_user"))
    joined = lookup_join(with_user(auths), d, F.col("raw_user_id") == F.col("__dir_user"), "left")
    return joined.withColumn("is_violation", F.col("__dir_user").isNull().cast("int")).drop("__dir_user")


def key_object_updates(access: DataFrame, watch: DataFrame) -> DataFrame:
    """Abnormal ``update`` events whose raw id is a type-3 watched account id.

    A semi join, so repeated watch entries do not multiply events.
    """
    keys = watch.where(F.col("watch_type") == 3).select(
        F.col("user_id").cast("string").alias("__watch_id"))
    events = with_user(access).where(
        (F.col("action") == "update") & (F.col("abnormal") != "") & F.col("event_ms").isNotNull())
    return lookup_join(events, keys, F.col("raw_user_id") == F.col("__watch_id"), "left_semi")


def key_object_update_counts(access: DataFrame, watch: DataFrame, tz: str = "UTC") -> DataFrame:
    """Count abnormal key-object updates per account, local second and action.

    Ordered by count, then local second, both descending.
    """
    updates = key_object_updates(access, watch)
    counted = (updates.withColumn("local_second", local_fields(F.col("event_ms"), tz)["local_second"])
               .groupBy("raw_user_id", "local_second", "action").count())
    return counted.orderBy(F.col("count").desc(), F.col("local_second").desc(),
                           F.col("raw_user_id"), F.col("action"))


def departed_user_any_activity(unified: DataFrame, directory: DataFrame) -> DataFrame:
    """Any login, authorization or access event by a non-active directory user."""
    family = (F.when(F.col("is_login"), F.lit("login"))
              .when(F.col("is_auth"), F.lit("auth"))
              .when(F.col("is_access"), F.lit("access")))
    events = with_user(unified.where(F.col("is_login") | F.col("is_auth") | F.col("is_access")))
    events = events.withColumn("family", family)
    d = directory.select(F.col("username").alias("__dir_user"), "hr_status")
    joined = lookup_join(events, d, F.col("user_id") == F.col("__dir_user"), "inner")
    flagged = ~F.coalesce(F.col("hr_status") == "A", F.lit(False))
    return joined.drop("__dir_user").withColumn("is_violation", flagged.cast("int"))
