"""Data-quality reports on the raw log topic.

Validation reasons, per-producer error rates, key-spelling profiles,
redelivery and arrival-lag reports.  All are aggregations with map-side
partial aggregation, except the late-event report, which needs a running
maximum in delivery order: it is computed per block of consecutive offsets
with a carry-in from a one-row-per-block aggregate, never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_date
from auditlens.functions.json_fields import CONTAINER_KEYS

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
# Arrival more than this after the event time counts as a late arrival.
LATE_ARRIVAL_MS = 10 * MINUTE_MS
# Default allowed lateness of the late-event report.
ALLOWED_LATENESS_MS = HOUR_MS
# Consecutive offsets handled by one task of the running maximum.
OFFSET_BLOCK = 1 << 16
UNKNOWN_KEY = "(unknown)"
REASONS = ["malformed", "no_family", "bad_time", "bad_number"]


def routing_reason() -> Column:
    """Why a flattened message cannot be filed by family and time, or null when it can."""
    routed = F.col("is_login") | F.col("is_auth") | F.col("is_access")
    return (F.when(~F.col("json_ok"), F.lit("malformed"))
            .when(~routed, F.lit("no_family"))
            .when(F.col("event_ms").isNull(), F.lit("bad_time")))


def rejection_reason(unified: DataFrame) -> Column:
    """First failed check of a flattened message, or null when it is valid.

    Needs the ``optional`` fields (``data_class``) in ``unified``.
    """
    bad_number = F.col("data_class").isNull() | F.col("rows_affected").isNull()
    return F.coalesce(routing_reason(), F.when(bad_number, F.lit("bad_number")))


def malformed_log_quarantine(unified: DataFrame) -> DataFrame:
    """Messages that fail validation, with the first reason that applies."""
    return unified.withColumn("reason", rejection_reason(unified)).where(F.col("reason").isNotNull()) \
        .select("msg_offset", F.col("raw_log").alias("value"), "reason")


def parse_error_rate_by_interface(unified: DataFrame) -> DataFrame:
    """Per producer and UTC arrival date: messages, rejections by reason and share."""
    rows = unified.withColumns({
        "reason": rejection_reason(unified),
        "arrival_date": local_date(F.unix_millis(F.col("arrival_time")), "UTC"),
    })
    counts = [F.count(F.lit(1)).alias("messages"), F.count("reason").alias("rejected")]
    counts += [F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in REASONS]
    out = rows.groupBy("interface_no", "arrival_date").agg(*counts)
    return out.withColumn("rejected_share", F.col("rejected") / F.col("messages"))


def _known_keys(container: str) -> Column:
    """Map from each accepted spelling of a container to its logical field."""
    pairs = []
    for field, names in CONTAINER_KEYS[container].items():
        for name in names:
            pairs += [F.lit(name), F.lit(field)]
    return F.create_map(*pairs)


def producer_key_spelling_profile(unified: DataFrame) -> DataFrame:
    """Which key spellings each producer uses in each chosen container.

    ``unified`` must carry the raw text (``raw_log``) and the chosen
    container texts.  Keys are listed per message once, so ``messages``
    counts messages, not key occurrences.
    """
    texts = {
        "root": F.col("raw_log"),
        "base": F.col("container_base"),
        "operation": F.col("container_operation"),
        "act": F.col("container_act"),
        "optional": F.col("container_optional"),
    }
    found = F.array(*[
        F.struct(F.lit(name).alias("container"),
                 F.coalesce(F.array_distinct(F.json_object_keys(F.when(F.ltrim(text).startswith("{"), text))),
                            F.array().cast("array<string>")).alias("keys"))
        for name, text in texts.items()])
    rows = unified.where(F.col("json_ok")).select("interface_no", F.explode(found).alias("c"))
    rows = rows.select("interface_no", F.col("c.container").alias("container"),
                       F.explode(F.col("c.keys")).alias("spelling"))
    key = F.lit(UNKNOWN_KEY)
    for name in texts:
        key = F.when(F.col("container") == name,
                     F.coalesce(F.element_at(_known_keys(name), F.col("spelling")), F.lit(UNKNOWN_KEY))).otherwise(key)
    rows = rows.withColumn("key", key)
    return rows.groupBy("interface_no", "container", "key", "spelling").agg(F.count(F.lit(1)).alias("messages"))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Message texts delivered more than once, with copy counts and spread."""
    groups = messages.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.min("arrival_time").alias("first_arrival"), F.max("arrival_time").alias("last_arrival"))
    return groups.where(F.col("copies") >= 2)


def emit_once(messages: DataFrame) -> DataFrame:
    """One row per distinct message text: its first delivery."""
    firsts = messages.where(F.col("value").isNotNull()).groupBy(F.unhex(F.sha2("value", 256))).agg(
        F.min(F.struct("msg_offset", "arrival_time", "value")).alias("first"))
    return firsts.select("first.msg_offset", "first.value", "first.arrival_time")


def producer_arrival_lag(unified: DataFrame, late_ms: int = LATE_ARRIVAL_MS) -> DataFrame:
    """Per producer and UTC event date: delivery lag statistics."""
    rows = unified.where((F.col("is_login") | F.col("is_auth") | F.col("is_access")) & F.col("event_ms").isNotNull())
    rows = rows.withColumns({
        "event_date": local_date(F.col("event_ms"), "UTC"),
        "lag_ms": F.unix_millis(F.col("arrival_time")) - F.col("event_ms"),
    })
    return rows.groupBy("interface_no", "event_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lag_ms") > F.lit(late_ms), F.lit(1))).alias("late_messages"),
        F.max("lag_ms").alias("max_lag_ms"), F.min("lag_ms").alias("min_lag_ms"))


def late_event_report(unified: DataFrame, lateness_ms: int = ALLOWED_LATENESS_MS,
                      block: int = OFFSET_BLOCK, carry_ms: int | None = None) -> DataFrame:
    """Messages whose event time trails the largest earlier event time by more than the lateness.

    The running maximum of routed event times in offset order is computed
    per block of ``block`` consecutive offsets; each block's carry-in is the
    maximum over all earlier blocks, from a one-row-per-block aggregate.
    ``carry_ms`` is the largest routed event time delivered before
    ``unified`` (a stream's earlier micro-batches), if any.
    """
    routed = F.col("is_login") | F.col("is_auth") | F.col("is_access")
    rows = unified.where(F.col("event_ms").isNotNull()).select(
        "msg_offset", "interface_no", "event_ms", "arrival_time",
        F.when(routed, F.col("event_ms")).alias("__routed_ms"),
        F.floor(F.col("msg_offset") / F.lit(block)).cast("bigint").alias("__block"))
    before = Window.partitionBy("__block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__max_before", F.max("__routed_ms").over(before))
    blocks = rows.groupBy("__block").agg(F.max("__routed_ms").alias("__block_max"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("__block", F.max("__block_max").over(earlier).alias("__carry"))
    rows = rows.join(blocks, "__block", "left")
    watermark = F.greatest(F.col("__max_before"), F.col("__carry"), F.lit(carry_ms).cast("bigint"))
    late = rows.where(F.col("event_ms") < watermark - F.lit(lateness_ms))
    return late.select("msg_offset", "interface_no", F.timestamp_millis("event_ms").alias("event_time"),
                       "arrival_time", (watermark - F.col("event_ms")).alias("delay_ms"))
