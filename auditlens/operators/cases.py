"""Cases: an account's violations of any rule that follow each other closely.

Two violations that fall into the same slot of the gap's length are closer than the gap, so they always share a case.
Violations are therefore added up per (account, slot) first, which Spark does partly before the shuffle, and only slots
are put in order.  An account has at most a slot per gap of time, however many violations it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CASE_GAP_MS = 30 * 60_000


def incident_cases(violations: DataFrame, gap_ms: int = CASE_GAP_MS) -> DataFrame:
    """One row per case of each account.

    ``violations`` needs ``rule``, ``text_digest``, ``user_id``, ``send_to`` and ``event_ms``.  Rows without an account
    or a time are left out, and those that share rule and digest count once.  A violation joins the case of the one
    before it if it is at most ``gap_ms`` later.
    """
    rows = (violations.where((F.col("user_id") != "") & F.col("event_ms").isNotNull())
            .dropDuplicates(["rule", "text_digest"]))
    slots = rows.groupBy("user_id", F.floor(F.col("event_ms") / F.lit(gap_ms)).alias("slot")).agg(
        F.min("event_ms").alias("start_ms"), F.max("event_ms").alias("end_ms"), F.count(F.lit(1)).alias("violations"),
        F.collect_set("rule").alias("rules"), F.collect_set(F.when(F.col("send_to") != "", F.col("send_to"))).alias("recipients"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    opens = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(in_order) > F.lit(gap_ms), F.lit(True))
    cases = slots.withColumn("opens", opens.cast("int")).withColumn("case_no", F.sum("opens").over(in_order))

    def merged(name: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    return cases.groupBy("user_id", "case_no").agg(
        F.timestamp_millis(F.min("start_ms")).alias("start_time"), F.timestamp_millis(F.max("end_ms")).alias("end_time"),
        F.sum("violations").alias("violations"), merged("rules"), merged("recipients")).drop("case_no")
