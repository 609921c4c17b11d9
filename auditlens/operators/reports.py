"""Reports over the rules' findings: daily summaries and account rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_date

RISK_RANKING_SIZE = 20


def violation_daily_summary(findings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per rule and local day: rows, violations and distinct violating accounts."""
    rows = findings.where(F.col("event_ms").isNotNull()) \
        .withColumn("local_date", local_date(F.col("event_ms"), tz))
    return rows.groupBy("rule", "local_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_violation").cast("bigint").alias("violations"),
        F.count_distinct(F.when(F.col("is_violation") == 1, F.col("user_id"))).alias("violating_accounts"))


def user_risk_ranking(findings: DataFrame, k: int = RISK_RANKING_SIZE) -> DataFrame:
    """The ``k`` accounts with the most distinct violated rules, then the most violations.

    The account totals are cut to ``k`` rows by a distributed top-k before
    the ranks are numbered, so only ``k`` rows ever meet in one task.
    """
    hits = findings.where((F.col("is_violation") == 1) & (F.col("user_id") != ""))
    totals = hits.groupBy("user_id").agg(F.count_distinct("rule").alias("rules_hit"),
                                         F.count(F.lit(1)).alias("violations"))
    order = [F.col("rules_hit").desc(), F.col("violations").desc(), F.col("user_id").asc()]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "user_id", "rules_hit", "violations")
