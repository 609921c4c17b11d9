"""What threshold rules would report at other thresholds.

A rule's counts do not depend on its threshold, so each rule is counted once and every row is held against all
thresholds.  Rows are added up per account and day, then per account, then per rule, so no distinct count needs the
single rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.operators import counters, rules

FACTORS = (0.5, 1, 2, 4)
COUNTER_THRESHOLDS = {
    "daily_login_failures": counters.DAILY_LOGIN_FAILURES,
    "hourly_login_failures": counters.HOURLY_LOGIN_FAILURES,
    "burst_login_failures": counters.BURST_LOGIN_FAILURES,
    "consecutive_login_failures": counters.CONSECUTIVE_LOGIN_FAILURES,
    "daily_query_count": counters.DAILY_QUERY_COUNT,
    "insert_burst": counters.INSERT_BURST,
}
DAY_MS = 86_400_000


def _per_account_day(rule: str, rows: DataFrame, violates: list[Column]) -> DataFrame:
    """Violations per account and UTC day at each threshold."""
    day = F.floor(F.col("event_ms") / F.lit(DAY_MS)).alias("day")
    return rows.groupBy("user_id", day).agg(*[F.count(F.when(v, 1)).alias(f"v{i}") for i, v in enumerate(violates)]) \
        .withColumn("rule", F.lit(rule))


def threshold_impact(logins: DataFrame, access: DataFrame, tz: str = "UTC", factors: tuple[float, ...] = FACTORS) -> DataFrame:
    """Violations, violating accounts and their days per rule and threshold, also where nothing violates.

    Each rule is tried at its own threshold times each of ``factors``, rounded down.
    """
    levels = {rule: [int(own * f) for f in factors] for rule, own in
              {**COUNTER_THRESHOLDS, "large_result_query": rules.LARGE_RESULT_ROWS}.items()}
    parts = []
    for rule in COUNTER_THRESHOLDS:
        source = logins if rule.endswith("login_failures") else access
        zone = {"tz": tz} if rule.startswith("daily") else {}
        rows = getattr(counters, rule)(source, **zone)
        parts.append(_per_account_day(rule, rows, [F.col("running_count") > level for level in levels[rule]]))
    large = rules.large_result_query(access)
    parts.append(_per_account_day("large_result_query", large,
                                  [F.col("rows_affected") >= level for level in levels["large_result_query"]]))

    span = range(len(factors))
    accounts = reduce(DataFrame.unionByName, parts).groupBy("rule", "user_id").agg(
        *[F.sum(f"v{i}").alias(f"v{i}") for i in span],
        *[F.count(F.when((F.col(f"v{i}") > 0) & F.col("day").isNotNull(), 1)).alias(f"d{i}") for i in span])
    found = accounts.groupBy("rule").agg(F.array(*[
        F.struct(F.sum(f"v{i}").alias("violations"), F.count(F.when(F.col(f"v{i}") > 0, 1)).alias("accounts"),
                 F.sum(f"d{i}").alias("account_days")) for i in span]).alias("found"))
    tried = access.sparkSession.createDataFrame(list(levels.items()), "rule string, thresholds array<bigint>")
    rows = tried.join(found, "rule", "left").select("rule", "found", F.posexplode("thresholds").alias("i", "threshold"))
    at = F.get("found", F.col("i"))
    return rows.select("rule", "threshold", *[F.coalesce(at[name], F.lit(0)).cast("bigint").alias(name)
                                              for name in ("violations", "accounts", "account_days")])
