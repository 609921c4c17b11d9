"""Approximate and statistical summaries of account and producer activity.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
mergeable partial aggregates, so a hot account or producer is summarised
map-side and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_date

# Relative standard deviation of the distinct-account estimate.
DISTINCT_RSD = 0.01
# Quantile summaries keep rank error below 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = [0.5, 0.9, 0.99, 0.999]
HEAVY_HITTER_SHARE = 0.01
OUTLIER_Z = 4.0
OUTLIER_MIN_DAYS = 7


def _routed(unified: DataFrame) -> DataFrame:
    return unified.where(F.col("is_login") | F.col("is_auth") | F.col("is_access"))


def approx_distinct_accounts(unified: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct accounts per producer and UTC event date."""
    rows = _routed(unified).where((F.col("user_id") != "") & F.col("event_ms").isNotNull())
    rows = rows.withColumn("event_date", local_date(F.col("event_ms"), "UTC"))
    return rows.groupBy("interface_no", "event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_accounts"))


def arrival_lag_quantiles(unified: DataFrame, quantiles: list[float] = LAG_QUANTILES,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Delivery-lag quantiles per producer, one row per quantile."""
    rows = _routed(unified).where(F.col("event_ms").isNotNull()).withColumn(
        "lag_ms", F.unix_millis(F.col("arrival_time")) - F.col("event_ms"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = rows.groupBy("interface_no").agg(
        F.percentile_approx("lag_ms", qs, accuracy).alias("__values"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("__values").alias("lag_ms"))
    out = summary.select("interface_no", F.explode(pairs).alias("__p"))
    return out.select("interface_no", F.col("__p.q").cast("double").alias("q"),
                      F.col("__p.lag_ms").cast("bigint").alias("lag_ms"))


def rows_affected_quantiles(access: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per account: distinct selects and the 50th, 95th and 99th percentile of rows returned."""
    rows = access.where((F.col("action") == "select") & F.col("rows_affected").isNotNull()) \
        .select("raw_log", "user_id", "rows_affected").dropDuplicates(["raw_log"])
    qs = F.percentile_approx("rows_affected", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    out = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("queries"), qs.alias("__q"))
    return out.select("user_id", "queries", *[F.col("__q")[i].cast("bigint").alias(name)
                                              for i, name in enumerate(["p50", "p95", "p99"])])


def account_counts(unified: DataFrame) -> DataFrame:
    """Routed rows per non-empty account (repeats included)."""
    rows = _routed(unified).where(F.col("user_id") != "")
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("est_rows"))


def heavy_hitters(counts: DataFrame, total: int, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Accounts holding more than ``share`` of ``total`` rows."""
    return counts.where(F.col("est_rows") > F.lit(share * total))


def account_activity_outliers(unified: DataFrame, z: float = OUTLIER_Z, min_days: int = OUTLIER_MIN_DAYS,
                              tz: str = "UTC") -> DataFrame:
    """Active account-days far above the account's own daily mean.

    The baseline spans every day from the account's first to last active
    day, silent days counting zero; mean and population deviation come
    from the active-day totals plus the silent days' known zeros.
    """
    rows = _routed(unified).where((F.col("user_id") != "") & F.col("event_ms").isNotNull())
    days = rows.groupBy("user_id", local_date(F.col("event_ms"), tz).alias("local_date")) \
        .agg(F.count(F.lit(1)).alias("events"))
    span = days.groupBy("user_id").agg(
        (F.datediff(F.max("local_date"), F.min("local_date")) + 1).alias("__days"),
        F.sum("events").alias("__total"))
    span = span.withColumn("mean", F.col("__total") / F.col("__days"))
    spread = days.join(span, "user_id").groupBy("user_id", "__days", "mean").agg(
        F.sum((F.col("events") - F.col("mean")) ** 2).alias("__active_sq"),
        F.count(F.lit(1)).alias("__active"))
    silent_sq = (F.col("__days") - F.col("__active")) * F.col("mean") ** 2
    spread = spread.withColumn("stddev", F.sqrt((F.col("__active_sq") + silent_sq) / F.col("__days")))
    spread = spread.where((F.col("__days") >= F.lit(min_days)) & (F.col("stddev") > 0))
    found = days.join(spread.select("user_id", "mean", "stddev"), "user_id")
    found = found.where(F.col("events") > F.col("mean") + F.lit(z) * F.col("stddev"))
    return found.select("user_id", "local_date", "events", "mean", "stddev")
