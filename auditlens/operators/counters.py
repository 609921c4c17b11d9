"""Per-account counter rules: running counts, verdicts and incident tags.

Each counter rule emits one row per event with the account's running count
at that event.  Within an account, events are ordered by
``(event_ms, log_id, raw_log)``; identical message texts count once (the
copy with the smallest ``msg_offset`` is kept).

Scale design
------------
One account may send a third of all logs, so nothing is partitioned by
account alone.  Events are hash-partitioned by ``(account, time bucket)``:

* A trailing count over ``W`` uses buckets of length ``W``.  Each bucket
  also receives the previous bucket's hits as context rows, so the count
  ``hits in (t - W, t]`` is exact inside the bucket: a running sum minus a
  ``RANGE`` frame ending at ``t - W``, linear in the bucket size.
* Counts that span more than a bucket (since local midnight, since the
  18:00 business-day start, along a run of failures) and the incident tag
  (which refers to the latest earlier qualifying event anywhere in the
  account's history) are assembled from a small per-(account, bucket)
  aggregate: a window over the aggregate gives each bucket its carry-in,
  which is joined back on ``(account, bucket)``.

The events are shuffled once; the aggregate holds one row per active
(account, bucket), is partitioned by account only for its own window, and
is joined back by a broadcast when adaptive execution finds it small, or
by a join that reuses the events' partitioning otherwise.  Duplicate
deliveries land next to each other in a partition's order, so they are
removed with ``lag`` instead of another shuffle.

Where several rules count the same events, ``in_order`` sorts the message
texts once and leaves a number in their place, so that no rule moves them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_epoch_ms
from auditlens.session import materialize

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Thresholds and windows of the counter rules.
DAILY_LOGIN_FAILURES = 10
HOURLY_LOGIN_FAILURES = 8
BURST_LOGIN_FAILURES = 8
CONSECUTIVE_LOGIN_FAILURES = 5
DAILY_QUERY_COUNT = 200
INSERT_BURST = 10_000
HOURLY_WINDOW_MS = 60 * MINUTE_MS
BURST_WINDOW_MS = 5 * MINUTE_MS
CONSECUTIVE_WINDOW_MS = 5 * MINUTE_MS
INSERT_WINDOW_MS = 10 * MINUTE_MS
BUSINESS_DAY_START_MS = 18 * HOUR_MS

ORDER_COLUMNS = ["event_ms", "log_id", "raw_log", "msg_offset"]
# The same order for events from ``in_order``.
PLACED_ORDER = ["event_ms", "place"]
COUNTER_COLUMNS = ["msg_offset", "log_id", "user_id", "interface_no", "event_time",
                   "running_count", "is_violation", "incident_tag"]


@dataclass(frozen=True)
class CounterSpec:
    """How a rule counts.

    ``mode`` is ``calendar`` (count since the start of a local day that
    begins ``day_start_ms`` after midnight), ``trailing`` (hits within the
    last ``window_ms``) or ``run`` (position in the current run of hits,
    capped by the trailing count).
    """
    mode: str
    threshold: int
    window_ms: int = 0
    day_start_ms: int = 0
    tz: str = "UTC"


def _stamp() -> Column:
    return F.concat(F.col("ts_text"), F.lit("_"), F.col("interface_no"))


def _latest(value: Column, where: Column) -> Column:
    """Value at the latest row (in event order) of a bucket where ``where`` holds."""
    return F.max_by(F.when(where, value), F.when(where, F.col("__pos")))


def in_order(events: DataFrame) -> DataFrame:
    """Replace ``raw_log`` with ``place``, an event's position among those of its account and millisecond.

    It is null for redelivered copies.  ``running_counts`` gives the same results with either column.
    """
    # Rows without a time are never counted; their offsets keep them from meeting in one task.
    same_time = Window.partitionBy("user_id", "event_ms", F.when(F.col("event_ms").isNull(), F.col("msg_offset"))) \
        .orderBy("log_id", "raw_log", "msg_offset")
    copy = F.coalesce(F.lag("raw_log").over(same_time) == F.col("raw_log"), F.lit(False))
    return events.withColumn("place", F.when(~copy, F.row_number().over(same_time))).drop("raw_log")


def running_counts(events: DataFrame, spec: CounterSpec) -> DataFrame:
    """Add ``running_count``, ``is_violation`` and ``incident_tag`` to events.

    ``events`` holds one row per delivered event in scope with ``user_id``,
    ``event_ms`` (not null), ``log_id``, ``raw_log``, ``msg_offset``,
    ``ts_text``, ``interface_no`` and an integer ``hit`` (1 for a counted
    event); other columns are carried through.  Non-hit rows get count 0,
    verdict 0 and tag ''.  Events from ``in_order`` need no ``log_id``.
    """
    th = spec.threshold
    placed = "place" in events.columns
    if placed:
        events = events.where(F.col("place").isNotNull())
    if spec.mode == "calendar":
        shifted = local_epoch_ms(F.col("event_ms"), spec.tz) - F.lit(spec.day_start_ms)
        bucket = F.floor(shifted / HOUR_MS)
        period = F.floor(shifted / DAY_MS)
    else:
        bucket = F.floor(F.col("event_ms") / F.lit(spec.window_ms))
        period = F.lit(0)
    rows = events.withColumns({
        "__bucket": bucket.cast("bigint"),
        "__period": period.cast("bigint"),
        "__stamp": _stamp(),
    })
    if spec.mode in ("trailing", "run"):
        # Each hit is also copied into the next bucket as a context row, so a
        # bucket sees every hit of the trailing window.  One pass, no union.
        copies = F.when(F.col("hit") == 1, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
        rows = rows.withColumn("__ctx", F.explode(copies)) \
            .withColumn("__bucket", F.col("__bucket") + F.col("__ctx").cast("bigint"))
    else:
        rows = rows.withColumn("__ctx", F.lit(False))

    part = Window.partitionBy("user_id", "__bucket").orderBy(*(PLACED_ORDER if placed else ORDER_COLUMNS))
    before = part.rowsBetween(Window.unboundedPreceding, -1)
    upto = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    if not placed:
        # Redelivered copies are adjacent in this order; keep the first.
        rows = rows.withColumn("__copy", F.coalesce(F.lag("raw_log").over(part) == F.col("raw_log"), F.lit(False)))
        rows = rows.where(~F.col("__copy")).drop("__copy")

    if spec.mode in ("trailing", "run"):
        by_time = Window.partitionBy("user_id", "__bucket").orderBy("event_ms") \
            .rangeBetween(Window.unboundedPreceding, -spec.window_ms)
        rows = rows.withColumns({
            "__upto": F.sum("hit").over(upto),
            "__own_cum": F.sum(F.when(~F.col("__ctx"), F.col("hit")).otherwise(0)).over(upto),
        })
        rows = rows.withColumn("__trailing", F.col("__upto") - F.coalesce(F.sum("hit").over(by_time), F.lit(0)))
        rows = rows.where(~F.col("__ctx"))
    else:
        rows = rows.withColumn("__own_cum", F.sum("hit").over(upto))

    local: dict[str, Column] = {"__prev_row_stamp": F.lag("__stamp").over(part)}
    if spec.mode == "trailing":
        rows = rows.withColumn("__rc", F.when(F.col("hit") == 1, F.col("__trailing")).otherwise(F.lit(0)))
        local["__prev_qual_stamp"] = F.last(F.when(F.col("__rc") >= th, F.col("__stamp")), True).over(before)
    elif spec.mode == "calendar":
        local["__prev_hit_stamp"] = F.last(F.when(F.col("hit") == 1, F.col("__stamp")), True).over(before)
    else:
        local["__prev_nonhit_stamp"] = F.last(F.when(F.col("hit") == 0, F.col("__stamp")), True).over(before)
        local["__nonhit_cum"] = F.last(F.when(F.col("hit") == 0, F.col("__own_cum")), True).over(before)
    local["__pos"] = F.row_number().over(part)
    rows = rows.withColumns(local).drop("raw_log", "ts_text", "__ctx")

    # The windowed rows feed both the per-bucket aggregate and the final
    # join; materialising them once avoids parsing and shuffling twice.
    rows = materialize(rows)

    # One row per (account, bucket): what later buckets need to know.
    aggs = [
        F.sum("hit").alias("b_hits"),
        F.sum(1 - F.col("hit")).alias("b_nonhits"),
        F.min_by("__stamp", F.col("__pos")).alias("b_first_stamp"),
        F.max_by("__stamp", F.col("__pos")).alias("b_last_stamp"),
        _latest(F.col("__stamp"), F.col("hit") == 1).alias("b_last_hit_stamp"),
    ]
    if spec.mode == "trailing":
        aggs.append(_latest(F.col("__stamp"), F.col("__rc") >= th).alias("b_last_qual_stamp"))
    if spec.mode == "run":
        aggs.append(_latest(F.col("__stamp"), F.col("hit") == 0).alias("b_last_nonhit_stamp"))
        aggs.append(F.max(F.when(F.col("hit") == 0, F.col("__own_cum"))).alias("b_nonhit_cum"))
    buckets = rows.groupBy("user_id", "__bucket", "__period").agg(*aggs)

    acct = Window.partitionBy("user_id").orderBy("__bucket")
    acct_before = acct.rowsBetween(Window.unboundedPreceding, -1)
    acct_all = acct.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry: dict[str, Column] = {
        "c_first_stamp": F.first("b_first_stamp", True).over(acct_all),
        "c_prev_row_stamp": F.last("b_last_stamp", True).over(acct_before),
    }
    if spec.mode == "calendar":
        day_before = Window.partitionBy("user_id", "__period").orderBy("__bucket") \
            .rowsBetween(Window.unboundedPreceding, -1)
        buckets = buckets.withColumn("c_offset", F.coalesce(F.sum("b_hits").over(day_before), F.lit(0)))
        qualifies = (F.col("b_hits") > 0) & (F.col("c_offset") + F.col("b_hits") >= th)
        carry["c_qual_stamp"] = F.last(F.when(qualifies, F.col("b_last_hit_stamp")), True).over(acct_before)
    elif spec.mode == "trailing":
        carry["c_qual_stamp"] = F.last("b_last_qual_stamp", True).over(acct_before)
    else:
        hits_before = F.coalesce(F.sum("b_hits").over(acct_before), F.lit(0))
        buckets = buckets.withColumn("c_hits_before", hits_before)
        nonhit_cum = F.when(F.col("b_nonhits") > 0, F.col("c_hits_before") + F.col("b_nonhit_cum"))
        carry["c_nonhit_cum"] = F.coalesce(F.last(nonhit_cum, True).over(acct_before), F.lit(0))
        carry["c_nonhit_stamp"] = F.last("b_last_nonhit_stamp", True).over(acct_before)
    buckets = buckets.withColumns(carry).drop(*[c for c in buckets.columns if c.startswith("b_")], "__period")

    rows = rows.join(buckets, ["user_id", "__bucket"], "left")

    hit = F.col("hit") == 1
    if spec.mode == "calendar":
        rc = F.col("__own_cum") + F.col("c_offset")
        prev_qualifies = (F.col("__own_cum") > 1) & (F.col("__own_cum") - 1 + F.col("c_offset") >= th)
        earlier = F.coalesce(F.when(prev_qualifies, F.col("__prev_hit_stamp")), F.col("c_qual_stamp"))
    elif spec.mode == "trailing":
        rc = F.col("__rc")
        earlier = F.coalesce(F.col("__prev_qual_stamp"), F.col("c_qual_stamp"))
    else:
        in_run = F.when(F.col("__nonhit_cum").isNotNull(), F.col("__own_cum") - F.col("__nonhit_cum")) \
            .otherwise(F.col("__own_cum") + F.col("c_hits_before") - F.col("c_nonhit_cum"))
        rc = F.least(in_run, F.col("__trailing"))
        earlier = F.coalesce(F.col("__prev_nonhit_stamp"), F.col("c_nonhit_stamp"))
    if th <= 0 and spec.mode != "run":
        # Every earlier row qualifies: the tag is the previous row's stamp.
        earlier = F.coalesce(F.col("__prev_row_stamp"), F.col("c_prev_row_stamp"))
    running = F.when(hit, rc).otherwise(F.lit(0)).cast("bigint")
    tag = F.when(hit, F.coalesce(earlier, F.col("c_first_stamp"))).otherwise(F.lit(""))
    out = rows.withColumns({
        "running_count": running,
        "is_violation": (hit & (rc > th)).cast("int"),
        "incident_tag": tag,
    })
    return out.drop(*[c for c in out.columns if c.startswith("__") or c.startswith("c_")])


def login_counter_input(logins: DataFrame) -> DataFrame:
    """Login rows with an account and a valid time; a hit is a failure."""
    return (logins.where((F.col("raw_user_id") != "") & F.col("event_ms").isNotNull())
            .withColumn("hit", (F.col("result") == "fail").cast("int")))


def access_counter_input(access: DataFrame, action: str) -> DataFrame:
    """Sensitive-data rows of one action with a valid time; every row is a hit."""
    return (access.where((F.lower(F.col("log_type")) == "sensitivelog") & (F.col("action") == action)
                         & F.col("event_ms").isNotNull())
            .withColumn("hit", F.lit(1)))


def daily_login_failures(logins: DataFrame, threshold: int = DAILY_LOGIN_FAILURES, tz: str = "UTC") -> DataFrame:
    """More than ``threshold`` failures since local midnight."""
    return running_counts(login_counter_input(logins), CounterSpec("calendar", threshold, tz=tz))


def hourly_login_failures(logins: DataFrame, threshold: int = HOURLY_LOGIN_FAILURES,
                          window_ms: int = HOURLY_WINDOW_MS) -> DataFrame:
    """More than ``threshold`` failures in the trailing hour."""
    return running_counts(login_counter_input(logins), CounterSpec("trailing", threshold, window_ms))


def burst_login_failures(logins: DataFrame, threshold: int = BURST_LOGIN_FAILURES,
                         window_ms: int = BURST_WINDOW_MS) -> DataFrame:
    """More than ``threshold`` failures in the trailing five minutes."""
    return running_counts(login_counter_input(logins), CounterSpec("trailing", threshold, window_ms))


def consecutive_login_failures(logins: DataFrame, threshold: int = CONSECUTIVE_LOGIN_FAILURES,
                               window_ms: int = CONSECUTIVE_WINDOW_MS) -> DataFrame:
    """More than ``threshold`` failures in a row within five minutes."""
    return running_counts(login_counter_input(logins), CounterSpec("run", threshold, window_ms))


def daily_query_count(access: DataFrame, threshold: int = DAILY_QUERY_COUNT, tz: str = "UTC") -> DataFrame:
    """More than ``threshold`` selects in a business day starting at 18:00."""
    spec = CounterSpec("calendar", threshold, day_start_ms=BUSINESS_DAY_START_MS, tz=tz)
    return running_counts(access_counter_input(access, "select"), spec)


def insert_burst(access: DataFrame, threshold: int = INSERT_BURST, window_ms: int = INSERT_WINDOW_MS) -> DataFrame:
    """More than ``threshold`` inserts in the trailing ten minutes."""
    return running_counts(access_counter_input(access, "insert"), CounterSpec("trailing", threshold, window_ms))
