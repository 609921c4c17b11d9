"""Counter rules on the log stream, exact whatever the micro-batches and however late a row comes.

Each micro-batch stores its counter rows and counts again, per account, the days that they may change: a row can only
change its account's rows of its own day and later.  These rows are put in order once for all rules that count them.  What earlier days pass on to an incident tag comes from the account
days, a table with one row per account and UTC day: its first stamp and its latest qualifying stamp.  The work is joins
and windows by account and time bucket, so a busy account is spread over many tasks.

The tables are written batch by batch, so a replayed batch gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.operators import counters
from auditlens.session import materialize
from auditlens.streaming.batch_tables import BatchTable

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

RULE_SPECS = {
    "daily_login_failures": ("login", None, counters.CounterSpec("calendar", counters.DAILY_LOGIN_FAILURES)),
    "hourly_login_failures": ("login", None, counters.CounterSpec(
        "trailing", counters.HOURLY_LOGIN_FAILURES, counters.HOURLY_WINDOW_MS)),
    "burst_login_failures": ("login", None, counters.CounterSpec(
        "trailing", counters.BURST_LOGIN_FAILURES, counters.BURST_WINDOW_MS)),
    "consecutive_login_failures": ("login", None, counters.CounterSpec(
        "run", counters.CONSECUTIVE_LOGIN_FAILURES, counters.CONSECUTIVE_WINDOW_MS)),
    "daily_query_count": ("access", "select", counters.CounterSpec(
        "calendar", counters.DAILY_QUERY_COUNT, day_start_ms=counters.BUSINESS_DAY_START_MS)),
    "insert_burst": ("access", "insert", counters.CounterSpec(
        "trailing", counters.INSERT_BURST, counters.INSERT_WINDOW_MS)),
}
INPUT_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("send_to", T.StringType()), T.StructField("event_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("log_id", T.StringType()),
    T.StructField("raw_log", T.StringType()), T.StructField("ts_text", T.StringType()),
    T.StructField("interface_no", T.StringType()), T.StructField("action", T.StringType()),
    T.StructField("hit", T.IntegerType()),
])
DAYS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("day", T.LongType()),
    T.StructField("first_stamp", T.StringType()), T.StructField("last_q_stamp", T.StringType()),
])


def _day(event_ms: Column) -> Column:
    """UTC day of an event, counted from 1970."""
    return F.floor(event_ms / F.lit(DAY_MS)).cast("bigint")


def with_tz(spec: counters.CounterSpec, tz: str) -> counters.CounterSpec:
    return counters.CounterSpec(spec.mode, spec.threshold, spec.window_ms, spec.day_start_ms, tz)


def lookback_ms(spec: counters.CounterSpec) -> int:
    """Earlier rows a row's count can depend on (two windows, or a day plus a DST margin)."""
    return DAY_MS + 2 * HOUR_MS if spec.mode == "calendar" else 2 * spec.window_ms


class CounterState:
    """The stored counter rows of each log family, and each rule's account days.

    ``keep`` stores a table until the micro-batch ends.
    """

    def __init__(self, spark: SparkSession, root: str, keep: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.keep = spark, root, keep
        self._changes: dict[tuple[str, str | None], tuple[DataFrame, DataFrame] | None] = {}

    def inputs(self, family: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/_counter_input/{family}", INPUT_SCHEMA, order="event_ms")

    def days(self, rule: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/_counter_days/{rule}", DAYS_SCHEMA, keys=["user_id", "day"])

    def store_inputs(self, fam, batch_id: int) -> None:
        access = fam.access.where((F.lower(F.col("log_type")) == "sensitivelog") & F.col("action").isin("select", "insert")
                                  & F.col("event_ms").isNotNull()).withColumn("hit", F.lit(1))
        self.inputs("login").write(counters.login_counter_input(fam.logins), batch_id)
        self.inputs("access").write(access, batch_id)

    def changes(self, family: str, action: str | None, batch_id: int) -> tuple[DataFrame, DataFrame] | None:
        """Accounts whose rows a batch adds to, with the first day (``from_day``), and their rows to count again, in order.

        Rows before that day are among them as far back as any rule looks.  None if the batch adds no such rows.
        """
        if (family, action) not in self._changes:
            self._changes[family, action] = self._find_changes(family, action, batch_id)
        return self._changes[family, action]

    def _find_changes(self, family: str, action: str | None, batch_id: int) -> tuple[DataFrame, DataFrame] | None:
        wanted = F.lit(True) if action is None else F.col("action") == action
        added = self.inputs(family).batch(batch_id).where(wanted)
        changed = materialize(added.groupBy("user_id").agg(_day(F.min("event_ms")).alias("from_day")))
        first_day = changed.agg(F.min("from_day")).first()[0]
        if first_day is None:
            return None
        lookback = max(lookback_ms(spec) for *source, spec in RULE_SPECS.values() if source == [family, action])
        rows = (self.inputs(family).upto(batch_id + 1).where(wanted & (F.col("event_ms") >= first_day * DAY_MS - lookback))
                .drop("batch_id", "action", "send_to").join(changed, "user_id")
                .where(F.col("event_ms") >= F.col("from_day") * DAY_MS - F.lit(lookback)))
        return changed, self.keep(counters.in_order(rows))


def count_rows(data: DataFrame, spec: counters.CounterSpec) -> DataFrame:
    """Counted rows of one rule with ``row_stamp`` and whether later rows may be tagged with it (``__q``)."""
    data = data.withColumn("row_stamp", F.concat(F.col("ts_text"), F.lit("_"), F.col("interface_no")))
    hit = F.col("hit") == 1
    qualifies = ~hit if spec.mode == "run" else (hit & (F.col("running_count") >= F.lit(spec.threshold)))
    return counters.running_counts(data, spec).withColumn("__q", qualifies)


def recount_rule(state: CounterState, rule: str, batch_id: int, tz: str = "UTC") -> DataFrame | None:
    """Every row of ``rule`` that this micro-batch adds or may change; also stores the account days that changed."""
    family, action, spec = RULE_SPECS[rule]
    spec = with_tz(spec, tz)
    changes = state.changes(family, action, batch_id)
    if changes is None:
        state.days(rule).write(state.spark.createDataFrame([], DAYS_SCHEMA), batch_id)
        return None
    changed, data = changes
    data = data.where(F.col("event_ms") >= F.col("from_day") * DAY_MS - F.lit(lookback_ms(spec)))
    rows = count_rows(data, spec).withColumn("day", _day(F.col("event_ms"))).where("day >= from_day")
    stamp, order = F.when(F.col("__q"), F.col("row_stamp")), F.struct(*counters.PLACED_ORDER)
    counted = materialize(rows.groupBy("user_id", "day").agg(
        F.min_by("row_stamp", order).alias("first_stamp"),
        F.max_by(stamp, F.when(F.col("__q"), order)).alias("last_q_stamp")))
    state.days(rule).write(counted, batch_id)
    if batch_id == 0:
        return rows  # No earlier days pass anything on, so the tags are complete.

    earlier = state.days(rule).upto(batch_id).drop("batch_id").join(changed, "user_id").where("day < from_day").drop("from_day")
    by_day = Window.partitionBy("user_id").orderBy("day")
    passed_on = earlier.unionByName(counted).select(
        "user_id", "day",
        F.last("last_q_stamp", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("__day_q"),
        F.first("first_stamp").over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("__first"))
    before = Window.partitionBy("user_id", "day").orderBy(*counters.PLACED_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("__last_q", F.last(stamp, True).over(before)).join(passed_on, ["user_id", "day"])
    tag = F.when(F.col("hit") == 1, F.coalesce("__last_q", "__day_q", "__first")).otherwise(F.lit(""))
    return rows.withColumn("incident_tag", tag)
