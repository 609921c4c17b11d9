"""Account activity analytics over normalised log rows.

Per-account questions (sessions, runs of failures, silences, permission
histories, grant/revoke pairs) need each account's rows in order.  None of
them partitions by account alone: ``ordered_sequence`` and the bucketed
windows below split an account's history into time buckets and carry what
crosses a bucket edge through a small per-bucket aggregate, so one account
holding a third of all rows is still spread over many tasks.  Aggregates
(first source address, shared addresses, volume rollups) use plain
``groupBy``, whose map-side partial aggregation already absorbs hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.event_time import local_date
from auditlens.operators.sequences import first_copies, ordered_sequence

DAY_MS = 86_400_000
MINUTE_MS = 60_000
SEQUENCE_ORDER = ["event_ms", "log_id", "raw_log", "msg_offset"]

# Defaults of the activity reports.
DORMANT_GAP_DAYS = 30
SHARED_IP_MIN_ACCOUNTS = 5
GUESSED_PASSWORD_FAILURES = 5
GUESSED_PASSWORD_WINDOW_MS = 10 * MINUTE_MS
GRANT_REVOKE_WINDOW_MS = DAY_MS


def any_family(unified: DataFrame) -> DataFrame:
    """Rows of any family with an account, a time and (kept as is) the rest."""
    return unified.where((F.col("is_login") | F.col("is_auth") | F.col("is_access"))
                         & (F.col("user_id") != "") & F.col("event_ms").isNotNull())


def new_ip_for_account(unified: DataFrame) -> DataFrame:
    """First sighting of every (account, source address) pair.

    ``is_new`` is true when the account was already active from another
    address before that time, i.e. when the pair's first time is later than
    the account's first time.
    """
    rows = any_family(unified).where(F.col("ip") != "")
    pairs = rows.groupBy("user_id", "ip").agg(
        F.min(F.struct("event_ms", "msg_offset")).alias("__first"))
    pairs = pairs.select("user_id", "ip", F.col("__first.event_ms").alias("__first_ms"),
                         F.col("__first.msg_offset").alias("msg_offset"))
    accounts = pairs.groupBy("user_id").agg(F.min("__first_ms").alias("__account_first_ms"))
    out = pairs.join(accounts, "user_id")
    return out.select("user_id", "ip", F.timestamp_millis("__first_ms").alias("first_seen"), "msg_offset",
                      (F.col("__first_ms") > F.col("__account_first_ms")).alias("is_new"))


def shared_ip_accounts(unified: DataFrame, min_accounts: int = SHARED_IP_MIN_ACCOUNTS,
                       tz: str = "UTC") -> DataFrame:
    """Source addresses used by at least ``min_accounts`` accounts on one local day."""
    rows = any_family(unified).where(F.col("ip") != "") \
        .withColumn("local_date", local_date(F.col("event_ms"), tz))
    per_account = rows.groupBy("ip", "local_date", "user_id").agg(F.count(F.lit(1)).alias("__n"))
    per_day = per_account.groupBy("ip", "local_date").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("__n").alias("events"))
    return per_day.where(F.col("accounts") >= F.lit(min_accounts))


def dormant_account_reactivation(unified: DataFrame, gap_days: int = DORMANT_GAP_DAYS) -> DataFrame:
    """Rows whose account's previous row is more than ``gap_days`` earlier."""
    rows = any_family(unified).select("msg_offset", "user_id", "event_ms")
    seq = ordered_sequence(rows, "user_id", ["event_ms", "msg_offset"], bucket_ms=DAY_MS,
                           prev_cols=["event_ms"])
    gap_ms = gap_days * DAY_MS
    found = seq.where(F.col("event_ms") - F.col("prev_event_ms") > F.lit(gap_ms))
    return found.select("msg_offset", "user_id", F.timestamp_millis("prev_event_ms").alias("previous_time"),
                        F.timestamp_millis("event_ms").alias("event_time"))


def permission_change_history(auths: DataFrame) -> DataFrame:
    """Each target account's permission changes in order with the previous state."""
    rows = auths.where((F.col("target_user_id") != "") & F.col("event_ms").isNotNull()).select(
        "msg_offset", "target_user_id", "user_id", "action", "perm_before", "perm_after",
        "event_ms", "log_id", "raw_log")
    rows = first_copies(rows)
    seq = ordered_sequence(rows, "target_user_id", SEQUENCE_ORDER, bucket_ms=DAY_MS,
                           prev_cols=["perm_after"], position=True)
    mismatch = F.coalesce(F.col("perm_before") != F.col("prev_perm_after"), F.lit(False))
    return seq.select("msg_offset", "target_user_id", "user_id", "action", "perm_before", "perm_after",
                      F.timestamp_millis("event_ms").alias("event_time"), F.col("position").alias("seq"),
                      mismatch.alias("mismatch"))


def login_sessions(logins: DataFrame) -> DataFrame:
    """Sessions from each successful login to the account's next row if it is a logout."""
    rows = logins.where((F.col("raw_user_id") != "") & F.col("event_ms").isNotNull()
                        & (F.col("result") == "success") & F.col("action").isin("login", "logout"))
    rows = first_copies(rows.select("msg_offset", "user_id", "action", "event_ms", "log_id", "raw_log",
                                    "interface_no"))
    seq = ordered_sequence(rows, "user_id", SEQUENCE_ORDER, bucket_ms=DAY_MS,
                           next_cols=["action", "event_ms"])
    ended = F.coalesce(F.col("next_action") == "logout", F.lit(False))
    start = F.timestamp_millis("event_ms")
    return seq.where(F.col("action") == "login").select(
        "msg_offset", "user_id", start.alias("start_time"),
        F.when(ended, F.timestamp_millis("next_event_ms")).otherwise(start).alias("end_time"),
        ended.alias("ended"), "interface_no")


def failures_then_success_login(logins: DataFrame, min_failures: int = GUESSED_PASSWORD_FAILURES,
                                window_ms: int = GUESSED_PASSWORD_WINDOW_MS) -> DataFrame:
    """Successful logins right after at least ``min_failures`` failures within ``window_ms``.

    The run is the block of ``fail`` rows directly before the success, cut
    at the latest other row and at the window start.  Rows are bucketed by
    ``window_ms`` and every row is also copied into the next bucket, so a
    bucket holds every row its successes can look back to.
    """
    rows = logins.where((F.col("raw_user_id") != "") & F.col("event_ms").isNotNull()).select(
        "msg_offset", "user_id", "result", "event_ms", "log_id", "raw_log")
    rows = rows.withColumn("__fail", (F.col("result") == "fail"))
    rows = rows.withColumn("__ctx", F.explode(F.array(F.lit(False), F.lit(True))))
    rows = rows.withColumn("__bucket", (F.floor(F.col("event_ms") / F.lit(window_ms))
                                        + F.col("__ctx").cast("bigint")).cast("bigint"))
    part = Window.partitionBy("user_id", "__bucket").orderBy(*SEQUENCE_ORDER)
    rows = rows.withColumn("__copy", F.coalesce(F.lag("raw_log").over(part) == F.col("raw_log"), F.lit(False)))
    rows = rows.where(~F.col("__copy"))
    before = part.rowsBetween(Window.unboundedPreceding, -1)
    in_window = Window.partitionBy("user_id", "__bucket").orderBy("event_ms").rangeBetween(-window_ms, 0)
    rows = rows.withColumns({
        "__pos": F.row_number().over(part),
        "__next_ms": F.lead("event_ms").over(part),
    })
    rows = rows.withColumns({
        "__break_pos": F.max(F.when(~F.col("__fail"), F.col("__pos"))).over(before),
        "__after_break_ms": F.last(F.when(~F.col("__fail"), F.col("__next_ms")), True).over(before),
        "__window_pos": F.min("__pos").over(in_window),
        "__window_ms": F.min("event_ms").over(in_window),
    })
    start_pos = F.greatest(F.coalesce(F.col("__break_pos") + 1, F.lit(1)), F.col("__window_pos"))
    first_ms = F.greatest(F.coalesce(F.col("__after_break_ms"), F.col("__window_ms")), F.col("__window_ms"))
    found = rows.where(~F.col("__ctx") & (F.col("result") == "success")).withColumns({
        "failures": (F.col("__pos") - start_pos).cast("bigint"),
        "__first_ms": first_ms,
    })
    found = found.where(F.col("failures") >= F.lit(min_failures))
    return found.select("msg_offset", "user_id", F.timestamp_millis("event_ms").alias("event_time"),
                        "failures", F.timestamp_millis("__first_ms").alias("first_failure"))


def grant_revoke_same_day(auths: DataFrame, window_ms: int = GRANT_REVOKE_WINDOW_MS) -> DataFrame:
    """Grants revoked within ``window_ms`` with no other grant or revoke in between.

    For a revoke at time ``t`` the only grants it can pair with are those at
    the latest add/del time before ``t`` for the same target; a later one
    would lie strictly between.  That time comes from ``ordered_sequence``
    over the distinct (target, time) points, and the grants at it are found
    by an equi-join on (target, time).
    """
    rows = auths.where((F.col("target_user_id") != "") & F.col("event_ms").isNotNull()
                       & F.col("action").isin("add", "del")).select(
        "msg_offset", "target_user_id", "user_id", "action", "event_ms", "raw_log")
    rows = first_copies(rows)
    points = rows.select("target_user_id", "event_ms").distinct()
    points = ordered_sequence(points, "target_user_id", ["event_ms"], bucket_ms=DAY_MS, prev_cols=["event_ms"])
    revokes = rows.where(F.col("action") == "del").join(points, ["target_user_id", "event_ms"]) \
        .where(F.col("prev_event_ms").isNotNull()
               & (F.col("event_ms") - F.col("prev_event_ms") <= F.lit(window_ms)))
    grants = rows.where(F.col("action") == "add").select(
        "target_user_id", F.col("event_ms").alias("prev_event_ms"),
        F.col("msg_offset").alias("grant_offset"), F.col("user_id").alias("grant_user"))
    pairs = revokes.join(grants, ["target_user_id", "prev_event_ms"])
    return pairs.select("target_user_id", "grant_offset", F.col("msg_offset").alias("revoke_offset"),
                        "grant_user", F.col("user_id").alias("revoke_user"),
                        (F.col("event_ms") - F.col("prev_event_ms")).alias("gap_ms"))


def query_volume_rollup(access: DataFrame, tz: str = "UTC") -> DataFrame:
    """Queries and rows read per account by local day, ISO week and month.

    Distinct message texts are aggregated per day first (partial
    aggregation absorbs hot accounts); weeks and months are rolled up from
    the day totals, which hold at most one row per account and day.
    """
    rows = access.where(F.col("action").isin("select", "export") & F.col("rows_affected").isNotNull()
                        & F.col("event_ms").isNotNull())
    rows = rows.select("raw_log", "user_id", "rows_affected", local_date(F.col("event_ms"), tz).alias("day"))
    rows = rows.dropDuplicates(["raw_log"])
    days = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("queries"),
                                              F.sum("rows_affected").alias("rows_read"))

    def grain(name: str, start: Column) -> DataFrame:
        return days.groupBy("user_id", start.alias("period_start")).agg(
            F.sum("queries").alias("queries"), F.sum("rows_read").alias("rows_read")) \
            .select("user_id", F.lit(name).alias("grain"), "period_start", "queries", "rows_read")

    by_day = days.select("user_id", F.lit("day").alias("grain"), F.col("day").alias("period_start"),
                         "queries", "rows_read")
    by_week = grain("week", F.to_date(F.date_trunc("week", F.col("day"))))
    by_month = grain("month", F.trunc(F.col("day"), "month"))
    return by_day.unionByName(by_week).unionByName(by_month)
