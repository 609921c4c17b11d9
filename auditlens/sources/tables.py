"""Batch sources: the landed log topic, the log archive and the lookup tables.

Tables live in one folder as ``<name>.parquet``.  Every reader projects to the
columns its callers use so that Parquet reads only those columns, and the
archive scan filters on the ``log_date`` column so the month predicate reaches
the scan (partition pruning on a ``log_date``-partitioned archive, row-group
statistics pruning on a flat file).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_time", T.TimestampType()),
])
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("log_date", T.DateType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log topic: one row per delivered message.

    Parsing the JSON is the heaviest per-row work of every job and runs in the scan's tasks, so the topic
    should be landed in files and row groups small enough to keep all cores busy.
    """
    return read_table(spark, tables_dir, "log_messages").select(*MESSAGE_SCHEMA.fieldNames())


def user_directory_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User directory projected to ``username`` and ``hr_status``.

    Repeated names are kept on purpose: they multiply join matches, which the
    lookup rules report.  Values are unchanged (no trimming or case folding).
    """
    return read_table(spark, tables_dir, "user_directory").select("username", "hr_status")


def watch_list_scan(spark: SparkSession, tables_dir: str, watch_type: int | None = None) -> DataFrame:
    """Watched accounts with numeric id, name and watch type.

    With ``watch_type`` set, only rows of that type are returned (a null type
    never matches).  Repeated entries are kept.
    """
    df = read_table(spark, tables_dir, "watch_list").select(
        "user_id", "username", F.col("user_type").alias("watch_type"))
    if watch_type is not None:
        df = df.where(F.col("watch_type") == F.lit(int(watch_type)))
    return df


def previous_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open ``[first day, first day of next month)`` of the month before ``as_of``."""
    first_this = as_of.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), first_this


def month_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open bounds of the calendar month containing ``month``."""
    start = month.replace(day=1)
    nxt = (start + dt.timedelta(days=32)).replace(day=1)
    return start, nxt


def archive_period_scan(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | str | None = None,
    month: dt.date | str | None = None,
    row_key_pattern: str | None = None,
) -> DataFrame:
    """Archived logs of one calendar month.

    By default the month is the calendar month before ``as_of`` (today when
    not given).  The predicate is a half-open range on ``log_date`` so that it
    is pushed to the scan; an optional regular expression further filters the
    row keys.  Values are returned unchanged, malformed ones included.
    """
    if month is not None:
        start, end = month_bounds(_as_date(month))
    else:
        start, end = previous_month(_as_date(as_of) if as_of is not None else dt.date.today())
    df = read_table(spark, tables_dir, "log_archive").select("row_key", "value", "log_date")
    df = df.where((F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end)))
    if row_key_pattern:
        df = df.where(F.col("row_key").rlike(row_key_pattern))
    return df


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
