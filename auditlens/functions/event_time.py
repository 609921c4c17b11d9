"""Producer epoch text to event milliseconds and local time fields.

Producers send epoch milliseconds as 13 digits, some truncate them to 12,
and some send epoch seconds as 10 digits.  Text of 10 to 12 characters is
right-padded with zeros to 13 characters; other lengths are kept as they are.
The result is valid only when it is all digits and falls in the years
1970-9999.

Local fields are computed from an explicit zone name, independent of the
Spark session time zone, by shifting a ``TIMESTAMP_NTZ`` wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last millisecond of 9999-12-31 UTC: the upper bound of a valid event time.
MAX_EVENT_MS = 253402300799999


def event_ms_from_text(ts_text: Column) -> Column:
    """Epoch milliseconds as ``bigint``, or null when the text is not valid."""
    padded = F.when(F.length(ts_text).between(10, 12), F.rpad(ts_text, 13, "0")).otherwise(ts_text)
    digits = padded.rlike(r"\A[0-9]+\z")
    ms = F.when(digits, padded.try_cast("bigint"))
    return F.when((ms >= 0) & (ms <= F.lit(MAX_EVENT_MS)), ms).cast("bigint")


def event_time_from_ms(event_ms: Column) -> Column:
    """The event instant as a ``timestamp``."""
    return F.timestamp_millis(event_ms)


def local_wall_clock(event_ms: Column, tz: str) -> Column:
    """Local wall-clock time in ``tz`` as ``TIMESTAMP_NTZ``."""
    utc_ntz = F.timestamp_add("MILLISECOND", event_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT", "ETC/UTC"):
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def local_fields(event_ms: Column, tz: str) -> dict[str, Column]:
    """``local_text`` (yyyyMMddHHmmss), ``local_second`` and ``local_hour``."""
    wall = local_wall_clock(event_ms, tz)
    return {
        "local_text": F.date_format(wall, "yyyyMMddHHmmss"),
        "local_second": F.date_format(wall, "yyyy-MM-dd HH:mm:ss"),
        "local_hour": F.hour(wall).cast("int"),
    }


def local_date(event_ms: Column, tz: str) -> Column:
    """Local calendar date in ``tz``."""
    return F.to_date(local_wall_clock(event_ms, tz))


def local_epoch_ms(event_ms: Column, tz: str) -> Column:
    """Milliseconds of the local wall clock counted as if it were UTC.

    Dividing this by a day length gives a local day number; it is used to
    cut per-account sequences into local-time buckets.
    """
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT", "ETC/UTC"):
        return event_ms
    wall = local_wall_clock(event_ms, tz)
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)
