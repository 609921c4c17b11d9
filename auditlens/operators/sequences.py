"""Per-key ordered sequences that stay balanced when one key is huge.

``ordered_sequence`` gives every row its global position within its key and
the values of the previous and next rows, in a total order.  Rows are
partitioned by ``(key, time bucket)`` rather than by key, so a key holding a
third of all rows is spread over many tasks.  The rows' own windows run per
bucket; what crosses a bucket boundary (rows before the bucket, the last row
of the previous non-empty bucket, the first row of the next one) comes from a
one-row-per-bucket aggregate whose window runs over buckets, joined back on
``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import materialize

DAY_MS = 86_400_000


def ordered_sequence(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket_ms: int = DAY_MS,
    time_col: str = "event_ms",
    prev_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    position: bool = False,
) -> DataFrame:
    """Add ``prev_<c>``, ``next_<c>`` and optionally ``position`` (1-based).

    ``order`` must start with ``time_col`` and make the order total within a
    key.  Previous/next values are null at the ends of a key's sequence.
    """
    rows = df.withColumn("__bucket", F.floor(F.col(time_col) / F.lit(bucket_ms)).cast("bigint"))
    part = Window.partitionBy(key, "__bucket").orderBy(*order)
    local = {"__pos": F.row_number().over(part)}
    for c in prev_cols:
        local[f"__lag_{c}"] = F.lag(c).over(part)
    for c in next_cols:
        local[f"__lead_{c}"] = F.lead(c).over(part)
    rows = materialize(rows.withColumns(local))

    aggs = [F.count(F.lit(1)).alias("b_rows")]
    aggs += [F.max_by(c, F.col("__pos")).alias(f"b_last_{c}") for c in prev_cols]
    aggs += [F.min_by(c, F.col("__pos")).alias(f"b_first_{c}") for c in next_cols]
    buckets = rows.groupBy(key, "__bucket").agg(*aggs)
    over = Window.partitionBy(key).orderBy("__bucket")
    carry = {"c_before": F.coalesce(F.sum("b_rows").over(over.rowsBetween(Window.unboundedPreceding, -1)),
                                    F.lit(0))}
    for c in prev_cols:
        carry[f"c_prev_{c}"] = F.lag(f"b_last_{c}").over(over)
    for c in next_cols:
        carry[f"c_next_{c}"] = F.lead(f"b_first_{c}").over(over)
    buckets = buckets.withColumns(carry).drop(*[c for c in buckets.columns if c.startswith("b_") and c != "b_rows"])

    out = rows.join(buckets, [key, "__bucket"], "left")
    result = {}
    for c in prev_cols:
        result[f"prev_{c}"] = F.when(F.col("__pos") == 1, F.col(f"c_prev_{c}")).otherwise(F.col(f"__lag_{c}"))
    for c in next_cols:
        result[f"next_{c}"] = F.when(F.col("__pos") == F.col("b_rows"), F.col(f"c_next_{c}")) \
            .otherwise(F.col(f"__lead_{c}"))
    if position:
        result["position"] = (F.col("c_before") + F.col("__pos")).cast("bigint")
    out = out.withColumns(result)
    return out.drop(*[c for c in out.columns if c.startswith("__") or c.startswith("c_") or c == "b_rows"])


def first_copies(df: DataFrame, text_col: str = "raw_log", offset_col: str = "msg_offset") -> DataFrame:
    """Keep one row per distinct message text: the copy with the smallest offset.

    Every parsed field is a function of the text, so the kept row stands for
    all copies.  One shuffle on the text; copies are few, so it is balanced.
    """
    others = [c for c in df.columns if c not in (text_col, offset_col)]
    return df.groupBy(text_col).agg(
        F.min(offset_col).alias(offset_col), *[F.first(c).alias(c) for c in others])
