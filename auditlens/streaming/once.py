"""Each log message once, however often and in whichever micro-batches it is delivered.

Copies of a text form a session in Spark's streaming aggregation: a copy that arrives within the allowed lateness of
another one joins it.  The checkpointed state holds the first delivery of every open session.  When the stream's arrival
times have moved on by the lateness, no copy can follow: the session is written once and leaves the state.  What is still
open can be read from the state at any time without closing it, so nobody has to wait for a text's lateness to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.operators.deliveries import text_digest

FIRST_DELIVERY = "msg_offset bigint, value string, arrival_time timestamp"
#: Copies of a text that are further apart than this are reported again.
COPY_LATENESS_MS = 3 * 86_400_000


def first_deliveries(messages: DataFrame, lateness_ms: int = COPY_LATENESS_MS) -> DataFrame:
    """``msg_offset, value, arrival_time`` of each text's first delivery; null texts are left out.

    ``messages`` is a stream in delivery order.  Texts are compared exactly.
    """
    # deliveries come in order, so the watermark need not trail them; it closes a session a lateness after its last copy
    rows = messages.where(F.col("value").isNotNull()).withWatermark("arrival_time", "0 seconds").select(
        "arrival_time", text_digest(F.col("value")).alias("text_digest"), F.struct("msg_offset", "value", F.col("arrival_time").alias("at")).alias("delivery"))
    copies = F.session_window("arrival_time", f"{lateness_ms} milliseconds")
    return rows.groupBy(copies, "text_digest").agg(F.min("delivery").alias("first")).select("first.msg_offset", "first.value", F.col("first.at").alias("arrival_time"))


def open_deliveries(spark: SparkSession, checkpoint: str) -> DataFrame:
    """First deliveries of texts whose copies may still arrive, as the query's last committed state has them."""
    first = F.col("value.min")
    return spark.read.format("statestore").load(checkpoint).select(first["msg_offset"].alias("msg_offset"), first["value"].alias("value"), first["at"].alias("arrival_time"))
