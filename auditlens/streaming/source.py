"""The raw log topic as a Structured Streaming source, and running a stream to completion.

The landed topic is read with the file stream source and a declared schema
(no inference), so read positions are tracked in the query's checkpoint and
a restarted query resumes where it stopped, with no message lost or read
twice.  ``run_until_caught_up`` runs a query with the ``availableNow``
trigger: it processes everything available, in as many micro-batches as the
rate limit gives, then stops; a scheduler calling it every minute gives the
one-minute cadence of a continuous monitor, and ``start_continuous`` starts
a query that triggers every minute itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from auditlens.sources.tables import MESSAGE_SCHEMA

TRIGGER_INTERVAL = "1 minute"
#: Most text, on average, in one part of a micro-batch.
PART_BYTES = 64 << 20
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming one table of a folder, usable by the file stream source.

    The stream source needs a pattern rather than a file name; the bracket
    class matches the table's own name only.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def log_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed log topic as a stream of raw messages, nothing parsed or dropped."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(tables_dir, "log_messages"))


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages from a folder (or glob) of landed message files."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def part_count(messages: DataFrame) -> int:
    """In how many parts to work on a micro-batch, so that what one task reads does not grow with the batch.

    There are at least as many as the session has shuffle partitions, and more if these would hold over ``PART_BYTES`` of
    text on average.
    """
    size = messages.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    return max(int(messages.sparkSession.conf.get(SHUFFLE_PARTITIONS)), -(-size // PART_BYTES))


def even_parts(messages: DataFrame) -> DataFrame:
    """The messages of a micro-batch dealt evenly over tasks, however large the batch and the topic's files are."""
    return messages.repartition(part_count(messages))


@contextmanager
def shuffle_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Let every shuffle within the block have so many parts."""
    conf = spark.conf
    before = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(parts))
    try:
        yield
    finally:
        conf.set(SHUFFLE_PARTITIONS, before)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; errors are raised."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def start_continuous(writer: DataStreamWriter, checkpoint: str, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Start a query that triggers every ``interval``."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
