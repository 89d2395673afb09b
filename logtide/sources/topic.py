"""Topic sources: a live Kafka topic, or a stored dump of one, as ``TOPIC_MESSAGE`` rows.

Both give the columns ``topic_partition, topic_offset, log_ts, line``, so every downstream
operator is the same whether it reads the broker or a replay. Arrival order is
``(log_ts, topic_partition, topic_offset)``; within one partition it is the offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import ensure_utc

MESSAGE_KEY = ["topic_partition", "topic_offset"]
ARRIVAL_ORDER = ["log_ts", "topic_partition", "topic_offset"]

# Order-preserving single value of (topic_partition, topic_offset) for any int and long:
# partition * 10^20 + (offset + 2^63), exact in DECIMAL(31, 0). Decimal aggregation buffers are
# fixed-width, so minima and maxima of it stay hash aggregates.
PARTITION_OFFSET_RANK = (
    "CAST(CAST(topic_partition AS DECIMAL(31,0)) * CAST('100000000000000000000' AS DECIMAL(31,0))"
    " + (CAST(topic_offset AS DECIMAL(21,0)) + CAST('9223372036854775808' AS DECIMAL(21,0)))"
    " AS DECIMAL(31,0))"
)


# The columns of a Kafka source that messages are made from.
KAFKA_RECORD = "partition int, offset long, timestamp timestamp, value binary"


def from_kafka(raw: DataFrame) -> DataFrame:
    """Project Kafka source rows onto the topic-message columns (value decoded as UTF-8)."""
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("topic_offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("value").cast("string").alias("line"),
    )


def kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    streaming: bool = True,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    group_id: str | None = None,
) -> DataFrame:
    """Read a Kafka topic as topic messages (needs the Spark Kafka connector on the classpath).

    A stream resumes from its checkpoint; ``starting_offsets`` applies only to a new query.
    ``max_offsets_per_trigger`` bounds each micro-batch.
    """
    ensure_utc(spark)
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return from_kafka(reader.load())


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: copies re-delivered with the same partition and offset collapse.

    Copies are equal in every column, and so is anything computed from them, so a distinct over
    all columns (which must include the message key) equals a dedup on the key. It plans as a
    hash aggregate on uniformly spread keys; a dedup on the key alone would carry the other
    columns in ``first()`` buffers and fall back to a sort-based aggregate. Producer retries
    (same line at another offset) are separate messages and stay.
    """
    missing = [c for c in MESSAGE_KEY if c not in messages.columns]
    if missing:
        raise ValueError(f"message key columns missing: {missing}")
    return messages.distinct()
