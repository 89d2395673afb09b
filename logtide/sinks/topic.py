"""Publish lines to a topic: Kafka when the connector is installed, or a replayable folder.

Messages are unkeyed; the value is the line. The Kafka writer fails the job on send errors
and delivers every message at least once. The folder form keeps the same columns
(``topic, key, value``) as Parquet, readable later as a topic dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_rows(payloads: DataFrame) -> DataFrame:
    """Columns the Kafka sink expects: ``topic, key, value``."""
    return payloads.select("topic", F.col("msg_key").alias("key"), "value")


def publish_kafka(payloads: DataFrame, bootstrap_servers: str) -> None:
    """Send every payload row to its topic (needs the Spark Kafka connector)."""
    (
        kafka_rows(payloads)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def publish_folder(payloads: DataFrame, path: str) -> None:
    """Append every payload row to a topic folder; each write commits as a whole."""
    payloads.write.mode("append").parquet(path)


def publish_kafka_stream(payloads: DataFrame, bootstrap_servers: str, checkpoint: str, trigger: dict | None = None):
    """Start a stream sending every payload row to its topic; returns the running query."""
    writer = (
        kafka_rows(payloads)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
