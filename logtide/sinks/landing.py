"""Append-only raw landing of topic messages, without duplicates across runs.

A landing run keeps one row per ``(topic_partition, topic_offset)`` of its input, drops the
messages an earlier run already landed, and appends the rest, partitioned by topic partition.
Rerunning over the same or overlapping input adds nothing. The check against earlier runs
reads only the landed keys inside each partition's offset range of the new input. The ranges
are one row per topic partition (a topic's partition count bounds them), so they are
collected and written into the scan's predicate: the partition list prunes directories, and
the offset ranges reach Parquet, which skips row groups whose offsets lie outside them -
offsets grow with time, so older landed files drop out and a run reads about as much landed
data as it brings. Each write task holds one range of partitions and offsets, in order: a run
adds about one file per task, and every file covers a narrow range of offsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import path_exists
from logtide.sources.schemas import TOPIC_MESSAGE
from logtide.sources.topic import MESSAGE_KEY, distinct_messages

COLUMNS = [f.name for f in TOPIC_MESSAGE.fields]


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """The landed messages, in topic-message columns."""
    return spark.read.schema(TOPIC_MESSAGE).parquet(path).select(*COLUMNS)


def offset_ranges(messages: DataFrame) -> Column | None:
    """Whether a row lies in the offset range that ``messages`` has of its topic partition.

    None for an empty input. The ranges are collected: one row per topic partition.
    """
    bounds = (
        messages.groupBy("topic_partition")
        .agg(F.min("topic_offset").alias("lo"), F.max("topic_offset").alias("hi"))
        .collect()
    )
    if not bounds:
        return None
    partition, offset = F.col("topic_partition"), F.col("topic_offset")
    ranges = [(partition == b.topic_partition) & offset.between(b.lo, b.hi) for b in bounds]
    return partition.isin([b.topic_partition for b in bounds]) & reduce(lambda a, b: a | b, ranges)


def write_in_offset_order(messages: DataFrame, path: str, folders: str) -> None:
    """Append ``messages`` partitioned by the column ``folders``, in few files sorted by offset."""
    order = list(dict.fromkeys([folders, *MESSAGE_KEY]))
    (
        messages.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("append")
        .partitionBy(folders)
        .parquet(path)
    )


def new_messages(messages: DataFrame, path: str) -> DataFrame:
    """Messages of ``messages`` that are not yet landed at ``path``, one row each."""
    spark = messages.sparkSession
    fresh = distinct_messages(messages.select(*COLUMNS))
    if not path_exists(spark, path):
        return fresh
    ranges = offset_ranges(messages)
    if ranges is None:
        return fresh
    landed = read_landed(spark, path).where(ranges).select(*MESSAGE_KEY)
    return fresh.join(landed, MESSAGE_KEY, "left_anti")


def land(messages: DataFrame, path: str) -> None:
    """Append the messages not landed yet; the append commits as a whole."""
    write_in_offset_order(new_messages(messages, path), path, "topic_partition")
