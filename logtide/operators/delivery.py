"""What a topic delivered: copies, producer retries and offset gaps per topic partition.

Consumer restarts re-deliver runs of messages (same partition, offset and content); producer
retries publish a message's content again at the next offset; lost or compacted messages leave
gaps in a partition's offsets.

No partition is ordered and nothing is joined. Every delivered record stands twice: for its own
message at its offset, and as "the message one offset earlier" at the next offset. Grouped by
``(topic_partition, offset, digest of the line)`` - a uniformly spread key - a group holding both kinds is a
message whose predecessor carried the same line: a producer retry. The group also counts the
copies of its message. Lines take part as 16-byte digests, so their length never reaches a shuffle. One scan and one shuffle (of two records per delivery) feed a hash
aggregate, and a per-partition aggregate, partial before its small shuffle, gives the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_report(messages: DataFrame) -> DataFrame:
    """``topic_partition, deliveries, messages, redelivered, producer_retries, first_offset,
    last_offset, missing_offsets``."""
    offset = F.col("topic_offset")
    roles = F.array(
        F.struct(offset.alias("offset"), F.lit(True).alias("own")),
        # null past the largest offset: no message can follow it
        F.struct(F.try_add(offset, F.lit(1).cast("bigint")).alias("offset"), F.lit(False).alias("own")),
    )
    digest = F.unhex(F.md5("line")).alias("_digest")  # null for a null line
    records = messages.select("topic_partition", digest, F.explode(roles).alias("_r"))
    own = F.col("_r.own")
    per_offset = records.groupBy("topic_partition", F.col("_r.offset").alias("topic_offset"), "_digest").agg(
        F.count(F.when(own, 1)).alias("_copies"), F.count(F.when(~own, 1)).alias("_earlier")
    )
    present = F.col("_copies") > 0
    totals = per_offset.groupBy("topic_partition").agg(
        F.sum("_copies").alias("deliveries"),
        F.count(F.when(present, 1)).alias("messages"),
        F.count(F.when(present & (F.col("_earlier") > 0), 1)).alias("producer_retries"),
        F.min(F.when(present, F.col("topic_offset"))).alias("first_offset"),
        F.max(F.when(present, F.col("topic_offset"))).alias("last_offset"),
    )
    return totals.select(
        "topic_partition",
        "deliveries",
        "messages",
        (F.col("deliveries") - F.col("messages")).alias("redelivered"),
        "producer_retries",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
    )
