"""Traffic records to the traffic-log wire format, and topic payloads.

A line is ``name, country, level, ip, traffic, time``, each followed by one tab (six tabs, the
last trailing); time is ``yyyy-MM-dd HH:mm:ss`` UTC and traffic plain decimal. A null value
becomes empty text so fields never shift (``concat_ws`` would skip it). Values are written as
they are: no trimming, quoting or escaping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.time import SECOND_FORMAT, time_text


def traffic_line():
    """Column expression of the traffic-log line of a traffic record."""
    parts = [
        F.col("name"),
        F.col("country"),
        F.col("level"),
        F.col("ip"),
        F.col("traffic").cast("string"),
        time_text(F.col("event_time"), SECOND_FORMAT),
    ]
    pieces = []
    for part in parts:
        pieces += [F.coalesce(part, F.lit("")), F.lit("\t")]
    return F.concat(*pieces)


def traffic_lines(records: DataFrame) -> DataFrame:
    """``record_id, line`` for every traffic record."""
    return records.select("record_id", traffic_line().alias("line"))


def topic_payloads(lines: DataFrame, topic: str = "test", value: str = "line") -> DataFrame:
    """``record_id, topic, msg_key, value``: one unkeyed message per line."""
    return lines.select(
        "record_id",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col(value).alias("value"),
    )
