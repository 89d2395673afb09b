"""Declared schemas of every raw input. Nothing in this package infers a schema from data."""

from __future__ import annotations

from pyspark.sql import types as T

# A topic message as a consumer sees it: partition, offset, broker append time and value.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType(), False),
        T.StructField("topic_offset", T.LongType(), False),
        T.StructField("log_ts", T.TimestampType(), False),
        T.StructField("line", T.StringType(), True),
    ]
)

# One line of an access-log text file, identified by its file and 1-based line number.
FILE_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# A line received on a text socket, in arrival order.
SOCKET_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("recv_ts", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# A keyed integer in arrival order.
KEYED_VALUE = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("key", T.IntegerType(), False),
        T.StructField("value", T.IntegerType(), False),
    ]
)

# A typed traffic record, to be published in the traffic-log wire format.
TRAFFIC_RECORD = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("ip", T.StringType(), True),
        T.StructField("traffic", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

# A line of the small side file shipped to every task.
SIDE_FILE_LINE = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Table name -> declared schema, for the stored raw inputs.
TABLES = {
    "traffic_log": TOPIC_MESSAGE,
    "event_log": TOPIC_MESSAGE,
    "access_log": FILE_LINE,
    "socket_lines": SOCKET_LINE,
    "keyed_values": KEYED_VALUE,
    "traffic_records": TRAFFIC_RECORD,
    "side_file": SIDE_FILE_LINE,
}
