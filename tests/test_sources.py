"""Source and sink adapters: Kafka rows, file line streams, topic payloads."""

from __future__ import annotations

import datetime as dt

from logtide.sources.text import read_text_lines
from logtide.sinks.topic import kafka_rows
from logtide.sources.lines import line_stream
from logtide.sources.topic import from_kafka


def test_kafka_rows_become_topic_messages(spark):
    t = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame(
        [(None, bytearray("a\tb".encode()), "test", 3, 17, t, 0), (None, None, "test", 3, 18, t, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = [tuple(r) for r in from_kafka(raw).collect()]
    assert got == [(3, 17, t.replace(tzinfo=None), "a\tb"), (3, 18, t.replace(tzinfo=None), None)]


def test_payloads_map_to_kafka_columns(spark):
    payloads = spark.createDataFrame([(1, "test", None, "line")], "record_id long, topic string, msg_key string, value string")
    assert [tuple(r) for r in kafka_rows(payloads).collect()] == [("test", None, "line")]


def test_file_line_stream(spark, tmp_path):
    source = tmp_path / "incoming"
    source.mkdir()
    (source / "a.txt").write_bytes("x\n\n İ \r\ny".encode("utf-8"))
    stream = line_stream(spark, "files", str(source), max_files=1)
    query = stream.writeStream.format("memory").queryName("lines_probe").trigger(availableNow=True).start()
    query.awaitTermination()
    got = sorted(r.line for r in spark.sql("select * from lines_probe").collect())
    assert got == sorted(["x", "", " İ \r", "y"])


def test_file_names_come_back_unchanged(spark, tmp_path):
    root = tmp_path / "ro ot+1"
    (root / "sub dir").mkdir(parents=True)
    names = ["a+b.log", "c d%20.log", "sub dir/é.log"]
    for name in names:
        (root / name).write_text("one\ntwo\n", encoding="utf-8")
    found = read_text_lines(spark, str(root)).where("line_no = 2").collect()
    assert sorted(r["file_name"] for r in found) == sorted(names)
