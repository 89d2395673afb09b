"""Traffic-record export, topic payloads and the export/ingest round trip."""

from __future__ import annotations

import datetime as dt

from logtide.operators.export import topic_payloads, traffic_lines
from logtide.plans import export
from logtide.plans.traffic import ingest_rows
from logtide.sources.schemas import TRAFFIC_RECORD

from .compare import assert_same_rows


def test_nulls_become_empty_fields(spark):
    t = dt.datetime(2020, 6, 28, 0, 10, 0, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(1, "app", "CN", "E", "10.0.0.1", 100, t), (2, None, None, None, None, None, None),
         (3, "a\tb", "CN", "E", "ip", -5, t)],
        TRAFFIC_RECORD,
    )
    got = {r.record_id: r.line for r in traffic_lines(records).collect()}
    assert got[1] == "app\tCN\tE\t10.0.0.1\t100\t2020-06-28 00:10:00\t"
    assert got[2] == "\t\t\t\t\t\t"
    assert got[3] == "a\tb\tCN\tE\tip\t-5\t2020-06-28 00:10:00\t"
    payload = topic_payloads(traffic_lines(records)).where("record_id = 1").first()
    assert (payload.topic, payload.msg_key, payload.value) == ("test", None, got[1])


def test_against_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(export.traffic_export(spark, folder), folder, export.TRAFFIC_EXPORT_SQL) > 0
        assert assert_same_rows(export.traffic_publish(spark, folder), folder, export.TRAFFIC_PUBLISH_SQL) > 0
        assert assert_same_rows(
            export.export_ingest_roundtrip(spark, folder), folder, export.EXPORT_INGEST_ROUNDTRIP_SQL
        ) > 0


def test_roundtrip_law(spark, sf001):
    records = export.traffic_records(spark, sf001)
    clean = records.where(
        "name IS NOT NULL AND country IS NOT NULL AND level IS NOT NULL AND ip IS NOT NULL "
        "AND traffic IS NOT NULL AND event_time IS NOT NULL "
        "AND NOT (concat(name, country, level, ip) RLIKE '[\\t\\n\\r]') "
        "AND unix_micros(event_time) <> 0"
    )
    back = export.export_ingest_roundtrip(spark, sf001)
    cols = ["name", "country", "level", "ip", "traffic"]
    left = clean.select("record_id", *cols, "event_time").collect()
    right = {r.record_id: r for r in back.collect()}
    for r in left:
        b = right[r.record_id]
        assert tuple(getattr(b, c) for c in cols) == tuple(getattr(r, c) for c in cols)
        assert b.ts == r.event_time


def test_lines_parse_as_topic_messages(spark, sf001):
    lines = traffic_lines(export.traffic_records(spark, sf001))
    messages = lines.selectExpr("0 AS topic_partition", "record_id AS topic_offset", "line")
    assert ingest_rows(messages).count() > 0
