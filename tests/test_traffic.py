"""Traffic-topic jobs: sample lines, error modes, and the jobs against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from logtide.plans import traffic

from .compare import assert_same_rows
from .helpers import topic

SAMPLE_LINES = [
    "app\tCN\tE\t10.0.0.1\t100\t2020-06-28 00:10:00\t",
    "app\tCN\tE\t10.0.0.1\t250\t2020-06-28 00:10:59\t",
    "app\tCN\tE\t10.0.0.2\t40\t2020-06-28 00:10:30\t",
    "app\tCN\tA\t10.0.0.1\t999\t2020-06-28 00:20:00\t",
    "app\tCN\te\t10.0.0.1\t999\t2020-06-28 00:10:10\t",
    "app\tCN\tE\t10.0.0.1\t999\tnot-a-time\t",
    "app\tCN\tE\t10.0.0.1\t999\t1970-01-01 00:00:00\t",
    "app\tCN\tE\t10.0.0.1\t7\t2020-06-28 00:11:00\t",
]


def test_sample_per_minute(spark):
    rows = traffic.level_rows(topic(spark, SAMPLE_LINES))
    got = sorted(tuple(r) for r in traffic.per_window_totals(rows).collect())
    assert got == [
        ("2020-06-28 00:10", "10.0.0.1", 350),
        ("2020-06-28 00:10", "10.0.0.2", 40),
        ("2020-06-28 00:11", "10.0.0.1", 7),
    ]


def test_reasons_in_order(spark):
    lines = [
        None,
        "",
        "a\tb\tE\tip\t5\t",  # empty last time field: the split drops it, so the line is short
        "a\tb\tE\tip\t 42\t2020-06-28 00:10:00\t",
        "a\tb\tE\tip\t１２３\t2020-06-28 00:10:00\t",
        "a\tb\tE\tip\t99999999999999999999\t2020-06-28 00:10:00\t",
        "a\tb\tE\tip\t5\t2020-06-28 00:10:00\t",
        "a\tb\tE\tip\t5\t2020-06-28 00:10:00\r",
        "a\tb\tE\tip\t-5\t2020-06-28 00:10:00\t\r",
        "a\tb\tE\tip\t5\t1970-01-01 00:00:00\t",
    ]
    got = dict((r.topic_offset, r.reason) for r in traffic.reject_rows(topic(spark, lines)).collect())
    assert got == {0: "null_line", 1: "short", 2: "short", 3: "bad_traffic", 4: "bad_traffic",
                   5: "bad_traffic", 7: "bad_time", 9: "bad_time"}
    kept = traffic.ingest_rows(topic(spark, lines)).collect()
    assert sorted(r.topic_offset for r in kept) == [6, 7, 8, 9]
    assert [r.traffic for r in kept if r.topic_offset == 8] == [-5]


def test_copies_count_once_and_retries_count_again(spark):
    line = "app\tCN\tE\t10.0.0.1\t100\t2020-06-28 00:10:00\t"
    messages = topic(spark, [line, line])  # a producer retry: same line at the next offset
    messages = messages.unionByName(messages)  # every message delivered twice
    rows = traffic.per_window_totals(traffic.level_rows(messages)).collect()
    assert [tuple(r) for r in rows] == [("2020-06-28 00:10", "10.0.0.1", 200)]


def test_fail_mode_fails_on_first_malformed(spark):
    messages = topic(spark, SAMPLE_LINES + ["short\tline"])
    with pytest.raises(PySparkException, match="malformed traffic message"):
        traffic.ingest_rows(messages, on_error="fail").count()
    # a bad time is not malformed: fail mode passes it to the time filter
    assert traffic.ingest_rows(topic(spark, SAMPLE_LINES), on_error="fail").count() == 8


def test_level_is_exact(spark):
    lines = [f"a\tb\t{lv}\tip\t1\t2020-06-28 00:10:00\t" for lv in ["E", "e", " E", "E ", ""]]
    assert traffic.level_rows(topic(spark, lines)).count() == 1


CASES = [
    (traffic.traffic_ingest, traffic.TRAFFIC_INGEST_SQL),
    (traffic.traffic_rejects, traffic.TRAFFIC_REJECTS_SQL),
    (traffic.bad_time_filter, traffic.BAD_TIME_FILTER_SQL),
    (traffic.level_filter, traffic.LEVEL_FILTER_SQL),
    (traffic.traffic_per_minute, traffic.TRAFFIC_PER_MINUTE_SQL),
    (traffic.traffic_per_hour, traffic.TRAFFIC_PER_HOUR_SQL),
    (traffic.traffic_top_ips, traffic.TRAFFIC_TOP_IPS_SQL),
    (traffic.traffic_per_minute_by_level, traffic.TRAFFIC_PER_MINUTE_BY_LEVEL_SQL),
    (traffic.window_apply, traffic.WINDOW_APPLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_laws(spark, sf001):
    minute = traffic.traffic_per_minute(spark, sf001)
    hour = traffic.traffic_per_hour(spark, sf001)
    level = traffic.level_filter(spark, sf001)
    total = level.groupBy().sum("traffic").first()[0]
    assert minute.groupBy().sum("traffic").first()[0] == total
    assert hour.groupBy().sum("traffic").first()[0] == total
    by_level = traffic.traffic_per_minute_by_level(spark, sf001).where("level = 'E'").drop("level")
    assert sorted(by_level.collect()) == sorted(minute.collect())
    ingest = traffic.traffic_ingest(spark, sf001).count()
    rejects = traffic.traffic_rejects(spark, sf001)
    timed = traffic.bad_time_filter(spark, sf001).count()
    assert timed + rejects.count() == ingest + rejects.where("reason <> 'bad_time'").count()


def test_fail_mode_on_stored_tables(spark, sf001):
    with pytest.raises(PySparkException, match="malformed traffic message"):
        traffic.traffic_per_minute(spark, sf001, on_error="fail").count()
