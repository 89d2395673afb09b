"""Keyed table maintained by upserts: versions, snapshots, reads as of a version, key subsets."""

from __future__ import annotations

from logtide.plans.upsert import level_rows, read_traffic_minutes, upsert_traffic_minutes

from logtide.sources.schemas import TOPIC_MESSAGE

from .helpers import BASE, topic

SCHEMA = "word string, total bigint"


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_an_empty_first_run(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    lines = ["app\tCN\tE\t10.0.0.1\t100\t2020-06-28 00:10:00\t"]
    upsert_traffic_minutes(topic(spark, lines).limit(0), landing, table)
    assert read_traffic_minutes(spark, table).count() == 0
    upsert_traffic_minutes(topic(spark, lines), landing, table)
    assert [tuple(r) for r in read_traffic_minutes(spark, table).collect()] == [("2020-06-28 00:10", "10.0.0.1", 100)]


def test_lines_of_other_levels_are_left_out_by_the_scan(spark, tmp_path):
    topic(spark, ["app\tE\tW\tx\t1\t2020-06-28 00:10:00\t"]).write.parquet(str(tmp_path / "landed"))
    rows = level_rows(spark.read.parquet(str(tmp_path / "landed")), "E")
    assert "StringContains(line,\tE\t)" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 0


def test_copies_nulls_and_near_levels_in_overlapping_runs(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    time = "2020-06-28 00:10:00"
    rows = [
        (0, 1, BASE, f"app\tCN\tE\ta\t100\t{time}\t"),
        (0, 1, None, f"app\tCN\tE\ta\t100\t{time}\t"),  # a copy without its broker time
        (0, 2, BASE, f"app\tCN\tE\ta\t100\t{time}\t"),  # sent again: a message of its own
        (0, None, BASE, f"app\tCN\tE\tb\t7\t{time}\t"),
        (None, 3, BASE, f"app\tCN\tE\tb\t8\t{time}\t"),
        (0, 4, BASE, f"E\tE\te\ta\t1000\t{time}\t"),
        (0, 5, BASE, f"app\tCN\t E\ta\t1000\t{time}\t"),
        (0, 6, BASE, f"app\tCN\tE\t\t9\t{time}"),
        (0, 7, BASE, "app\tCN\tE\ta\t1000\tnever\t"),
        (0, 8, BASE, None),
    ]
    nullable = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TOPIC_MESSAGE.fields)
    messages = spark.createDataFrame(rows, nullable)
    for part in (messages.where("topic_offset < 3"), messages, messages):
        upsert_traffic_minutes(part, landing, table)
    assert _rows(read_traffic_minutes(spark, table)) == [
        ("2020-06-28 00:10", "", 9), ("2020-06-28 00:10", "a", 200), ("2020-06-28 00:10", "b", 15),
    ]
