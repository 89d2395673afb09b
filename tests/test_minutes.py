"""Minute windows closed by the progress of each topic partition, and what a stream has consumed."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException

from logtide.plans import minutes as M
from logtide.plans import streams as S
from logtide.streaming.consumed import extended, runs, unseen

from .helpers import BASE, topic

WINDOW, GRACE = 60, 3.5


def _line(second, traffic=1, ip="10.0.0.1", level="E"):
    return f"app\tCN\t{level}\t{ip}\t{traffic}\t{BASE + dt.timedelta(seconds=second):%Y-%m-%d %H:%M:%S}\t"


def _messages(spark, rows):
    """Topic messages from (partition, offset, event second) triples."""
    data = topic(spark, [_line(second) for _, _, second in rows])
    keys = spark.createDataFrame([(i, p, o) for i, (p, o, _) in enumerate(rows)], "i long, p int, o long")
    return data.join(keys, data.topic_offset == keys.i).selectExpr("p AS topic_partition", "o AS topic_offset", "log_ts", "line")


def _run(spark, tmp_path, batches, **options):
    """Each batch is a run of its own on the checkpoint of the one before."""
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    for rows in batches:
        _messages(spark, rows).write.mode("append").parquet(source)
        M.traffic_minutes_stream(spark, source, work, **options)
    closed = {r.minute: r.traffic for r in M.read_closed_minutes(spark, work).collect()}
    report = sorted((r.batch_id, r.minute[-2:], r.rows_counted, r.rows_dropped) for r in M.read_minute_report(spark, work).collect())
    return closed, report


FAST = [(0, 0, 1), (0, 1, 200)]
SLOW = [(1, 0, 2), (1, 1, 70)]


def test_a_lagging_partition_loses_nothing(spark, tmp_path):
    closed, report = _run(spark, tmp_path, [FAST, SLOW, [(1, 2, 190)]], wait_for=[0, 1])
    # the third minute is passed by both, the fourth by neither
    assert closed == {"2020-06-28 00:10": 2, "2020-06-28 00:11": 1}
    assert report == [(0, "10", 1, 0), (0, "13", 1, 0), (1, "10", 1, 0), (1, "11", 1, 0), (2, "13", 1, 0)]


def test_without_a_list_the_fastest_partition_closes_windows(spark, tmp_path):
    closed, report = _run(spark, tmp_path, [FAST, SLOW])
    assert closed == {"2020-06-28 00:10": 1}
    assert report == [(0, "10", 1, 0), (0, "13", 1, 0), (1, "10", 0, 1), (1, "11", 0, 1)]


def test_messages_delivered_again_count_once_and_a_missing_partition_holds_windows(spark, tmp_path):
    closed, report = _run(spark, tmp_path, [FAST, FAST + [(0, 2, 3)], FAST], wait_for=[0, 1])
    assert closed == {} and report == [(0, "10", 1, 0), (0, "13", 1, 0), (1, "10", 1, 0)]


def test_counted_and_dropped_rows_add_up_over_many_batches(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i % 2, i // 2, max(0, i * 4 + rng.choice([0, 0, 0, -90, 30]))) for i in range(160)]
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    whole = _messages(spark, rows).withColumn("i", (M.F.col("topic_offset") * 2 + M.F.col("topic_partition")) / 8).persist()
    for i in range(20):
        whole.where(f"floor(i) = {i}").drop("i").coalesce(1).write.mode("append").parquet(source)
    M.traffic_minutes_stream(spark, source, work, max_files=1)
    got, reached, sums = {}, [], {}
    for r in M.read_minute_report(spark, work).collect():
        assert 0 in (r.rows_counted, r.rows_dropped)
        got[r.batch_id, r.minute] = (r.rows_counted, r.rows_dropped)
    want = {}
    for batch in range(20):
        passed = max(reached, default=-1)
        for _, _, second in rows[batch * 8 : batch * 8 + 8]:
            start = second // WINDOW * WINDOW
            label = f"{BASE + dt.timedelta(seconds=start):%Y-%m-%d %H:%M}"
            late = start + WINDOW + GRACE <= passed
            counted, dropped = want.get((batch, label), (0, 0))
            want[batch, label] = (counted + (not late), dropped + late)
            sums[start] = sums.get(start, 0) + (not late)
        reached += [second for _, _, second in rows[batch * 8 : batch * 8 + 8]]
    assert got == want
    closed = {f"{BASE + dt.timedelta(seconds=s):%Y-%m-%d %H:%M}": n for s, n in sums.items() if s + WINDOW + GRACE <= max(reached)}
    assert {r.minute: r.traffic for r in M.read_closed_minutes(spark, work).collect()} == closed


def test_malformed_messages_are_stored_or_fail_the_run(spark, tmp_path):
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    topic(spark, [_line(1), "short", None, _line(2, "x"), _line(3, level="A")]).write.parquet(source)
    M.traffic_minutes_stream(spark, source, work)
    assert sorted(r.reason for r in spark.read.parquet(f"{work}/rejects").collect()) == ["bad_traffic", "null_line", "short"]
    with pytest.raises(PySparkException):
        M.traffic_minutes_stream(spark, source, str(tmp_path / "other"), on_error="fail")


def test_runs_of_consumed_positions(spark):
    rng = random.Random(1)
    consumed, seen = None, set()
    for _ in range(4):
        batch = [(rng.choice("ab"), rng.choice([0, 65_530, -40]) + rng.randrange(30), rng.randrange(99)) for _ in range(60)]
        rows = spark.createDataFrame(batch, "origin string, position long, value long")
        fresh = {(r.origin, r.position) for r in unseen(rows, consumed, "origin", "position").collect()}
        assert fresh == {row[:2] for row in batch} - seen
        seen |= {row[:2] for row in batch}
        new = runs(rows, "origin", "position", rows.value)
        stored = extended(consumed, new, "origin").collect()
        covered = [(r.origin, p) for r in stored for p in range(r.first, r.last + 1)]
        assert sorted(covered) == sorted(seen)
        assert all((r.origin, r.last + 1) not in seen and r.reached is not None for r in stored)
        consumed = spark.createDataFrame(stored, new.schema)


def test_live_totals_remember_one_row_a_partition(spark, tmp_path):
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    rows = [(i % 2, i // 2, i * 7) for i in range(60)]
    for start in (0, 20, 10, 40):  # the third batch repeats parts of the others
        _messages(spark, rows[start : start + 20]).write.mode("append").parquet(source)
        S.traffic_per_minute_live(spark, source, work)
    want = {}
    for _, _, second in rows:
        label = f"{BASE + dt.timedelta(seconds=second // WINDOW * WINDOW):%Y-%m-%d %H:%M}"
        want[label] = want.get(label, 0) + 1
    assert {r.minute: r.traffic for r in S.read_traffic_live(spark, work).collect()} == want
    consumed = spark.read.parquet(f"{work}/consumed/batch_id=3").select("topic_partition", "first", "last")
    assert sorted(tuple(r) for r in consumed.collect()) == [(0, 0, 29), (1, 0, 29)]
