"""Sessions and retention of users, against plain statements over all events at once."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from logtide.plans import events, retention, sessions
from logtide.sources.schemas import TOPIC_MESSAGE

from .compare import assert_same_rows
from .helpers import BASE, topic

GAP = 30 * 60_000
LAST = 9223372036854775  # milliseconds


def _run(spark, tmp_path, lines, order, size, name="run"):
    """The sessions after the messages arrived in ``order``, ``size`` of them in each micro-batch."""
    source, work = str(tmp_path / name / "src"), str(tmp_path / name / "work")
    whole = topic(spark, lines).collect()
    for i in range(0, len(order), size):
        spark.createDataFrame([whole[j] for j in order[i : i + size]], TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(source)
        sessions.event_session_stream(spark, source, work)
    rows = sessions.read_sessions(spark, work).selectExpr("name", "unix_millis(session_start)", "unix_millis(session_end)", "events")
    return sorted(map(tuple, rows.collect()))


def _plain(rows):
    times, out = defaultdict(list), []
    for name, time in rows:
        times[name].append(time)
    for name, all_times in times.items():
        for time in sorted(all_times):
            if out and out[-1][0] == name and time - out[-1][2] <= GAP:
                out[-1][2:] = [time, out[-1][3] + 1]
            else:
                out.append([name, time, time, 1])
    return sorted(map(tuple, out))


def test_sessions_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice(["ann", "ann", "Ann", "ann ", ""]), rng.randrange(-9, 40) * GAP // 2 + rng.choice([0, 0, 1])) for _ in range(90)]
    lines = [f"{name}\ten\tlogin\t{time}" for name, time in rows] + ["ann\ten\tc\t5", "ann\ten\tlogin\tsoon", None]
    order = list(range(len(lines)))
    rng.shuffle(order)
    order += order[:10]  # delivered again
    assert _run(spark, tmp_path, lines, order, 21) == _plain(rows)


def test_a_late_event_joins_two_sessions(spark, tmp_path):
    lines = [f"ann\ten\tlogin\t{minute * 60_000}" for minute in (0, 50, 25, 200)]
    assert _run(spark, tmp_path, lines, [0, 1], 2, "first") == [("ann", 0, 0, 1), ("ann", 3_000_000, 3_000_000, 1)]
    assert _run(spark, tmp_path, lines, [0, 1, 2, 3], 1) == [("ann", 0, 3_000_000, 3), ("ann", 12_000_000, 12_000_000, 1)]


def test_sessions_at_the_ends_of_time(spark, tmp_path):
    rows = [("ann", time) for time in (-LAST, -LAST + 5, LAST - 7, LAST)]
    lines = [f"{name}\ten\tlogin\t{time}" for name, time in rows] + [f"ann\ten\tlogin\t{LAST + 1}"]
    assert _run(spark, tmp_path, lines, range(5), 3) == _plain(rows)


def test_withdrawn_sessions_leave_the_snapshot(spark, tmp_path, monkeypatch):
    writer = sessions.totals_writer
    monkeypatch.setattr(sessions, "totals_writer", lambda *a, **kw: writer(*a, compact_every=2, **kw))
    minutes = (0, 50, 25, 70, 300, 10)
    lines = [f"ann\ten\tlogin\t{minute * 60_000}" for minute in minutes]
    assert _run(spark, tmp_path, lines, range(6), 1) == _plain([("ann", minute * 60_000) for minute in minutes])
    stored = spark.read.parquet(str(tmp_path / "run/work/totals/snapshots/version=5"))
    assert stored.count() == 2


def test_retention_equals_the_sql(spark, sf001):
    assert assert_same_rows(retention.user_retention(spark, sf001), sf001, retention.USER_RETENTION_SQL) > 7


def _visits(spark, visits):
    """One message for each (name, day)."""
    rows = [(0, i, BASE + dt.timedelta(days=day), f"{name}\ten\tlogin\t7") for i, (name, day) in enumerate(visits)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_days_may_come_in_any_order_and_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(retention, "_COMPACT_EVERY", 3)
    rng = random.Random(4)
    visits = [(rng.choice(["ann", "bob", "Bob", "", "eve", "joe"]), rng.randrange(5)) for _ in range(14)]
    work = str(tmp_path / "days")
    for day in (2, 0, 2, 4, 1, 3, 0):
        retention.add_retention(_visits(spark, [v for v in visits if v[1] == day]), work)
    got = sorted(map(tuple, retention.read_retention(spark, work).collect()))
    days = defaultdict(set)
    for name, day in visits:
        days[name].add(day)
    users = defaultdict(int)
    for active in days.values():
        for day in active:
            users[min(active), day] += 1
    date = [(BASE + dt.timedelta(days=day)).date() for day in range(5)]
    assert got == sorted((date[c], date[d], n, n / users[c, c]) for (c, d), n in users.items())


def test_retention_without_messages(spark, tmp_path):
    work = str(tmp_path / "none")
    retention.add_retention(_visits(spark, [("ann", 0)]).where("false"), work)
    assert retention.read_retention(spark, work).collect() == []


def test_every_event_is_in_one_session(spark, sf0001, tmp_path):
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    events.event_messages(spark, sf0001).write.parquet(source)
    sessions.event_session_stream(spark, source, work)
    assert assert_same_rows(sessions.read_sessions(spark, work), sf0001, sessions.EVENT_SESSIONS_SQL) > 0
    want = events.exclusion_filter(spark, sf0001).where("ts IS NOT NULL").count()
    assert sessions.read_sessions(spark, work).agg({"events": "sum"}).first()[0] == want
