"""Streaming jobs over small files written batch by batch: watermark edges, batch boundaries,
stop and resume, and the closed-window rule checked row by row."""

from __future__ import annotations

import datetime as dt
import time
import uuid

import pytest
from pyspark.errors import PySparkException
from logtide.operators.pairs import pair_average
from logtide.plans import streams as S
from logtide.plans import traffic
from logtide.sources.topic import from_kafka

from .helpers import BASE, changelog_of, keyed, pair_averages, socket, tokens_of, topic


def _work(tmp_path) -> str:
    return str(tmp_path / f"work-{uuid.uuid4().hex[:8]}")


def _append(df, source: str) -> None:
    """One file per call, written after the previous one, so it is one later micro-batch."""
    df.coalesce(1).write.mode("append").parquet(source)
    time.sleep(0.05)


def _traffic(spark, ms_list, offset0=0, ip="10.0.0.1"):
    lines = []
    for ms in ms_list:
        t = (BASE + dt.timedelta(milliseconds=ms)).strftime("%Y-%m-%d %H:%M:%S")
        lines.append(f"app\tCN\tE\t{ip}\t1\t{t}\t")
    df = topic(spark, lines)
    return df.selectExpr("topic_partition", f"topic_offset + {offset0} AS topic_offset", "log_ts", "line")


# Traffic-line times are whole seconds: a window ending at 00:11:00 closes once the largest
# event time reaches 00:11:03.5, i.e. with a row at 00:11:04.
WATERMARK_CASES = [
    ([[1000], [63000]], None),
    ([[1000], [64000]], 1),
    ([[50000], [51000], [1000], [70000]], 3),
    ([[1000, 70000, 2000]], 2),
    ([[1000], [70000], [2000], [3000]], 2),
]


@pytest.mark.parametrize("batches,expected", WATERMARK_CASES)
def test_watermark_edges(spark, tmp_path, batches, expected):
    source, work = str(tmp_path / "src"), _work(tmp_path)
    offset = 0
    for batch in batches:
        _append(_traffic(spark, batch, offset), source)
        offset += len(batch)
    S.traffic_per_minute_stream(spark, source, work, max_files=1)
    got = {r.minute: r.traffic for r in S.read_output(spark, work).collect()}
    assert got.get("2020-06-28 00:10") == expected
    assert "2020-06-28 00:11" not in got


def test_copies_in_open_window_count_once(spark, tmp_path):
    source, work = str(tmp_path / "src"), _work(tmp_path)
    first = _traffic(spark, [1000, 2000])
    _append(first, source)
    _append(_traffic(spark, [30000], 2), source)
    _append(first, source)  # the first two messages delivered again while the window is open
    _append(_traffic(spark, [70000], 3), source)
    S.traffic_per_minute_stream(spark, source, work)
    got = {r.minute: r.traffic for r in S.read_output(spark, work).collect()}
    assert got == {"2020-06-28 00:10": 3}


PAIR_ROWS = [(1, 3), (2, 10), (1, 5), (2, 20), (1, 7), (3, -7), (1, 2), (3, -2), (2, 99), (1, 1),
             (1, 2), (2, 5), (1, 9), (1, 10), (4, 2147483647), (4, 2147483647), (1, -3)]


@pytest.mark.parametrize("job,options", [
    (S.pair_average_stream, {"block_size": 2, "compact_every": 2}),
    (S.pair_average_stream, {}),
    (S.pair_average_state_stream, {}),
])
def test_pairs_across_batches_and_restart(spark, tmp_path, job, options):
    rows = PAIR_ROWS
    data = keyed(spark, rows)
    source, work = str(tmp_path / "src"), _work(tmp_path)
    _append(data.where("seq <= 3"), source)
    _append(data.where("seq > 3 AND seq <= 5"), source)
    job(spark, source, work, **options)
    _append(data.where("seq > 5 AND seq <= 11"), source)
    _append(data.where("seq > 11"), source)
    job(spark, source, work, **options)
    got = sorted(tuple(r) for r in S.read_output(spark, work).collect())
    if options.get("compact_every"):  # the state holds keys with half a pair only
        assert spark.read.parquet(f"{work}/state/snapshots").where("pending_seq IS NULL").isEmpty()
    expected = sorted(pair_averages([(i + 1, k, v) for i, (k, v) in enumerate(rows)]))
    assert got == expected
    assert got == sorted(tuple(r) for r in pair_average(data).collect())


CHANGELOG_LINES = ["A,b", "a", "a,b,,", ",a", "", ",,", "b", "A", "a ", "a,a,a", "b,a", "A,A"]


@pytest.mark.parametrize("job,options", [
    (S.word_changelog_stream, {"block_size": 2, "compact_every": 2}),
    (S.word_changelog_stream, {}),
    (S.word_changelog_state_stream, {}),
])
def test_changelog_across_batches_and_restart(spark, tmp_path, job, options):
    data = socket(spark, CHANGELOG_LINES)
    source, work = str(tmp_path / "src"), _work(tmp_path)
    _append(data.where("line_id <= 2"), source)
    _append(data.where("line_id > 2 AND line_id <= 5"), source)
    job(spark, source, work, **options)
    _append(data.where("line_id > 5 AND line_id <= 9"), source)
    _append(data.where("line_id > 9"), source)
    job(spark, source, work, **options)
    got = sorted(tuple(r) for r in S.read_output(spark, work).select(
        "line_id", "pos", "is_add", "word", "total").collect())
    assert got == sorted(changelog_of(tokens_of(list(enumerate(CHANGELOG_LINES, 1)))))


def test_guarded_stream_modes(spark, tmp_path):
    data = socket(spark, ["x", "A", "a", "aa", "a "])
    source = str(tmp_path / "src")
    _append(data.where("line_id <= 2"), source)
    _append(data.where("line_id > 2"), source)
    quarantine = _work(tmp_path)
    S.guarded_line_stream(spark, source, quarantine)
    assert sorted(r.line for r in S.read_guarded_lines(spark, quarantine).collect()) == ["A", "a ", "aa", "x"]
    failing = _work(tmp_path)
    for _ in range(2):  # the forbidden line is replayed, so every restart fails again
        with pytest.raises(PySparkException, match="forbidden value"):
            S.guarded_line_stream(spark, source, failing, mode="fail")


def test_row_counter_stream_with_restart(spark, tmp_path):
    data = socket(spark, [f"l{i}" for i in range(10)])
    source, work = str(tmp_path / "src"), _work(tmp_path)
    _append(data.where("line_id <= 4"), source)
    S.row_counter_stream(spark, source, work)
    S.row_counter_stream(spark, source, work)  # nothing new: no batch counted twice
    _append(data.where("line_id > 4"), source)
    S.row_counter_stream(spark, source, work)
    assert S.read_row_count(spark, work).first().total_rows == 10


def _on_time_bounds(rows):
    """Per (minute, ip): (on-time sum, batch sum), with the per-row rule in arrival order."""
    seen_max = None
    bounds = {}
    for log_ts, part, off, ip, value, ts in sorted(rows):
        start = ts.replace(second=0, microsecond=0)
        end = start + dt.timedelta(seconds=60)
        on_time = seen_max is None or seen_max < end + dt.timedelta(milliseconds=3500)
        key = (start.strftime("%Y-%m-%d %H:%M"), ip)
        lo, hi = bounds.get(key, (0, 0))
        bounds[key] = (lo + (value if on_time else 0), hi + value)
        seen_max = ts if seen_max is None else max(seen_max, ts)
    return bounds, seen_max


def test_closed_windows_within_allowed_error(spark, sf0001, tmp_path):
    messages = traffic.traffic_messages(spark, sf0001)
    source, work = str(tmp_path / "src"), _work(tmp_path)
    cuts = messages.selectExpr("percentile_approx(unix_micros(log_ts), array(0.25, 0.5, 0.75))").first()[0]
    edges = [None, *cuts, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = " AND ".join(
            c for c in [lo is not None and f"unix_micros(log_ts) >= {lo}", hi is not None and f"unix_micros(log_ts) < {hi}"] if c
        )
        _append(messages.where(cond), source)
    S.traffic_per_minute_stream(spark, source, work)
    got = {(r.minute, r.ip): r.traffic for r in S.read_output(spark, work).collect()}
    kept = traffic.level_rows(messages).join(messages.select("topic_partition", "topic_offset", "log_ts").distinct(),
                                             ["topic_partition", "topic_offset"])
    rows = [(r.log_ts, r.topic_partition, r.topic_offset, r.ip, r.traffic, r.ts) for r in kept.collect()]
    bounds, max_ts = _on_time_bounds(rows)
    for key, value in got.items():
        lo, hi = bounds[key]
        assert lo <= value <= hi, (key, lo, value, hi)
    for (minute, ip), (lo, hi) in bounds.items():
        end = dt.datetime.strptime(minute, "%Y-%m-%d %H:%M").replace(tzinfo=max_ts.tzinfo) + dt.timedelta(seconds=63.5)
        if end <= max_ts and lo > 0:
            assert (minute, ip) in got, (minute, ip)
        if end > max_ts:
            assert (minute, ip) not in got


def test_live_totals_equal_batch(spark, sf0001, tmp_path):
    messages = traffic.traffic_messages(spark, sf0001)
    source, work = str(tmp_path / "src"), _work(tmp_path)
    middle = messages.selectExpr("percentile_approx(unix_micros(log_ts), 0.5)").first()[0]
    early = messages.where(f"unix_micros(log_ts) < {middle}")
    late = messages.where(f"unix_micros(log_ts) >= {middle}")
    lagging = late.where("topic_partition = 0")  # one partition's consumer falls far behind
    _append(early, source)
    S.traffic_per_minute_live(spark, source, work)
    # after a consumer restart the last minutes before the stop are delivered again
    redelivered = early.where(f"unix_micros(log_ts) >= {middle} - 600000000")
    _append(redelivered.unionByName(late.where("topic_partition <> 0")), source)
    _append(lagging, source)
    S.traffic_per_minute_live(spark, source, work)
    got = sorted(tuple(r) for r in S.read_traffic_live(spark, work).collect())
    assert got == sorted(tuple(r) for r in traffic.traffic_per_minute(spark, sf0001).collect())


def test_live_totals_keep_a_partition_that_lags_many_batches(spark, tmp_path):
    source, work = str(tmp_path / "src"), _work(tmp_path)

    def message(partition, offset, hour):  # made up for the test
        stamp = dt.datetime(2024, 5, 6 + hour // 24, hour % 24, 30)
        return (partition, offset, stamp, f"n\tc\tE\t192.0.2.1\t5\t{stamp:%Y-%m-%d %H:%M:%S}\t")

    schema = "topic_partition int, topic_offset long, log_ts timestamp, line string"
    batches = [[message(0, hour, hour)] for hour in range(0, 40, 8)]
    batches += [[message(1, 0, 1), message(1, 1, 2)], [message(0, 0, 0), message(1, 2, 3)]]  # hours late; a copy
    for rows in batches:
        _append(spark.createDataFrame(rows, schema), source)
        S.traffic_per_minute_live(spark, source, work)
    got = [r["traffic"] for r in S.read_traffic_live(spark, work).collect()]
    assert got == [5] * 8


def test_landing_stream_resumes_without_duplicates(spark, sf0001, tmp_path):
    messages = traffic.traffic_messages(spark, sf0001)
    source, work = str(tmp_path / "src"), _work(tmp_path)
    _append(messages.where("topic_offset % 2 = 0"), source)
    S.topic_landing_stream(spark, source, "traffic_log", work)
    _append(messages, source)  # everything again, copies included
    S.topic_landing_stream(spark, source, "traffic_log", work)
    landed = spark.read.parquet(f"{work}/landing")
    assert landed.count() == messages.select("topic_partition", "topic_offset").distinct().count()


def test_event_stream_reports_late_rows(spark, sf0001, tmp_path):
    from logtide.plans import events

    messages = events.event_messages(spark, sf0001)
    source, work = str(tmp_path / "src"), _work(tmp_path)
    _append(messages, source)
    progress = S.events_per_minute_stream(spark, source, work)
    report = S.read_late_report(spark, work).collect()
    assert sorted(r.batch_id for r in report) == [p["batchId"] for p in progress] and report
    got = S.read_output(spark, work).count()
    assert 0 < got <= events.events_per_minute(spark, sf0001).count()


def test_window_stream_counts_late_rows_and_keeps_unusable_messages(spark, tmp_path):
    source, work = str(tmp_path / "src"), _work(tmp_path)
    bad = topic(spark, ["app\tCN", "app\tCN\tE\t10.0.0.1\tNaN\t2020-06-28 00:10:05\t", None])  # made up for the test
    for ms_list, offset0 in [([1000], 0), ([70000], 1), ([2000, 3000], 2)]:
        _append(_traffic(spark, ms_list, offset0), source)
        _append(bad.selectExpr("topic_partition", "topic_offset + 10 AS topic_offset", "log_ts", "line"), source)
        S.traffic_per_minute_stream(spark, source, work)  # the same three bad messages every time
    assert sum(r.rows_dropped_late for r in S.read_late_report(spark, work).collect()) == 2
    assert sorted(r.reason for r in S.read_rejects(spark, work).collect()) == ["bad_traffic", "null_line", "short"]


def test_window_stream_fail_mode(spark, tmp_path):
    source, work = str(tmp_path / "src"), _work(tmp_path)
    _append(_traffic(spark, [1000, 2000]), source)
    bad = topic(spark, ["app\tCN\tE\t10.0.0.1\tNaN\t2020-06-28 00:10:05\t"])
    _append(bad.selectExpr("topic_partition", "topic_offset + 10 AS topic_offset", "log_ts", "line"), source)
    for _ in range(2):
        with pytest.raises(PySparkException, match="malformed traffic message"):
            S.traffic_per_minute_stream(spark, source, work, on_error="fail")


# Columns of Spark's Kafka source, so a folder can stand in for a broker in this test.
KAFKA_SOURCE = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
    "timestampType int"
)


def test_window_stream_reads_an_open_topic_stream(spark, tmp_path):
    kafka_rows = str(tmp_path / "kafka")
    folder_source = str(tmp_path / "folder")
    for ms_list, offset0 in [([1000, 2000, 30000], 0), ([64000, 5000], 3), ([130000], 5)]:
        messages = _traffic(spark, ms_list, offset0)
        _append(messages, folder_source)
        _append(
            messages.selectExpr(
                "cast(null as binary) AS key", "cast(line as binary) AS value", "'traffic' AS topic",
                "topic_partition AS partition", "topic_offset AS offset", "log_ts AS timestamp",
                "0 AS timestampType",
            ),
            kafka_rows,
        )
    live = from_kafka(spark.readStream.schema(KAFKA_SOURCE).option("maxFilesPerTrigger", 1).parquet(kafka_rows))
    from_topic, from_folder = _work(tmp_path), _work(tmp_path)
    S.traffic_per_minute_stream(spark, live, from_topic)
    S.traffic_per_minute_stream(spark, folder_source, from_folder)
    got = sorted(tuple(r) for r in S.read_output(spark, from_topic).collect())
    assert got == sorted(tuple(r) for r in S.read_output(spark, from_folder).collect())
    # the row at 5 s comes in the batch that brings 64 s; the watermark moves only after it
    assert got == [("2020-06-28 00:10", "10.0.0.1", 4), ("2020-06-28 00:11", "10.0.0.1", 1)]


def test_open_source_must_be_a_stream(spark):
    with pytest.raises(ValueError, match="streaming"):
        S.traffic_per_minute_stream(spark, _traffic(spark, [1000]), "unused")
