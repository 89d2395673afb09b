"""Late-row report against a running maximum computed row by row in arrival order."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from logtide.operators.lateness import mark_late
from logtide.plans import late, traffic
from logtide.sources.topic import distinct_messages
from logtide.streaming.windows import traffic_rows

from .compare import assert_same_rows


def _expected(spark, folder):
    rows = distinct_messages(traffic_rows(traffic.traffic_messages(spark, folder))).toPandas()
    rows = rows.sort_values(["log_ts", "topic_partition", "topic_offset"])
    ts = rows["ts"].values.astype("datetime64[us]").astype(np.int64)
    seen = np.maximum.accumulate(np.concatenate([[np.iinfo(np.int64).min], ts[:-1]]))
    start = ts - (ts % 60_000_000)
    rows["late"] = seen >= start + 60_000_000 + 3_500_000
    rows["minute"] = pd.to_datetime(start, unit="us").strftime("%Y-%m-%d %H:%M")
    grouped = rows[rows["late"]].groupby(["minute", "ip"])["traffic"].agg(["size", "sum"])
    return {k: (int(v["size"]), int(v["sum"])) for k, v in grouped.iterrows()}


def test_late_rows_match_running_maximum(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {(r.minute, r.ip): (r.late_rows, r.late_traffic) for r in late.late_data_stream(spark, folder).collect()}
        expected = _expected(spark, folder)
        assert expected and got == expected


def test_late_and_on_time_add_up_to_batch_totals(spark, sf001):
    report = late.late_data_stream(spark, sf001)
    totals = {(r.minute, r.ip): r.traffic for r in traffic.traffic_per_minute(spark, sf001).collect()}
    for r in report.collect():
        assert r.late_traffic + r.on_time_traffic == totals[(r.minute, r.ip)]


def _random_rows(seed, n=400):
    rng = np.random.default_rng(seed)
    base = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    offsets = {p: 0 for p in range(3)}
    rows = []
    for _ in range(n):
        p = int(rng.integers(0, 3))
        offsets[p] += int(rng.integers(1, 3))
        # few broker times, so many rows tie on log_ts across partitions
        log_ts = base + dt.timedelta(seconds=int(rng.integers(0, 40)))
        # event times on whole seconds and on exact window ends plus the delay
        ts = base + dt.timedelta(seconds=int(rng.integers(-200, 400)), milliseconds=int(rng.choice([0, 500])))
        rows.append((p, offsets[p], log_ts, "10.0.0.%d" % rng.integers(0, 3), int(rng.integers(1, 9)), ts))
    return rows


def _late_by_brute_force(rows, width_us, delay_us):
    def us(t):
        return int(t.timestamp()) * 1_000_000 + t.microsecond

    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    late, seen = {}, None
    for p, o, log_ts, _, _, ts in ordered:
        end = us(ts) - us(ts) % width_us + width_us
        late[(p, o)] = seen is not None and seen >= end + delay_us
        seen = us(ts) if seen is None else max(seen, us(ts))
    return late


@pytest.mark.parametrize("width,width_us", [("60 seconds", 60_000_000), ("10 seconds", 10_000_000)])
@pytest.mark.parametrize("delay_ms", [0, 3500, 10_000, 90_000])
def test_mark_late_against_brute_force(spark, width, width_us, delay_ms):
    schema = "topic_partition int, topic_offset bigint, log_ts timestamp, ip string, traffic bigint, ts timestamp"
    for seed in range(3):
        rows = _random_rows(seed)
        got = {
            (r.topic_partition, r.topic_offset): r.late
            for r in mark_late(spark.createDataFrame(rows, schema), width, delay_ms).collect()
        }
        assert got == _late_by_brute_force(rows, width_us, delay_ms * 1000)


def test_rows_without_event_time_have_no_window(spark):
    schema = "topic_partition int, topic_offset bigint, log_ts timestamp, ip string, traffic bigint, ts timestamp"
    base = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    rows = [
        (0, 1, base, "10.0.0.1", 1, base + dt.timedelta(seconds=70)),
        (0, 2, base + dt.timedelta(seconds=1), "10.0.0.1", 2, None),
        (0, 3, base + dt.timedelta(seconds=2), "10.0.0.1", 3, base),
    ]
    got = {r.topic_offset: r.late for r in mark_late(spark.createDataFrame(rows, schema)).collect()}
    # the row without a time neither shows up nor hides the late row after it
    assert got == {1: False, 3: True}


def test_needed_delays_against_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(late.watermark_delays(spark, folder), folder, late.WATERMARK_DELAYS_SQL) > 0
