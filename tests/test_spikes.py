"""Traffic alerts, against a plain statement over the final totals."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from logtide.plans import spikes
from logtide.sources.schemas import TOPIC_MESSAGE

from .helpers import BASE


def _totals(spark, rows):
    data = [(f"{BASE + dt.timedelta(minutes=minute):%Y-%m-%d %H:%M}", ip, traffic) for minute, ip, traffic in rows]
    return spark.createDataFrame(data, "minute string, ip string, traffic long")


def _plain(totals, history, least, times):
    out = []
    for (ip, minute), traffic in totals.items():
        before = [t for (other, m), t in totals.items() if other == ip and minute - history <= m < minute]
        if len(before) >= least and traffic > 0 and traffic * len(before) > times * sum(before):
            out.append((f"{BASE + dt.timedelta(minutes=minute):%Y-%m-%d %H:%M}", ip, traffic, sum(before) / len(before)))
    return sorted(out)


def test_exactly_ten_times_is_no_spike(spark):
    steady = [(minute, "a", 10) for minute in range(5)]
    assert spikes.find_spikes(_totals(spark, [*steady, (5, "a", 100)])).collect() == []
    assert [r.average for r in spikes.find_spikes(_totals(spark, [*steady, (5, "a", 101)])).collect()] == [10.0]
    # four totals are too few, and those of another IP or of more than a day ago take no part
    assert spikes.find_spikes(_totals(spark, [*steady[:4], (4, "b", 1), (5, "a", 999)])).collect() == []
    assert spikes.find_spikes(_totals(spark, [*steady, (1441, "a", 999)])).collect() == []
    assert spikes.find_spikes(_totals(spark, [*steady, (1440, "a", 999)])).count() == 1


def test_sums_beyond_64_bits(spark):
    most = 2**63 - 1
    rows = [(minute, "a", most) for minute in range(6)] + [(minute, "b", -most) for minute in range(5)] + [(5, "b", 1)]
    assert [r.ip for r in spikes.find_spikes(_totals(spark, rows)).collect()] == ["b"]


def test_alerts_follow_late_rows(spark, tmp_path):
    """Random small messages, many of them late, in several runs on one checkpoint."""
    rng = random.Random(8)
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    options = {"history": 12, "least": 3, "times": 2}
    rows = [(max(0, i // 3 + rng.choice([0, 0, -15])), rng.choice("aab"), rng.choice([1, 2, 3, 40, -5])) for i in range(120)]
    totals, seen = defaultdict(int), set()
    for start in (0, 30, 50, 90):
        batch = range(max(0, start - 5), min(120, start + 30))  # some are delivered again
        data = [
            (0, i, BASE, f"app\tCN\tE\t{ip}\t{traffic}\t{BASE + dt.timedelta(minutes=minute):%Y-%m-%d %H:%M:%S}\t")
            for i in batch for minute, ip, traffic in [rows[i]]
        ]
        spark.createDataFrame(data, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(source)
        spikes.traffic_spike_stream(spark, source, work, **options)
        for i in set(batch) - seen:
            totals[rows[i][1], rows[i][0]] += rows[i][2]
        seen |= set(batch)
        want = _plain(totals, **options)
        assert sorted(map(tuple, spikes.read_spikes(spark, work).collect())) == want
    assert want
