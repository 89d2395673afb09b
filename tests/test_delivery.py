"""Topic delivery report: copies, producer retries and gaps."""

from __future__ import annotations

import random

from logtide.operators.delivery import delivery_report
from logtide.plans import delivery
from logtide.sources.schemas import TOPIC_MESSAGE

from .compare import assert_same_rows
from .helpers import BASE, topic


def test_small_topic(spark):
    # made-up deliveries: offsets 0..4, offset 2 retried at 3, offsets 0 and 1 delivered twice, 5 missing
    messages = topic(spark, ["x", "y", "z", "z", "w", "skip", "v"]).where("topic_offset <> 5")
    messages = messages.unionByName(messages.where("topic_offset < 2"))
    row = delivery_report(messages).first()
    assert (row.deliveries, row.messages, row.redelivered, row.producer_retries) == (8, 6, 2, 1)
    assert (row.first_offset, row.last_offset, row.missing_offsets) == (0, 6, 1)


def test_against_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(
            delivery.topic_delivery_report(spark, folder), folder, delivery.TOPIC_DELIVERY_REPORT_SQL
        ) > 0


def test_null_lines_and_the_largest_offset(spark):
    # made-up deliveries: two null lines in a row count as a retry; the largest possible offset
    # has no successor and must not overflow
    last = 9223372036854775807
    rows = [(0, 10, BASE, None), (0, 11, BASE, None), (0, 12, BASE, "a"), (1, last - 1, BASE, "b"), (1, last, BASE, "b")]
    report = {r.topic_partition: r for r in delivery_report(spark.createDataFrame(rows, TOPIC_MESSAGE)).collect()}
    assert (report[0].messages, report[0].producer_retries, report[0].missing_offsets) == (3, 1, 0)
    assert (report[1].messages, report[1].producer_retries, report[1].last_offset) == (2, 1, last)


def test_one_scan_and_no_join(spark, sf001):
    plan = delivery.topic_delivery_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
    assert "Join" not in plan and "SortAggregate" not in plan


def _brute_force_report(rows):
    by_partition = {}
    for p, o, _, line in rows:
        by_partition.setdefault(p, []).append((o, line))
    report = {}
    for p, deliveries in by_partition.items():
        messages = dict(deliveries)
        offsets = sorted(messages)
        retries = sum(1 for o in offsets if o - 1 in messages and messages[o - 1] == messages[o])
        report[p] = (
            len(deliveries),
            len(messages),
            len(deliveries) - len(messages),
            retries,
            offsets[0],
            offsets[-1],
            offsets[-1] - offsets[0] + 1 - len(messages),
        )
    return report


def test_random_topics_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for p in range(4):
        offset = rng.randrange(0, 50)
        for _ in range(rng.randrange(1, 60)):
            offset += rng.choice([1, 1, 1, 2, 5])  # some offsets missing
            line = rng.choice([None, "", "x", "y", f"m{offset}"])
            rows.append((p, offset, BASE, line))
            if rng.random() < 0.3:  # producer retry: same line at the next offset
                offset += 1
                rows.append((p, offset, BASE, line))
            if rng.random() < 0.2:  # consumer restart: the same message delivered again
                rows.append(rows[-1])
    got = {
        r.topic_partition: (
            r.deliveries, r.messages, r.redelivered, r.producer_retries,
            r.first_offset, r.last_offset, r.missing_offsets,
        )
        for r in delivery_report(spark.createDataFrame(rows, TOPIC_MESSAGE)).collect()
    }
    assert got == _brute_force_report(rows)
