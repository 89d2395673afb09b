"""Plan shape of the batch jobs: no Python evaluation, pruned scans, bounded exchanges."""

from __future__ import annotations

import pytest

from logtide.plans import access, events, late, pairs, rejects, traffic, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    traffic.traffic_ingest,
    traffic.traffic_rejects,
    traffic.traffic_per_minute,
    traffic.traffic_per_hour,
    traffic.traffic_per_minute_by_level,
    traffic.window_apply,
    events.events_per_minute,
    events.event_index_documents,
    access.access_ingest,
    access.access_sql,
    rejects.reject_summary,
    words.word_count,
    words.word_changelog,
    pairs.pair_average,
    late.late_data_stream,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_batch_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_flagship_reads_three_columns_and_shuffles_twice(spark, sf001):
    df = traffic.traffic_per_minute(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<topic_partition:int,topic_offset:bigint,line:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortAggregate" not in plan
    assert "SinglePartition" not in plan


def test_hot_keys_are_not_ranked_in_one_window(spark, sf001):
    # ranking windows are partitioned by (key, block), never by the key alone
    plan = _plan(pairs.pair_average(spark, sf001))
    assert "Window [row_number()" in plan
    assert "SinglePartition" not in plan
    plan = _plan(words.word_changelog(spark, sf001))
    assert "SinglePartition" not in plan


def test_event_counts_are_hash_aggregated_with_two_exchanges(spark, sf001):
    plan = _plan(events.events_per_minute(spark, sf001))
    assert "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_window_lists_collapse_copies_without_a_dedup_shuffle(spark, sf001):
    # copies are removed inside the per-window collect, so the lists need one exchange only
    plan = _plan(traffic.window_apply(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan


def test_lateness_uses_hash_minima_and_linear_windows(spark, sf001):
    # windows run over one row per event-time bucket only, raw rows are never ordered, and no
    # frame shrinks towards an unbounded end (Spark recomputes such a frame for every row)
    plan = _plan(late.late_data_stream(spark, sf001))
    assert "SortAggregate" not in plan
    assert plan.count("Window [") == 2
    assert "RangeFrame" in plan
    assert "unboundedfollowing" not in plan.lower()


def test_pairs_rank_every_row_once(spark, sf001):
    # whole pairs and block-cut halves meet in one aggregate, so the ranking is not repeated
    plan = _plan(pairs.pair_average(spark, sf001))
    assert plan.count("Window [row_number()") == 1
    assert plan.count("FileScan") == 2
