"""Landing and the keyed minute table: reruns and replays change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtide.plans import traffic
from logtide.plans.upsert import read_traffic_minutes, upsert_traffic_minutes
from logtide.sinks.landing import land, new_messages, read_landed


def test_landing_drops_copies_and_landed_messages(spark, sf001, tmp_path):
    messages = traffic.traffic_messages(spark, sf001)
    path = str(tmp_path / "landing")
    first = messages.where(F.col("topic_offset") % 2 == 0)
    land(first, path)
    land(messages, path)
    land(messages, path)
    landed = read_landed(spark, path)
    assert landed.count() == messages.select("topic_partition", "topic_offset").distinct().count()
    assert sorted(landed.collect()) == sorted(messages.distinct().collect())


def test_minute_table_equals_batch_totals(spark, sf001, tmp_path):
    messages = traffic.traffic_messages(spark, sf001)
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    early = messages.where(F.col("topic_offset") % 3 == 0)
    for part in (early, messages, early, messages):
        upsert_traffic_minutes(part, landing, table)
    got = sorted(read_traffic_minutes(spark, table).collect())
    assert got == sorted(traffic.traffic_per_minute(spark, sf001).collect())


def test_landed_history_is_pruned_to_the_input_ranges(spark, sf001, tmp_path):
    messages = traffic.traffic_messages(spark, sf001)
    path = str(tmp_path / "landing")
    middle = messages.selectExpr("percentile_approx(topic_offset, 0.5)").first()[0]
    land(messages.where(F.col("topic_offset") < middle), path)
    later = messages.where(F.col("topic_offset") >= middle - 10)
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        fresh = new_messages(later, path)
        assert sorted(fresh.collect()) == sorted(
            later.where(F.col("topic_offset") >= middle).distinct().collect()
        )
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    # the landed scan (the only partitioned one) prunes partition folders and hands the offset
    # ranges to Parquet
    scans = [line for line in plan.splitlines() if "PartitionFilters: [topic_partition" in line]
    assert scans and all("LessThanOrEqual(topic_offset" in line for line in scans)
