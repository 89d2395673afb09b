"""Caller SQL over the parsed log views, batch and streaming."""

from __future__ import annotations

from logtide.plans import access, traffic, views

from .compare import assert_same_rows


def test_batch_views(spark, sf001):
    counts = {r.view: r.rows for r in views.log_views_sql(spark, sf001).collect()}
    assert counts == {
        "access": access.access_ingest(spark, sf001).count(),
        "traffic": traffic.traffic_ingest(spark, sf001).count(),
        "events": views.parsed_logs(
            access.access_lines(spark, sf001),
            traffic.traffic_messages(spark, sf001),
            views.read_table(spark, sf001, "event_log"),
        )["events"].count(),
    }
    joined = views.log_views_sql(
        spark, sf001, "SELECT level, count(*) AS n FROM traffic WHERE ts IS NOT NULL GROUP BY level"
    )
    assert joined.count() > 0


def test_streaming_views(spark, sf0001, tmp_path):
    root = tmp_path / "incoming"
    for table in ("access_log", "traffic_log", "event_log"):
        views.read_table(spark, sf0001, table).write.parquet(str(root / table))
    views.register_log_views(spark, str(root), streaming=True)
    query = (
        spark.sql("SELECT ip, sum(traffic) AS traffic FROM traffic WHERE level = 'E' GROUP BY ip")
        .writeStream.outputMode("complete")
        .format("memory")
        .queryName("view_probe")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = {r.ip: r.traffic for r in spark.sql("SELECT * FROM view_probe").collect()}
    rows = traffic.level_rows(traffic.traffic_messages(spark, sf0001))
    want = {r.ip: r["sum(traffic)"] for r in rows.groupBy("ip").sum("traffic").collect()}
    assert got == want


def test_minute_overview_against_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(views.log_minute_overview(spark, folder), folder, views.LOG_MINUTE_OVERVIEW_SQL) > 0


def test_no_log_multiplies_another(spark, sf001):
    total = views.log_minute_overview(spark, sf001).groupBy().sum().first()
    assert total["sum(traffic)"] == traffic.traffic_per_minute(spark, sf001).groupBy().sum().first()[0]
