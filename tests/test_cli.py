"""The command line runs a batch job with its parameters and writes its result."""

from __future__ import annotations

import pytest

from logtide import cli
from logtide.plans import access, events, export, minutes, quarantine, retention, sessions, spikes, traffic
from logtide.plans.upsert import read_traffic_minutes
from logtide.sinks.landing import read_landed
from logtide.sources.tables import read_table


def test_batch_job_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["traffic-per-minute", "--input", sf0001, "--output", out, "--level", "E", "--window", "60 seconds"])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in traffic.traffic_per_minute(spark, sf0001).collect())


def test_topic_options_only_for_topic_jobs():
    with pytest.raises(SystemExit, match="--topic"):
        cli.main(["traffic-stream", "--kafka-servers", "broker:9092", "--work", "unused"])
    with pytest.raises(SystemExit, match="--topic"):
        cli.main(["pair-average-stream", "--kafka-servers", "broker:9092", "--topic", "t", "--work", "unused"])


def test_domain_minutes_from_the_command_line(spark, sf0001, tmp_path):
    out = str(tmp_path / "domains")
    cli.main(["access-per-domain-minute", "--input", sf0001, "--output", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in access.access_per_domain_minute(spark, sf0001).collect())


def test_loading_jobs_add_to_their_output(spark, sf0001, tmp_path):
    landed, minutes, lines = (str(tmp_path / name) for name in ("landed", "minutes", "lines"))
    for _ in range(2):  # a second run lands and counts nothing again, but publishes again
        cli.main(["event-landing", "--input", sf0001, "--output", landed])
        cli.main(["minute-table", "--input", sf0001, "--output", minutes])
        cli.main(["traffic-publish", "--input", sf0001, "--output", lines, "--topic", "records"])
    assert sorted(read_landed(spark, landed).collect()) == sorted(events.event_messages(spark, sf0001).distinct().collect())
    got = sorted(tuple(r) for r in read_traffic_minutes(spark, f"{minutes}/table").collect())
    assert got == sorted(tuple(r) for r in traffic.traffic_per_minute(spark, sf0001).collect())
    published = spark.read.parquet(lines)
    assert published.count() == 2 * export.traffic_export(spark, sf0001).count()
    assert [r["topic"] for r in published.select("topic").distinct().collect()] == ["records"]


@pytest.mark.parametrize("job,expected", [
    ("event-rejects", events.event_rejects), ("access-rejects", access.access_rejects),
    ("traffic-export", export.traffic_export),
])
def test_stored_result_equals_the_job(spark, sf0001, tmp_path, job, expected):
    out = str(tmp_path / "out")
    cli.main([job, "--input", sf0001, "--output", out])
    assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, expected(spark, sf0001).collect()))


def test_sql_over_the_log_views(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["log-sql", "--input", sf0001, "--output", out, "--sql", "SELECT count(*) AS n FROM traffic"])
    assert spark.read.parquet(out).first()["n"] == traffic.traffic_ingest(spark, sf0001).count()


def test_streams_over_all_logs_from_the_command_line(spark, sf0001, tmp_path):
    source, work = tmp_path / "in", str(tmp_path / "work")
    for log in quarantine.FORMATS:
        read_table(spark, sf0001, log).write.parquet(str(source / log))
    for _ in range(2):
        cli.main(["log-quarantine", "--source", str(source), "--work", work])
    want = sum(job(spark, sf0001).count() for job in (traffic.traffic_rejects, events.event_rejects, access.access_rejects))
    assert quarantine.read_quarantine(spark, work).count() == want
    partitions = traffic.level_filter(spark, sf0001).select("topic_partition").distinct().collect()
    awaited = ",".join(str(r.topic_partition) for r in partitions)
    cli.main(["traffic-minutes", "--source", str(source / "traffic_log"), "--work", f"{work}/minutes", "--wait-for", awaited])
    assert minutes.read_closed_minutes(spark, f"{work}/minutes").count() > 0


def test_results_that_late_messages_correct_from_the_command_line(spark, sf0001, tmp_path):
    work = str(tmp_path)
    for log in ("event_log", "traffic_log"):
        read_table(spark, sf0001, log).write.parquet(f"{work}/{log}")
    for _ in range(2):  # the second run finds nothing new
        cli.main(["user-retention", "--input", sf0001, "--output", f"{work}/retention"])
        cli.main(["event-sessions", "--source", f"{work}/event_log", "--work", f"{work}/sessions", "--gap", "1 hour"])
        cli.main(["traffic-spikes", "--source", f"{work}/traffic_log", "--work", f"{work}/spikes"])
    want = sorted(map(tuple, retention.user_retention(spark, sf0001).collect()))
    assert sorted(map(tuple, retention.read_retention(spark, f"{work}/retention").collect())) == want
    counted = sessions.read_sessions(spark, f"{work}/sessions").agg({"events": "sum"}).first()[0]
    assert counted == events.exclusion_filter(spark, sf0001).where("ts IS NOT NULL").count()
    assert spikes.read_spikes(spark, f"{work}/spikes").columns == ["minute", "ip", "traffic", "average"]


def test_overview_from_the_command_line(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    cli.main(["minute-overview", "--input", sf0001, "--output", out])
    assert spark.read.parquet(out).columns == ["minute", "traffic", "events", "requests"]
