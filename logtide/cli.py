"""Command-line entry points: run a job with its parameters and write its result.

    python -m logtide.cli traffic-per-minute --input DIR --output DIR [--level E] [--window "60 seconds"]
    python -m logtide.cli log-sql --input DIR --output DIR --sql "SELECT ip, sum(traffic) FROM traffic GROUP BY ip"
    python -m logtide.cli traffic-landing --input DIR --output DIR
    python -m logtide.cli traffic-stream --source DIR --work DIR [--watermark "3500 milliseconds"]
    python -m logtide.cli traffic-minutes --kafka-servers HOST:9092 --topic TOPIC --work DIR --wait-for 0,1,2
    python -m logtide.cli log-quarantine --source DIR --work DIR
    python -m logtide.cli traffic-stream --kafka-servers HOST:9092 --topic TOPIC --work DIR

Batch jobs read the stored tables under ``--input`` and write Parquet to ``--output``
(replacing it). Loading jobs add to what ``--output`` holds: the landing jobs the messages not
landed yet, ``minute-table`` the totals its input touches, ``traffic-publish`` every record's
line (to a live topic with ``--kafka-servers`` and ``--topic``). Streaming jobs read files arriving under ``--source`` - or, for the topic
jobs, a live topic named by ``--kafka-servers`` and ``--topic`` - and keep their checkpoint
and outputs under ``--work``; rerunning resumes. ``--trigger-seconds 0`` processes what has
arrived and stops, a positive value runs continuously at that interval.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logtide.operators.export import topic_payloads
from logtide.plans import access, delivery, events, export, late, loads, minutes, pairs, quarantine
from logtide.plans import rejects, retention, sessions, spikes, streams, traffic, views, words
from logtide.plans.landing import land_table
from logtide.plans.upsert import upsert_traffic_minutes
from logtide.sinks.topic import publish_folder, publish_kafka
from logtide.sources.topic import kafka_topic

# Jobs whose source is a topic of traffic or event messages, so a live topic can feed them.
TOPIC_JOBS = {"traffic-stream", "traffic-minutes", "events-stream", "traffic-live", "events-live", "event-index-stream",
              "traffic-spikes", "event-sessions"}


def _batch_jobs(args) -> dict:
    return {
        "traffic-per-minute": lambda s: traffic.traffic_per_minute(
            s, args.input, args.level, args.window, args.on_error
        ),
        "traffic-ingest": lambda s: traffic.traffic_ingest(s, args.input, args.on_error),
        "event-ingest": lambda s: events.event_ingest(s, args.input, args.on_error),
        "traffic-per-hour": lambda s: traffic.traffic_per_hour(s, args.input, args.level),
        "traffic-by-level": lambda s: traffic.traffic_per_minute_by_level(s, args.input),
        "traffic-rejects": lambda s: traffic.traffic_rejects(s, args.input),
        "event-rejects": lambda s: events.event_rejects(s, args.input),
        "access-rejects": lambda s: access.access_rejects(s, args.input),
        "traffic-export": lambda s: export.traffic_export(s, args.input),
        "log-sql": lambda s: views.log_views_sql(s, args.input, args.sql or views.VIEW_SUMMARY_SQL),
        "events-per-minute": lambda s: events.events_per_minute(
            s, args.input, args.excluded, args.window, args.on_error
        ),
        "event-documents": lambda s: events.event_index_documents(s, args.input),
        "access-ingest": lambda s: access.access_ingest(s, args.input, args.on_error),
        "access-per-domain-minute": lambda s: access.access_per_domain_minute(s, args.input),
        "delivery-report": lambda s: delivery.topic_delivery_report(s, args.input),
        "reject-summary": lambda s: rejects.reject_summary(s, args.input),
        "word-count": lambda s: words.word_count(s, args.input),
        "word-changelog": lambda s: words.word_changelog(s, args.input),
        "pair-average": lambda s: pairs.pair_average(s, args.input),
        "minute-overview": lambda s: views.log_minute_overview(s, args.input, args.sql or views.MINUTE_OVERVIEW_SQL),
        "traffic-top-ips": lambda s: traffic.traffic_top_ips(s, args.input, args.top, args.level),
        "late-rows": lambda s: late.late_data_stream(s, args.input),
    }


def _publish(spark: SparkSession, args) -> None:
    topic = args.topic or export.DEFAULT_TOPIC
    payloads = topic_payloads(export.traffic_export(spark, args.input), topic)
    if args.kafka_servers:
        publish_kafka(payloads, args.kafka_servers)
    else:
        publish_folder(payloads, args.output)


def _loading_jobs(args) -> dict:
    return {
        "traffic-landing": lambda s: land_table(s, args.input, "traffic_log", args.output),
        "event-landing": lambda s: land_table(s, args.input, "event_log", args.output),
        "minute-table": lambda s: upsert_traffic_minutes(
            traffic.traffic_messages(s, args.input), f"{args.output}/landing", f"{args.output}/table", args.level
        ),
        "traffic-publish": lambda s: _publish(s, args),
        "user-retention": lambda s: retention.add_retention(events.event_messages(s, args.input), args.output, args.excluded),
    }


def _topic_source(spark: SparkSession, args):
    """The live topic named on the command line, else the ``--source`` folder."""
    if not args.kafka_servers:
        return args.source
    return kafka_topic(
        spark,
        args.kafka_servers,
        args.topic,
        starting_offsets=args.starting_offsets,
        max_offsets_per_trigger=args.max_offsets,
    )


def _stream_jobs(args) -> dict:
    trigger = {"processingTime": f"{args.trigger_seconds} seconds"} if args.trigger_seconds else None
    common = {"trigger": trigger, "max_files": args.max_files}

    def topic(s: SparkSession):
        return _topic_source(s, args)

    return {
        "traffic-stream": lambda s: streams.traffic_per_minute_stream(
            s, topic(s), args.work, args.level, args.window, args.watermark, args.on_error, **common
        ),
        "traffic-minutes": lambda s: minutes.traffic_minutes_stream(
            s, topic(s), args.work, args.level, args.window, args.watermark, args.wait_for, args.on_error, **common
        ),
        "log-quarantine": lambda s: quarantine.quarantine_stream(
            s, {log: f"{args.source}/{log}" for log in quarantine.FORMATS}, args.work, **common
        ),
        "access-loads": lambda s: loads.access_file_stream(s, args.source, args.work, **common),
        "events-stream": lambda s: streams.events_per_minute_stream(
            s, topic(s), args.work, args.excluded, args.window, args.watermark, args.on_error, **common
        ),
        "traffic-live": lambda s: streams.traffic_per_minute_live(s, topic(s), args.work, args.level, **common),
        "events-live": lambda s: streams.events_per_minute_live(s, topic(s), args.work, **common),
        "traffic-spikes": lambda s: spikes.traffic_spike_stream(s, topic(s), args.work, args.level, **common),
        "event-sessions": lambda s: sessions.event_session_stream(s, topic(s), args.work, args.excluded, args.gap, **common),
        "event-index-stream": lambda s: streams.event_index_stream(s, topic(s), args.work, **common),
        "word-count-stream": lambda s: streams.word_count_stream(s, args.source, args.work, **common),
        "word-count-complete": lambda s: streams.word_count_complete_stream(s, args.source, args.work, **common),
        "word-changelog-stream": lambda s: streams.word_changelog_stream(s, args.source, args.work, **common),
        "word-totals-stream": lambda s: streams.word_totals_upsert(s, args.source, args.work, **common),
        "pair-average-stream": lambda s: streams.pair_average_stream(s, args.source, args.work, **common),
        "guarded-lines": lambda s: streams.guarded_line_stream(
            s, args.source, args.work, args.forbidden, args.guard_mode, **common
        ),
    }


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logtide", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("--input", help="folder of stored tables (batch jobs)")
    p.add_argument("--output", help="output folder (batch jobs)")
    p.add_argument("--source", help="folder of arriving files (streaming jobs)")
    p.add_argument("--kafka-servers", help="bootstrap servers of a live topic (topic streaming jobs)")
    p.add_argument("--topic", help="topic read with --kafka-servers")
    p.add_argument("--starting-offsets", default="earliest", help="where a new topic query starts")
    p.add_argument("--max-offsets", type=int, default=None, help="messages per micro-batch (topics)")
    p.add_argument("--sql", help="query over the views access, traffic and events (log-sql, minute-overview)")
    p.add_argument("--top", type=int, default=10, help="ranks listed in every hour (traffic-top-ips)")
    p.add_argument(
        "--wait-for", type=lambda text: [int(p) for p in text.split(",")],
        help="topic partitions that must pass a window before it closes, as 0,1,2 (traffic-minutes)",
    )
    p.add_argument("--work", help="checkpoint and output folder (streaming jobs)")
    p.add_argument("--level", default="E")
    p.add_argument("--excluded", default="c")
    p.add_argument("--window", default="60 seconds")
    p.add_argument("--gap", default="30 minutes", help="longest pause within a session (event-sessions)")
    p.add_argument("--watermark", default="3500 milliseconds")
    p.add_argument("--trigger-seconds", type=int, default=0)
    p.add_argument("--max-files", type=int, default=None)
    p.add_argument("--forbidden", default="a")
    p.add_argument("--guard-mode", default="fail", choices=["fail", "quarantine"])
    p.add_argument("--on-error", default="reject", choices=["reject", "fail"])
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logtide-{args.job}").getOrCreate()
    batch, loading, stream = _batch_jobs(args), _loading_jobs(args), _stream_jobs(args)
    if args.job in batch:
        batch[args.job](spark).write.mode("overwrite").parquet(args.output)
    elif args.job in loading:
        loading[args.job](spark)
    elif args.job in stream:
        if args.kafka_servers and (args.job not in TOPIC_JOBS or not args.topic):
            raise SystemExit(f"--kafka-servers needs --topic and one of {sorted(TOPIC_JOBS)}")
        stream[args.job](spark)
    else:
        raise SystemExit(f"unknown job {args.job}; choose from {sorted(batch | loading | stream)}")


if __name__ == "__main__":
    main()
