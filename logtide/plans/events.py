"""Event-topic jobs: ingest, quarantine, exclusion filter, per-minute counts and index documents.

Per-minute counts are labelled with the event time of the window's last-arriving row, the
greatest ``(log_ts, topic_partition, topic_offset)``, found with ``max_by`` inside the same
partial/final aggregate as the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.time import SECOND_FORMAT, time_text
from logtide.operators import events as E
from logtide.operators.documents import DEFAULT_INDEX, index_documents
from logtide.operators.windows import window_count_last
from logtide.session import fresh_dir, qualified
from logtide.sinks.index import ERROR_SCHEMA, EVENT_MAPPING, FolderTransport, index_batch, read_errors, read_folder_index
from logtide.sources.tables import read_table
from logtide.sources.topic import MESSAGE_KEY, distinct_messages

EXCLUSION_COLUMNS = ["topic_partition", "topic_offset", "log_ts", "en", "str", "ts"]


def event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event topic, with copies of re-delivered messages still in it."""
    return read_table(spark, folder, "event_log")


# ---------------------------------------------------------------- DataFrame -> DataFrame


def ingest_rows(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Typed rows of well-formed event messages, one per message."""
    parsed = E.parse_event_lines(messages)
    rows = E.ingest(parsed, on_error).select(*MESSAGE_KEY, "log_ts", *E.TYPED_COLUMNS)
    return distinct_messages(rows)


def reject_rows(messages: DataFrame) -> DataFrame:
    """Malformed event messages with one reason each, one row per message."""
    parsed = E.parse_event_lines(messages.select(*MESSAGE_KEY, "line"))
    return distinct_messages(E.rejects(parsed))


def kept_rows(messages: DataFrame, excluded: str = "c", on_error: str = "reject") -> DataFrame:
    """Well-formed rows whose category is not ``excluded``, with arrival columns and ``ts``."""
    parsed = E.parse_event_lines(messages)
    rows = E.exclude_value(E.ingest(parsed, on_error), excluded)
    return rows.select(*EXCLUSION_COLUMNS)


def per_window_counts(kept: DataFrame, width: str = "60 seconds") -> DataFrame:
    """``window_start, time, str, sum``: messages per category and window, last-arrival label.

    ``kept`` may still hold re-delivered copies; they are removed inside the count.
    """
    counts = window_count_last(kept, ["str"], width=width)
    return counts.select(
        F.col("window.start").alias("window_start"),
        time_text(F.col("last_ts"), SECOND_FORMAT).alias("time"),
        "str",
        F.col("count").alias("sum"),
    )


# ---------------------------------------------------------------- (spark, folder) entry points


def event_ingest(spark: SparkSession, folder: str, on_error: str = "reject") -> DataFrame:
    """Typed event rows, well-formed messages only (malformed ones are quarantined, or fail the
    run with ``on_error="fail"``)."""
    return ingest_rows(event_messages(spark, folder), on_error)


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined event messages with one reason each."""
    return reject_rows(event_messages(spark, folder))


def exclusion_filter(spark: SparkSession, folder: str, excluded: str = "c") -> DataFrame:
    """Event rows whose category is not exactly ``excluded``."""
    return distinct_messages(kept_rows(event_messages(spark, folder), excluded))


def events_per_minute(
    spark: SparkSession,
    folder: str,
    excluded: str = "c",
    width: str = "60 seconds",
    on_error: str = "reject",
) -> DataFrame:
    """Events per category per one-minute window, labelled with the last arrival's time."""
    kept = kept_rows(event_messages(spark, folder), excluded, on_error)
    return per_window_counts(kept, width).select("time", "str", "sum")


def event_index_documents(
    spark: SparkSession, folder: str, index: str = DEFAULT_INDEX
) -> DataFrame:
    """The per-minute event counts as search-index documents with stable ids."""
    return index_documents(per_window_counts(kept_rows(event_messages(spark, folder))), index)


def indexed_event_documents(spark: SparkSession, folder: str, target: str | None = None, version: int = 0) -> DataFrame:
    """Write the per-minute event documents to an index in bulk; returns what the index then holds.

    Without a live index that is a folder, ``target`` or a new one under the shared checkpoint area. A
    later run with a higher ``version`` replaces the documents of the same windows.
    """
    work = target or fresh_dir(spark, "event-documents")
    transport = FolderTransport(qualified(spark, f"{work}/index"), EVENT_MAPPING)
    index_batch(event_index_documents(spark, folder), transport, f"{work}/errors", f"run-{version}", version=version)
    return read_folder_index(spark, f"{work}/index")


def index_write_errors(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Bulk-index the per-minute event documents and report the items the index refused.

    Without a live index the documents go to a folder index under the shared checkpoint area,
    which refuses documents that do not fit the event mapping, as a strict index would.
    """
    work = target or fresh_dir(spark, "event-index")
    documents = event_index_documents(spark, folder)
    index_batch(documents, FolderTransport(qualified(spark, f"{work}/index"), EVENT_MAPPING), f"{work}/errors", "run-0")
    return read_errors(spark, f"{work}/errors")


def index_minute_counts(
    counts: DataFrame, transport, work: str, version: int, index: str = DEFAULT_INDEX, wait_s: float = 0.5
) -> DataFrame:
    """Index per-minute event counts; returns each one with its ``outcome`` and ``error_status``.

    Documents that the index refuses for load are sent again until it takes them; those it refuses for
    good are stored under ``work/errors`` and reported as ``refused`` with their status. ``version`` grows from
    run to run: a document's newest count replaces older ones.
    """
    documents = index_documents(counts, index)
    index_batch(documents, transport, f"{work}/errors", f"run-{version}", version=version, wait_s=wait_s)
    spark = counts.sparkSession
    refused = spark.read.schema(ERROR_SCHEMA).parquet(f"{work}/errors/run-{version}").groupBy("doc_id").agg(
        F.min("status").alias("error_status")
    )
    fields = F.from_json("document", "time string, str string, sum long")
    return documents.join(refused, "doc_id", "left").select(fields.alias("d"), "error_status").select(
        "d.time", "d.str", "d.sum", F.when(F.col("error_status").isNull(), "indexed").otherwise("refused").alias("outcome"), "error_status"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same results stated independently in DuckDB SQL over the raw tables, used by the tests.

EVENT_PARSED_SQL = r"""
WITH m AS (SELECT DISTINCT * FROM event_log),
s AS (
  SELECT topic_partition, topic_offset, log_ts, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM m),
p AS (
  SELECT *, len(f) AS n, f[1] AS name, f[2] AS en, f[3] AS str,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS time_ms
  FROM s),
r AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null_line'
                 WHEN n < 4 THEN 'short'
                 WHEN time_ms IS NULL THEN 'bad_time' END AS reason
  FROM p)
"""

EVENT_LANDING_SQL = "SELECT DISTINCT topic_partition, topic_offset, log_ts, line FROM event_log"

EVENT_INGEST_SQL = EVENT_PARSED_SQL + """
SELECT topic_partition, topic_offset, log_ts, name, en, str, time_ms, epoch_ms(time_ms) AS ts
FROM r WHERE reason IS NULL
"""

EXCLUSION_FILTER_SQL = EVENT_PARSED_SQL + """
SELECT topic_partition, topic_offset, log_ts, en, str, epoch_ms(time_ms) AS ts
FROM r WHERE reason IS NULL AND str <> 'c'
"""

EVENT_REJECTS_SQL = EVENT_PARSED_SQL + """
SELECT topic_partition, topic_offset, line, reason FROM r WHERE reason IS NOT NULL
"""

EVENTS_PER_MINUTE_SQL = EVENT_PARSED_SQL + """
, k AS (SELECT *, epoch_ms(time_ms) AS ts FROM r WHERE reason IS NULL AND str <> 'c')
SELECT strftime(arg_max(ts, (log_ts, topic_partition, topic_offset)), '%Y-%m-%d %H:%M:%S') AS "time",
       str, count(*) AS "sum"
FROM k GROUP BY date_trunc('minute', ts), str
"""
