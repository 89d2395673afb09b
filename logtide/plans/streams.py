"""Streaming jobs: arriving files or a live topic in, durable sinks out, resumable from a checkpoint.

Every job reads ``source`` as a stream: a folder that receives Parquet files of one raw table
(oldest file first), or an open streaming DataFrame with that table's columns - for the topic
jobs a live Kafka topic from ``logtide.sources.topic.kafka_topic``. It keeps its checkpoint
under ``work/checkpoint`` and writes under ``work``; running it again on the same ``work``
folder resumes where the last run stopped, with offsets, state and watermark intact. The
``read_*`` functions return a job's result as a batch DataFrame.

``trigger`` defaults to ``availableNow`` (process what has arrived, then stop); a service
passes ``{"processingTime": "5 seconds"}``, which also checkpoints every five seconds.
``max_files`` bounds a micro-batch, and with it the memory of the per-key state functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtide.functions.time import SECOND_FORMAT, time_text
from logtide.operators.documents import DEFAULT_INDEX, index_documents
from logtide.operators.export import topic_payloads, traffic_lines
from logtide.operators.guard import fail_on
from logtide.operators.words import tokenize
from logtide.plans.access import ingest_rows as access_rows
from logtide.plans.words import WORD_COUNT_QUERY, WORD_COUNT_VIEW
from logtide.session import list_names, qualified
from logtide.sinks.landing import land
from logtide.sinks.index import EVENT_MAPPING, FolderTransport, index_batch, read_errors, read_folder_index
from logtide.operators import events as E
from logtide.operators import pairs as P
from logtide.operators import traffic as T
from logtide.operators import words as W
from logtide.sinks.upsert import compact, upsert
from logtide.sinks.upsert import read_table as read_upserted
from logtide.sources.lines import line_stream as line_stream_source
from logtide.sources.tables import read_table_stream
from logtide.sources.topic import distinct_messages
from logtide.streaming import live, state, windows
from logtide.streaming.runner import (
    batch_log_writer,
    dropped_by_watermark,
    latest_per_key,
    run_append,
    run_batches,
    run_with_rejects,
)

# The SQL of the continuous access-log query, over the stream view ``access``.
ACCESS_STREAM_VIEW = "access"
ACCESS_STREAM_QUERY = "select * from access"


def _paths(work: str) -> tuple[str, str]:
    return f"{work}/out", f"{work}/checkpoint"


def read_output(spark: SparkSession, work: str) -> DataFrame:
    """The output of a job (append-only; batch-id folders are read as one table)."""
    out = spark.read.parquet(f"{work}/out")
    return out.drop("batch_id") if "batch_id" in out.columns else out


# ---------------------------------------------------------------- windows over topics


def traffic_per_minute_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    level: str = "E",
    width: str = "60 seconds",
    delay: str = windows.DEFAULT_DELAY,
    on_error: str = "reject",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Closed minute windows of level traffic per IP, each written once; returns progress.

    Messages without a usable row go to ``work/rejects`` with a reason (``read_rejects``), and
    the rows dropped as late are counted per micro-batch while the job runs (``read_late_report``).
    ``on_error="fail"`` fails the run at the micro-batch holding the first malformed message
    (and every restart fails there again, since the message is replayed).
    """
    messages = read_table_stream(spark, source, "traffic_log", max_files)
    sums = windows.traffic_per_minute(messages, level, width, delay, on_error)
    rejects = T.rejects(T.parse_traffic_lines(messages)) if on_error == "reject" else None
    return run_with_rejects(sums, rejects, work, trigger, _late_reporter(spark, work))


def _late_reporter(spark: SparkSession, work: str) -> Callable[[list[dict]], None]:
    """Stores the rows dropped as late of each reported micro-batch, replacing an older count."""

    def store(progress: list[dict]) -> None:
        counts = [(p["batchId"], dropped_by_watermark([p])) for p in progress]
        (
            spark.createDataFrame(counts, "batch_id long, rows_dropped_late long")
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(f"{work}/late_report")
        )

    return store


def read_late_report(spark: SparkSession, work: str) -> DataFrame:
    """``batch_id, rows_dropped_late`` of every micro-batch of a windowed stream."""
    return spark.read.schema("rows_dropped_late long, batch_id long").parquet(f"{work}/late_report").select(
        "batch_id", "rows_dropped_late"
    )


def read_rejects(spark: SparkSession, work: str) -> DataFrame:
    """The messages a windowed stream could not use, with one reason each; copies collapse."""
    return distinct_messages(spark.read.parquet(f"{work}/rejects"))


def events_per_minute_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    excluded: str = "c",
    width: str = "60 seconds",
    delay: str = windows.DEFAULT_DELAY,
    on_error: str = "reject",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Closed minute windows of event counts per category, each written once.

    Malformed messages and late rows are kept track of as in ``traffic_per_minute_stream``.
    """
    messages = read_table_stream(spark, source, "event_log", max_files)
    counts = windows.events_per_minute(messages, excluded, width, delay, on_error)
    rejects = E.rejects(E.parse_event_lines(messages)) if on_error == "reject" else None
    return run_with_rejects(counts, rejects, work, trigger, _late_reporter(spark, work))


def event_index_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    transport=None,
    index: str = DEFAULT_INDEX,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Index each closed window's event count as a document with a stable id.

    Each micro-batch is one bulk write; refused items go to ``work/errors``. A replayed batch
    rewrites the same ids. Without a transport the index is the folder ``work/index``.
    """
    messages = read_table_stream(spark, source, "event_log", max_files)
    counts = windows.events_per_minute(messages)
    sink = transport or FolderTransport(qualified(spark, f"{work}/index"), EVENT_MAPPING)

    def write(batch: DataFrame, batch_id: int) -> None:
        index_batch(index_documents(batch, index), sink, f"{work}/errors", f"batch-{batch_id}", version=batch_id)

    return run_batches(counts, write, f"{work}/checkpoint", "append", trigger)


def read_index(spark: SparkSession, work: str) -> DataFrame:
    """Documents of the folder index written by ``event_index_stream``."""
    return read_folder_index(spark, f"{work}/index")


def read_index_errors(spark: SparkSession, work: str) -> DataFrame:
    """Items the index refused during ``event_index_stream``."""
    return read_errors(spark, f"{work}/errors")


def traffic_per_minute_live(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    level: str = "E",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Updated per-minute IP totals each micro-batch; late rows update their window."""
    messages = read_table_stream(spark, source, "traffic_log", max_files)
    write = live.totals_writer(
        spark, work, lambda rows: live.traffic_totals(rows, level), live.add_traffic, live.TRAFFIC_KEYS, live.TRAFFIC_TOTALS
    )
    return run_batches(messages, write, f"{work}/checkpoint", "append", trigger)


def read_traffic_live(spark: SparkSession, work: str) -> DataFrame:
    """The current total of every window."""
    table = read_upserted(spark, f"{work}/totals", live.TRAFFIC_KEYS, schema=live.TRAFFIC_TOTALS)
    return table.select("minute", "ip", "traffic")


def events_per_minute_live(
    spark: SparkSession, source: str | DataFrame, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """Updated per-minute category counts and labels each micro-batch."""
    messages = read_table_stream(spark, source, "event_log", max_files)
    write = live.totals_writer(spark, work, live.event_totals, live.add_events, live.EVENT_KEYS, live.EVENT_TOTALS)
    return run_batches(messages, write, f"{work}/checkpoint", "append", trigger)


def read_events_live(spark: SparkSession, work: str) -> DataFrame:
    """The current count and label of every (category, window)."""
    table = read_upserted(spark, f"{work}/totals", live.EVENT_KEYS, schema=live.EVENT_TOTALS)
    return table.select(time_text(F.col("last_ts"), SECOND_FORMAT).alias("time"), "str", "sum")


def topic_landing_stream(
    spark: SparkSession,
    source: str | DataFrame,
    table: str,
    work: str,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Land a topic stream into the raw table ``work/landing``, one row per message.

    The stream's checkpoint records the consumed offsets, so a restart resumes after them; each
    micro-batch drops messages already landed (re-deliveries) before appending. With a Kafka
    source, its ``startingOffsets`` sets where a new landing starts.
    """
    messages = read_table_stream(spark, source, table, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        # the landing check reads the batch twice: its offset ranges, then its messages
        batch = batch.persist()
        land(batch, f"{work}/landing")
        batch.unpersist()

    return run_batches(messages, write, f"{work}/checkpoint", "append", trigger)


# ---------------------------------------------------------------- words


def _token_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None) -> DataFrame:
    return tokenize(read_table_stream(spark, source, "socket_lines", max_files))


def word_count_stream(
    spark: SparkSession, source: str | DataFrame, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """Continuous SQL word count over the token view ``wc``; updated totals per batch."""
    _token_stream(spark, source, max_files).createOrReplaceTempView(WORD_COUNT_VIEW)
    totals = spark.sql(WORD_COUNT_QUERY).selectExpr("word", "cast(total as bigint) as total")
    out, checkpoint = _paths(work)
    return run_batches(totals, batch_log_writer(out), checkpoint, "update", trigger)


def read_word_counts(spark: SparkSession, work: str) -> DataFrame:
    """Last emitted total of every word."""
    return latest_per_key(spark, f"{work}/out", ["word"])


def word_count_complete_stream(
    spark: SparkSession, source: str | DataFrame, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """The continuous SQL word count in complete output mode: every batch stores all totals.

    Complete mode re-emits the whole result table after each micro-batch, so the folder of the
    last batch alone is the current result and readers never merge batches. Each batch writes
    one row per word seen so far, which suits a bounded vocabulary; ``word_count_stream``
    writes only the totals that changed. Folders of older batches are never read again, so a
    long-running deployment can expire them with its storage retention.
    """
    _token_stream(spark, source, max_files).createOrReplaceTempView(WORD_COUNT_VIEW)
    totals = spark.sql(WORD_COUNT_QUERY).selectExpr("word", "cast(total as bigint) as total")
    out, checkpoint = _paths(work)
    return run_batches(totals, batch_log_writer(out), checkpoint, "complete", trigger)


def read_complete_word_counts(spark: SparkSession, work: str) -> DataFrame:
    """Every word's total as of the last completed batch of ``word_count_complete_stream``."""
    out, _ = _paths(work)
    ids = [int(n.split("=", 1)[1]) for n in list_names(spark, out) if n.startswith("batch_id=")]
    if not ids:
        return spark.createDataFrame([], "word string, total bigint")
    return spark.read.parquet(f"{out}/batch_id={max(ids)}")


def word_totals_upsert(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    compact_every: int = 20,
) -> list[dict]:
    """Upsert running word totals into the keyed table ``work/table`` batch by batch.

    Each micro-batch's new totals become the table version of its batch id (a replay
    overwrites that version); a snapshot every ``compact_every`` batches keeps reads short.
    """
    totals = word_count_totals(_token_stream(spark, source, max_files))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{work}/table", batch_id)
        if batch_id % compact_every == compact_every - 1:
            compact(spark, f"{work}/table", ["word"], batch_id)

    return run_batches(totals, write, f"{work}/checkpoint", "update", trigger)


def word_count_totals(tokens: DataFrame) -> DataFrame:
    """Running ``word, total`` of a token stream."""
    return tokens.groupBy("word").agg(F.sum("num").cast("bigint").alias("total"))


def read_word_table(spark: SparkSession, work: str) -> DataFrame:
    """Content of the keyed word-total table."""
    return read_upserted(spark, f"{work}/table", ["word"])


def word_changelog_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    block_size: int = W.DEFAULT_BLOCK,
    compact_every: int = 20,
) -> list[dict]:
    """Withdrawal and addition rows per token, with running totals carried across batches.

    Each micro-batch is numbered by the batch changelog (skew-safe ranking within word and
    line block), starting from the totals reached before it, which live in the keyed table
    ``work/totals`` as of the previous batch. The batch then upserts the new totals under its
    own batch id. A replayed batch reads the same earlier version and overwrites its own
    output and totals, so nothing is repeated or lost across stops. A snapshot of the totals
    every ``compact_every`` batches keeps the read of the previous version short.
    """
    tokens = _token_stream(spark, source, max_files)
    out, checkpoint = _paths(work)
    totals_path = f"{work}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prior = read_upserted(
            spark, totals_path, ["word"], batch_id - 1, "word string, total bigint", only=batch
        )
        changes = W.word_changelog(batch, block_size, prior)
        changes.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        upsert(W.running_totals(batch, prior), totals_path, batch_id)
        if batch_id % compact_every == compact_every - 1:
            compact(spark, totals_path, ["word"], batch_id)
        batch.unpersist()

    return run_batches(tokens, write, checkpoint, "append", trigger)


def word_changelog_state_stream(
    spark: SparkSession, source: str | DataFrame, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """The same changelog kept in Spark's state store by a per-word state function.

    Simpler to operate (no totals table), but one task numbers all of a word's tokens of a
    micro-batch, so a very frequent word bounds the batch time.
    """
    changes = state.word_changelog_stream(_token_stream(spark, source, max_files))
    out, checkpoint = _paths(work)
    return run_append(changes, out, checkpoint, trigger)


# ---------------------------------------------------------------- keyed values


PAIR_STATE_SCHEMA = "key int, count bigint, pending_seq bigint, pending_value bigint"


def pair_average_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    trigger: dict | None = None,
    max_files: int | None = None,
    block_size: int = P.DEFAULT_BLOCK,
    compact_every: int = 20,
) -> list[dict]:
    """Per key, the average of each two consecutive values; a half pair waits for the next batch.

    Each micro-batch runs the batch pair average (skew-safe ranking within key and seq block),
    continuing from the per-key state as of the previous batch - a pending first half, if any -
    kept in the keyed table ``work/state``; the batch then upserts the new state under its batch
    id. Keys whose pairs are complete leave the table at the next snapshot. Replays read the same earlier version and overwrite their own
    output and state.
    """
    rows = read_table_stream(spark, source, "keyed_values", max_files)
    out, checkpoint = _paths(work)
    state_path = f"{work}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        prior = read_upserted(spark, state_path, ["key"], batch_id - 1, PAIR_STATE_SCHEMA, only=batch)
        P.pair_average(batch, block_size=block_size, prior=prior).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}"
        )
        upsert(P.pair_state(batch, prior), state_path, batch_id)
        if batch_id % compact_every == compact_every - 1:
            compact(spark, state_path, ["key"], batch_id, keep="count > 0")
        batch.unpersist()

    return run_batches(rows, write, checkpoint, "append", trigger)


def pair_average_state_stream(
    spark: SparkSession, source: str | DataFrame, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """The same averages kept in Spark's state store by a per-key state function.

    One task handles all of a key's rows of a micro-batch, so a very hot key bounds the
    batch time; the state is one pending half pair per key.
    """
    rows = read_table_stream(spark, source, "keyed_values", max_files)
    out, checkpoint = _paths(work)
    return run_append(state.pair_average_stream(rows), out, checkpoint, trigger)


def keyed_state_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    step: state.Step = state.running_count_and_sum,
    output: str = state.RUNNING_OUTPUT,
    saved: str = state.RUNNING_STATE,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Hand each keyed value and its key's saved state to ``step``; its output rows are appended.

    See :func:`logtide.streaming.state.apply_with_state`. By default each value gets the running
    count and sum of its key.
    """
    rows = read_table_stream(spark, source, "keyed_values", max_files)
    out, checkpoint = _paths(work)
    return run_append(state.apply_with_state(rows, "key", ["seq"], step, output, saved), out, checkpoint, trigger)


# ---------------------------------------------------------------- lines


def access_sql_stream(
    spark: SparkSession, source: str | DataFrame, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """``select * from access`` over parsed access lines arriving as a stream (append)."""
    lines = read_table_stream(spark, source, "access_log", max_files)
    access_rows(lines).select("time", "domain", "num").createOrReplaceTempView(ACCESS_STREAM_VIEW)
    out, checkpoint = _paths(work)
    return run_append(spark.sql(ACCESS_STREAM_QUERY), out, checkpoint, trigger)


def line_stream(
    spark: SparkSession, source: str | DataFrame, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """Copy a line stream to a durable sink, exactly once across stops and restarts."""
    lines = line_stream_source(spark, "table", source, max_files=max_files)
    out, checkpoint = _paths(work)
    return run_append(lines.select("line_id", "line"), out, checkpoint, trigger)


def guarded_line_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    forbidden: str = "a",
    mode: str = "quarantine",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Pass lines through; a line equal to ``forbidden`` fails the run or is quarantined.

    In fail mode every restart on the same checkpoint fails again at that batch, since the
    line is replayed. In quarantine mode it goes to ``work/quarantine`` with a reason.
    """
    lines = read_table_stream(spark, source, "socket_lines", max_files).select("line_id", "line")
    out, checkpoint = _paths(work)
    is_bad = F.coalesce(F.col("line") == F.lit(forbidden), F.lit(False))  # a null line passes
    if mode == "fail":
        guarded = fail_on(lines, is_bad, F.lit(f"forbidden value in line: {forbidden}"))
        return run_append(guarded, out, checkpoint, trigger)
    if mode != "quarantine":
        raise ValueError(f"unknown guard mode: {mode}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(~is_bad).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        batch.where(is_bad).withColumn("reason", F.lit("forbidden_value")).write.mode(
            "overwrite"
        ).parquet(f"{work}/quarantine/batch_id={batch_id}")

    return run_batches(lines, write, checkpoint, "append", trigger)


def read_guarded_lines(spark: SparkSession, work: str) -> DataFrame:
    """Lines passed by ``guarded_line_stream`` in quarantine mode."""
    return spark.read.parquet(f"{work}/out").select("line_id", "line")


def row_counter_stream(
    spark: SparkSession, source: str | DataFrame, work: str, trigger: dict | None = None, max_files: int | None = None
) -> list[dict]:
    """Pass lines to a sink and record, per micro-batch, how many rows it carried.

    The count is observed in the same pass as the write; counts are stored by batch id, so a
    replayed batch replaces its own count.
    """
    lines = read_table_stream(spark, source, "socket_lines", max_files).select("line_id", "line")
    out, checkpoint = _paths(work)

    def write(batch: DataFrame, batch_id: int) -> None:
        observation = Observation(f"rows_{batch_id}")
        batch.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(
            "overwrite"
        ).parquet(f"{out}/batch_id={batch_id}")
        rows = int(observation.get.get("rows", 0))
        spark.createDataFrame([(batch_id, rows)], "batch_id long, rows long").write.mode(
            "overwrite"
        ).parquet(f"{work}/counts/batch_id={batch_id}")

    return run_batches(lines, write, checkpoint, "append", trigger)


def read_row_count(spark: SparkSession, work: str) -> DataFrame:
    """``total_rows``: the sum of the per-batch counts."""
    counts = spark.read.parquet(f"{work}/counts")
    return counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"))


def traffic_export_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    topic: str = "test",
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Traffic records arriving as a stream, published as traffic-log lines to a topic folder."""
    records = read_table_stream(spark, source, "traffic_records", max_files)
    out, checkpoint = _paths(work)
    return run_append(topic_payloads(traffic_lines(records), topic), out, checkpoint, trigger)


# Reference SQL (DuckDB) of the streaming jobs whose final result is exact, used by the tests.
LINE_STREAM_SQL = "SELECT line_id, line FROM socket_lines"
GUARDED_LINE_STREAM_SQL = "SELECT line_id, line FROM socket_lines WHERE line <> 'a'"
ROW_COUNTER_STREAM_SQL = "SELECT count(*) AS total_rows FROM socket_lines"
