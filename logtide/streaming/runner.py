"""Run streaming queries to durable sinks and read their results back.

* ``run_append`` writes an append-only stream to a Parquet folder. The file sink commits every
  micro-batch exactly once in its metadata log, so a restart on the same checkpoint never
  repeats or loses output.
* ``run_batches`` hands every micro-batch to a writer together with its batch id; the update
  sinks below overwrite the folder of that batch id, so a replayed batch replaces its own
  earlier output instead of adding to it.
* ``latest_per_key`` reads such an update log as a keyed table: the row of the highest batch
  id per key.

Checkpoints and sinks live in the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}
_GATHER_SECONDS = 1.0
#: Progress reports that are kept of a query, the latest ones.
KEPT_REPORTS = 10_000


def _start(writer, trigger: dict | None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    return writer.start()


def finish(
    query: StreamingQuery,
    timeout_s: float | None = None,
    report: Callable[[list[dict]], None] | None = None,
    beside: StreamingQuery | None = None,
) -> list[dict]:
    """Wait for a query to end; returns its latest progress reports.

    A failed query raises its error here. Spark keeps only the latest reports, so they are
    gathered while the query runs, and ``report`` gets the new or changed ones every second.
    ``beside`` is a second query of the same job: an error in either one ends both.
    """
    reports: dict[int, dict] = {}
    dropped: dict[int, int] = {}
    end = None if timeout_s is None else time.monotonic() + timeout_s
    while True:
        wait = _GATHER_SECONDS if end is None else min(_GATHER_SECONDS, max(end - time.monotonic(), 0.001))
        over = query.awaitTermination(wait)
        new = {p["batchId"]: p for p in query.recentProgress}
        reports |= new
        # an idle stream repeats its last report; only a batch's first or another count is news
        news = [p for batch, p in new.items() if dropped.get(batch) != dropped_by_watermark([p])]
        if report and news:
            report(news)
            dropped |= {p["batchId"]: dropped_by_watermark([p]) for p in news}
        for kept in (reports, dropped):
            for batch in sorted(kept)[:-KEPT_REPORTS]:
                del kept[batch]
        if beside is not None and beside.exception() is not None:
            query.stop()
            raise beside.exception()
        if over or end is not None and time.monotonic() >= end:
            break
    if query.exception() is not None:
        if beside is not None:
            beside.stop()
        raise query.exception()
    return [reports[batch] for batch in sorted(reports)]


def start_append(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Start writing an append-only stream to Parquet at ``sink``."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, trigger)


def run_append(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by: list[str] | None = None,
) -> list[dict]:
    """Write an append-only stream to Parquet at ``sink``; returns the progress reports."""
    return finish(start_append(df, sink, checkpoint, trigger, partition_by))


def run_with_rejects(
    df: DataFrame,
    rejects: DataFrame | None,
    work: str,
    trigger: dict | None = None,
    report: Callable[[list[dict]], None] | None = None,
) -> list[dict]:
    """Write an append-only stream to ``work/out`` and what it leaves out to ``work/rejects``.

    The two are queries of their own, each with a checkpoint under ``work``, so each resumes
    where it stopped. Stopping the first one stops the job. Returns the first one's reports.
    """
    beside = None
    if rejects is not None:
        beside = start_append(rejects, f"{work}/rejects", f"{work}/rejects-checkpoint", trigger)
    try:
        main = start_append(df, f"{work}/out", f"{work}/checkpoint", trigger)
    except Exception:
        if beside is not None:
            beside.stop()
        raise
    progress = finish(main, report=report, beside=beside)
    if beside is not None:
        if trigger and "processingTime" in trigger:
            beside.stop()
        finish(beside)
    return progress


def start_batches(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start handing every micro-batch and its id to ``write_batch``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    return _start(writer.foreachBatch(write_batch), trigger)


def finish_all(queries: dict[str, StreamingQuery]) -> dict[str, list[dict]]:
    """Wait for queries that run side by side; returns their progress reports.

    An error in one of them stops the others and is raised.
    """
    open_queries = dict(queries)
    while open_queries:
        for name, query in list(open_queries.items()):
            if query.awaitTermination(_GATHER_SECONDS / len(open_queries)):
                del open_queries[name]
            if query.exception() is not None:
                for other in open_queries.values():
                    other.stop()
                raise query.exception()
    return {name: [dict(p) for p in query.recentProgress] for name, query in queries.items()}


def run_batches(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
) -> list[dict]:
    """Hand every micro-batch and its id to ``write_batch``; returns the progress reports."""
    return finish(start_batches(df, write_batch, checkpoint, output_mode, trigger))


def batch_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each batch under ``path/batch_id=<id>``.

    Writing a batch id again (a replay after a failure) overwrites that folder only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The rows of an update log as a keyed table: for each key, its row of the last batch."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    )
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def dropped_by_watermark(progress: list[dict]) -> int:
    """Rows the stateful operators dropped as late, summed over the reported batches."""
    return sum(
        op.get("numRowsDroppedByWatermark", 0)
        for p in progress
        for op in p.get("stateOperators", [])
    )
