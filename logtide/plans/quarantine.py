"""Streaming ingest of the three logs that keeps every record: typed if usable, else quarantined.

Each log is a query of its own. A micro-batch writes its accepted and its rejected records in one
commit, then the positions it consumed, so a record that arrives again - in a replayed batch, a later
one or another run - is stored once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import access as A
from logtide.operators import events as E
from logtide.operators import traffic as T
from logtide.sources.schemas import TABLES
from logtide.sources.tables import read_table_stream
from logtide.streaming.consumed import batch_folder, extended, last_batch, runs, unseen
from logtide.streaming.runner import finish_all, start_batches


@dataclass(frozen=True)
class LogFormat:
    """How a log's records are parsed and identified, and the columns of its typed rows."""

    parse: Callable[[DataFrame], DataFrame]
    origin: str
    position: str
    typed: tuple[str, ...]


FORMATS = {
    "traffic_log": LogFormat(T.parse_traffic_lines, *T.KEY, tuple(T.TYPED_COLUMNS)),
    "event_log": LogFormat(E.parse_event_lines, *E.KEY, ("log_ts", *E.TYPED_COLUMNS)),
    "access_log": LogFormat(A.parse_access_lines, *A.KEY, tuple(A.TYPED_COLUMNS)),
}


def _schema(log: str, spark: SparkSession) -> str:
    """The columns of the stored records of ``log``."""
    own = FORMATS[log]
    rows = own.parse(spark.createDataFrame([], TABLES[log]))
    typed = [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in (own.origin, own.position, *own.typed)]
    return ", ".join([*typed, "line string", "reason string", "rejected boolean"])


def store_records(spark: SparkSession, log: str, batch: DataFrame, batch_id: int, work: str) -> None:
    """Store the records of a micro-batch of ``log`` that no batch before it has stored."""
    own = FORMATS[log]
    last = last_batch(spark, f"{work}/consumed", batch_id)
    kind = TABLES[log][own.origin].dataType.simpleString()
    schema = f"{own.origin} {kind}, first long, last long, reached long"
    consumed = None if last is None else spark.read.schema(schema).parquet(batch_folder(f"{work}/consumed", last))
    rejected = F.col("reason").isNotNull()
    typed = [F.when(~rejected, F.col(name)).alias(name) for name in own.typed]
    records = own.parse(unseen(batch, consumed, own.origin, own.position)).select(
        own.origin, own.position, *typed, F.when(rejected, F.col("line")).alias("line"), "reason", rejected.alias("rejected")
    )
    records.distinct().write.mode("overwrite").partitionBy("rejected").parquet(batch_folder(f"{work}/records", batch_id))
    # the records not stored here are in the consumed runs already, so the source need not be read again
    new = runs(read_records(spark, work, log, batch_id), own.origin, own.position)
    extended(consumed, new, own.origin).write.mode("overwrite").parquet(
        batch_folder(f"{work}/consumed", batch_id)
    )


def quarantine_stream(
    spark: SparkSession, sources: dict[str, str | DataFrame], work: str, trigger: dict | None = None, max_files: int | None = None
) -> dict[str, list[dict]]:
    """Ingest the logs named in ``sources``, each from its folder or open stream, side by side.

    ``work`` holds a folder for each log. Returns each log's progress reports; an error in one query ends all.
    """

    def start(log: str, source: str | DataFrame):
        own = f"{work}/{log}"
        rows = read_table_stream(spark, source, log, max_files)
        return start_batches(rows, lambda batch, i: store_records(spark, log, batch, i, own), f"{own}/checkpoint", "append", trigger)

    queries = {}
    try:
        for log, source in sources.items():
            queries[log] = start(log, source)
    except Exception:
        for query in queries.values():
            query.stop()
        raise
    return finish_all(queries)


def read_records(spark: SparkSession, work: str, log: str, batch_id: int | None = None) -> DataFrame:
    """The stored records of ``log`` under its folder ``work``, of one micro-batch or all."""
    path = f"{work}/records" if batch_id is None else batch_folder(f"{work}/records", batch_id)
    return spark.read.schema(_schema(log, spark)).parquet(path)


def read_accepted(spark: SparkSession, work: str, log: str) -> DataFrame:
    """The typed rows of ``log``, with the columns that identify them."""
    own = FORMATS[log]
    return read_records(spark, f"{work}/{log}", log).where("NOT rejected").select(own.origin, own.position, *own.typed)


def read_quarantine(spark: SparkSession, work: str, logs: tuple[str, ...] = tuple(FORMATS)) -> DataFrame:
    """``source, origin, position, line, reason`` of every record that could not be used."""
    parts = [
        read_records(spark, f"{work}/{log}", log).where("rejected").select(
            F.lit(log).alias("source"), F.col(FORMATS[log].origin).cast("string").alias("origin"),
            F.col(FORMATS[log].position).alias("position"), "line", "reason",
        )
        for log in logs
    ]
    return reduce(DataFrame.unionByName, parts)
