"""Alerts for minutes in which an IP's traffic jumps far above its own average of the last day.

The stream keeps the total of every minute and IP, and beside it the alerts. A micro-batch that changes totals
looks again at the minutes whose history they belong to, up to a day later, and stores the alerts that
appear, change or are withdrawn there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.time import MINUTE_FORMAT
from logtide.plans.traffic import TRAFFIC_PER_MINUTE_SQL
from logtide.sinks.upsert import compact, read_table, upsert
from logtide.sources.tables import read_table_stream
from logtide.streaming import live
from logtide.streaming.runner import run_batches

KEYS = live.TRAFFIC_KEYS
ALERTS = "minute string, ip string, traffic long, average double"
_COMPACT_EVERY = 20


def _number(minute: str = "minute") -> Column:
    """The minutes from 1970 to a minute label."""
    return F.expr(f"unix_seconds(to_timestamp({minute}, '{MINUTE_FORMAT}')) div 60")


def find_spikes(totals: DataFrame, history: int = 1440, least: int = 5, times: int = 10) -> DataFrame:
    """``minute, ip, traffic, average`` of the totals above ``times`` the average of their history.

    The history of a total are those of the same IP in the ``history`` minutes before it, at least ``least`` of them.
    A total enters the history of others one minute later and leaves it after ``history`` minutes more, so running
    sums over these steps hold the history of every minute, however long it is.
    """
    at, amount = _number(), F.col("traffic").cast("decimal(20,0)")
    steps = F.array(*[
        F.struct((at + after).alias("at"), F.lit(own).alias("own"), (amount * sign).cast("decimal(21,0)").alias("amount"),
                 F.lit(sign).alias("one"))
        for after, own, sign in ((1, False, 1), (history + 1, False, -1), (0, True, 0))
    ])
    so_far = Window.partitionBy("ip").orderBy("at", "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = totals.select(*KEYS, "traffic", F.inline(steps)).select(
        *KEYS, "traffic", "own", F.sum("amount").over(so_far).alias("sum"), F.sum("one").over(so_far).alias("n")
    )
    above = F.col("traffic").cast("decimal(20,0)") * F.col("n").cast("decimal(10,0)") > F.col("sum") * F.lit(times)
    return known.where(F.col("own") & (F.col("n") >= least) & (F.col("traffic") > 0) & above).select(
        *KEYS, "traffic", (F.col("sum").cast("double") / F.col("n")).alias("average")
    )


def traffic_spike_stream(
    spark: SparkSession,
    source: str | DataFrame,
    work: str,
    level: str = "E",
    history: int = 1440,
    least: int = 5,
    times: int = 10,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> list[dict]:
    """Keep the alerts of one level's traffic up to date under ``work``; returns the progress reports.

    See :func:`find_spikes` for ``history``, ``least`` and ``times``. Late rows count: they add, change or
    withdraw alerts.
    """
    messages = read_table_stream(spark, source, "traffic_log", max_files)
    add_totals = live.totals_writer(
        spark, work, lambda rows: live.traffic_totals(rows, level), live.add_traffic, KEYS, live.TRAFFIC_TOTALS, by=["ip"]
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        add_totals(batch, batch_id)
        changed = spark.read.schema(live.TRAFFIC_TOTALS).parquet(f"{work}/totals/changes/version={batch_id}")
        spans = changed.groupBy("ip").agg(F.min(_number()).alias("first"), (F.max(_number()) + history).alias("last"))

        def within(rows: DataFrame, earlier: int = 0) -> DataFrame:
            """The rows of the minutes to look at again, and of some minutes before them."""
            near = _number().between(F.col("first") - earlier, F.col("last"))
            return rows.join(spans, "ip").where(near).select(*rows.columns)

        totals = read_table(spark, f"{work}/totals", KEYS, batch_id, live.TRAFFIC_TOTALS, only=changed, by=["ip"])
        stored = read_table(spark, f"{work}/alerts", KEYS, batch_id - 1, ALERTS, only=changed, by=["ip"])
        found = within(find_spikes(within(totals, history), history, least, times))
        withdrawn = within(stored.where("traffic IS NOT NULL")).select(
            *KEYS, F.lit(None).cast("long").alias("traffic"), F.lit(None).cast("double").alias("average")
        )
        alerts = found.unionByName(withdrawn).groupBy(*KEYS).agg(F.max("traffic").alias("traffic"), F.max("average").alias("average"))
        upsert(alerts, f"{work}/alerts", batch_id)
        if batch_id % _COMPACT_EVERY == _COMPACT_EVERY - 1:
            compact(spark, f"{work}/alerts", KEYS, batch_id, "traffic IS NOT NULL", ["ip"])

    return run_batches(messages, write, f"{work}/checkpoint", "append", trigger)


def read_spikes(spark: SparkSession, work: str) -> DataFrame:
    """``minute, ip, traffic, average`` of every alert that stands."""
    alerts = read_table(spark, f"{work}/alerts", KEYS, schema=ALERTS)
    return alerts.where("traffic IS NOT NULL").select(*KEYS, "traffic", "average")


# Reference SQL (DuckDB): the same alerts from the final totals.
TRAFFIC_SPIKES_SQL = "WITH t AS (" + TRAFFIC_PER_MINUTE_SQL + """),
m AS (SELECT *, epoch(strptime(minute, '%Y-%m-%d %H:%M'))::BIGINT // 60 AS number FROM t),
h AS (SELECT *, sum(traffic) OVER w AS total, count(*) OVER w AS n
      FROM m WINDOW w AS (PARTITION BY ip ORDER BY number RANGE BETWEEN 1440 PRECEDING AND 1 PRECEDING))
SELECT minute, ip, traffic, total::DOUBLE / n AS average FROM h
WHERE n >= 5 AND traffic > 0 AND traffic::HUGEINT * n > 10 * total
"""
