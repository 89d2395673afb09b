"""Quarantine tables of the three logs, and a summary across them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.plans import access, events, traffic
from logtide.session import fresh_dir


def _stored(rows: DataFrame, target: str | None, name: str) -> DataFrame:
    """``rows`` written to the table ``target`` (replacing it), or to a new one, and read from there."""
    spark = rows.sparkSession
    path = target or f"{fresh_dir(spark, name)}/rejects"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def traffic_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The quarantine table of the traffic topic: each unusable message with its first reason."""
    return _stored(traffic.traffic_rejects(spark, folder), target, "traffic-quarantine")


def event_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The quarantine table of the event topic."""
    return _stored(events.event_rejects(spark, folder), target, "event-quarantine")


def access_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The quarantine table of the access log: each unusable line with its first reason."""
    return _stored(access.access_rejects(spark, folder), target, "access-quarantine")


def summarize(rejects: dict[str, DataFrame]) -> DataFrame:
    """``source, reason, rejects``: quarantined records per source and reason."""
    counted = [
        df.groupBy("reason").agg(F.count(F.lit(1)).alias("rejects")).select(
            F.lit(source).alias("source"), "reason", "rejects"
        )
        for source, df in rejects.items()
    ]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per source (topic messages or file lines) and reason."""
    return summarize(
        {
            "traffic_log": traffic.traffic_rejects(spark, folder),
            "event_log": events.event_rejects(spark, folder),
            "access_log": access.access_rejects(spark, folder),
        }
    )


# Reference SQL (DuckDB) of the reject summary, used by the tests.
REJECT_SUMMARY_SQL = (
    "WITH t AS (" + traffic.TRAFFIC_REJECTS_SQL + "), "
    "e AS (" + events.EVENT_REJECTS_SQL + "), "
    "a AS (" + access.ACCESS_REJECTS_SQL + ") "
    "SELECT 'traffic_log' AS source, reason, count(*) AS rejects FROM t GROUP BY reason "
    "UNION ALL SELECT 'event_log', reason, count(*) FROM e GROUP BY reason "
    "UNION ALL SELECT 'access_log', reason, count(*) FROM a GROUP BY reason"
)
