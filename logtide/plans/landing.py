"""Landing jobs: copy a topic into an append-only raw table, one row per message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.session import fresh_dir
from logtide.sinks.landing import land, read_landed
from logtide.sources.tables import read_table


def land_table(spark: SparkSession, folder: str, table: str, target: str | None = None) -> DataFrame:
    """Land the stored topic ``table`` into ``target`` (a new shared folder by default)."""
    path = target or fresh_dir(spark, f"{table}-landing")
    land(read_table(spark, folder, table), path)
    return read_landed(spark, path)


def traffic_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The traffic topic landed raw: one row per message, lines unparsed (nulls kept)."""
    return land_table(spark, folder, "traffic_log")


def event_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The event topic landed raw: one row per message, lines unparsed (nulls kept)."""
    return land_table(spark, folder, "event_log")
