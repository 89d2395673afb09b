"""Readers for stored raw tables (Parquet), batch and streaming, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.session import ensure_utc
from logtide.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored raw table with its declared schema (see ``schemas.TABLES``)."""
    ensure_utc(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, path: str | DataFrame, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files holding table ``name`` as a stream, or take an open one.

    New files are picked up in modification-time order; ``max_files_per_trigger`` bounds the
    size of a micro-batch, and with it the memory any per-key state function needs. A
    streaming DataFrame given as ``path`` - a live topic from ``topic.kafka_topic``, or any
    other source with the table's columns - is projected onto those columns and used as it is;
    its own options (``maxOffsetsPerTrigger``) bound its micro-batches.
    """
    ensure_utc(spark)
    if isinstance(path, DataFrame):
        if not path.isStreaming:
            raise ValueError("a DataFrame source must be a streaming DataFrame")
        return path.select(*TABLES[name].fieldNames())
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
