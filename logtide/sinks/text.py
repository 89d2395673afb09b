"""Text-folder sinks: write one column as lines, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_lines(df: DataFrame, column: str = "line") -> DataFrame:
    """One string column named ``value``; other types are cast to text."""
    return df.select(F.col(column).cast("string").alias("value"))


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write ``column`` as LF-terminated lines into folder ``path``, replacing its content.

    The output is committed as a whole (Spark's file commit protocol), so a failed or repeated
    write never leaves a mix of old and new files behind.
    """
    as_lines(df, column).write.mode("overwrite").option("lineSep", "\n").text(path)
