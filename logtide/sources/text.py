"""Text files as rows: one row per line, with the file's relative path and 1-based line number.

Lines are split on LF only, and one trailing CR is removed afterwards, so CR LF and LF
endings both disappear while a CR anywhere else stays part of the line. Empty lines are kept.

Line numbers are computed without reading a file in one task: every file split keeps its
lines in order and contiguous inside its scan partition, so
``line_no = (lines of the file in earlier splits) + (position inside the split) + 1``. The
per-split counts are one small row per split; a running sum over them per file gives the
first term, and the lines pick it up through a broadcast join, so the lines themselves are
never shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logtide.functions.text import strip_one_cr
from logtide.session import filesystem


def _uri_prefix(spark: SparkSession, root: str) -> str:
    """``root`` as its file system spells it in file paths, special characters encoded."""
    path, files = filesystem(spark, root)
    return re.sub("^file:/+", "file:/", files.makeQualified(path).toUri().toString()).rstrip("/") + "/"


def raw_lines(reader: DataFrameReader | DataStreamReader, root: str) -> DataFrame:
    """``value`` of every line under ``root`` as stored, with its file and file split."""
    return reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block")
    )


def numbered_lines(raw: DataFrame, root: str) -> DataFrame:
    """``file_name, line_no, line`` of the rows of ``raw_lines`` (of a micro-batch, if they stream)."""
    raw = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    prefix = _uri_prefix(raw.sparkSession, root)
    relative = F.substring(F.regexp_replace("_path", "^file:/+", "file:/"), len(prefix) + 1, 1 << 30)
    return raw.join(offsets, ["_path", "_block"]).select(
        F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of every file under ``root``."""
    return numbered_lines(raw_lines(spark.read, root), root).withColumn("line", strip_one_cr(F.col("line")))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The batch text source: one ``line`` per line of every file under ``root``."""
    return (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(F.col("value").alias("line"))
    )
