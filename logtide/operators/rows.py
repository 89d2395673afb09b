"""Row-level helpers that travel with the data: counters and side files.

* ``write_counted`` counts rows in the same pass that writes them, through Spark's observed
  metrics, which are accumulated once per successful task - a retried task does not count
  twice.
* ``map_with_side_file`` ships a small file to every executor and has each task load it once
  before its first row, the set-up step of a rich map function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logtide.sinks.text import as_lines


def write_counted(df: DataFrame, path: str, column: str = "line", name: str = "rows") -> int:
    """Write ``column`` as a text folder (overwrite) and return the rows written, one pass."""
    observation = Observation(name)
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    as_lines(counted, column).write.mode("overwrite").option("lineSep", "\n").text(path)
    return int(observation.get["rows"])


def count_report(spark: SparkSession, count: int, column: str = "rows_counted") -> DataFrame:
    """A one-row result holding a counter value."""
    return spark.createDataFrame([(count,)], f"{column} bigint")


def ship_file(spark: SparkSession, path: str) -> str:
    """Ship a file to every executor; returns the name tasks open with ``SparkFiles.get``."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def load_side_lines(file_name: str) -> list[str]:
    """Every line of a shipped side file, read on the executor."""
    with open(SparkFiles.get(file_name), encoding="utf-8", newline="\n") as handle:
        return [line[:-1] if line.endswith("\n") else line for line in handle]


def map_with_side_file(
    df: DataFrame,
    file_name: str,
    fn: Callable[[pd.DataFrame, list[str]], pd.DataFrame] | None = None,
    schema=None,
) -> DataFrame:
    """Map Arrow batches with a side file that each task loads once, before its first row.

    ``fn(batch, side_lines)`` returns the mapped batch; by default rows pass unchanged.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        side = load_side_lines(file_name)
        for batch in batches:
            yield batch if fn is None else fn(batch, side)

    return df.mapInPandas(run, schema=schema or df.schema)
