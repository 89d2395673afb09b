"""What a stream has consumed, as runs of consecutive positions in each origin.

An origin is a topic partition or a file, a position the offset or line number in it. While an
origin has no gaps, one row describes all of it, however many records were read, so this is
enough to recognise records that arrive again in any later micro-batch or run. Each gap adds a row.

A run may carry ``reached``, the greatest value of a column of its records, such as their event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.session import list_names

#: Records of this many (as a power of two) neighbouring positions are put in order by one task.
_BLOCK_BITS = 16


def batch_folder(path: str, batch_id: int) -> str:
    """The folder of one micro-batch under ``path``; writing a replayed batch replaces it."""
    return f"{path}/batch_id={batch_id}"


def last_batch(spark: SparkSession, path: str, before: int) -> int | None:
    """The newest micro-batch stored under ``path`` with an id lower than ``before``."""
    stored = [int(name.split("=", 1)[1]) for name in list_names(spark, path) if name.startswith("batch_id=")]
    return max((batch for batch in stored if batch < before), default=None)


def runs(records: DataFrame, origin: str, position: str, reached: Column | None = None) -> DataFrame:
    """``origin, first, last, reached``: the runs of consecutive positions among ``records``.

    Copies of a record count once. Positions are numbered block by block, so that a busy origin is shared
    by many tasks.
    """
    top = F.max(F.lit(None).cast("long") if reached is None else reached)
    seen = records.groupBy(origin, position).agg(top.alias("reached"))
    block = F.shiftright(position, _BLOCK_BITS)
    number = F.row_number().over(Window.partitionBy(origin, block).orderBy(position))
    short = seen.select(origin, position, "reached", block.alias("block"), (F.col(position) - number).alias("run"))
    return _joined(
        short.groupBy(origin, "block", "run")
        .agg(F.min(position).alias("first"), F.max(position).alias("last"), F.max("reached").alias("reached"))
        .drop("block", "run"),
        origin,
    )


def _joined(parts: DataFrame, origin: str) -> DataFrame:
    """Runs that overlap or touch made one."""
    order = Window.partitionBy(origin).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= before + 1, 0).otherwise(1)
    run = F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        parts.withColumn("begins", begins).withColumn("run", run).groupBy(origin, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("reached").alias("reached")).drop("run")
    )


def extended(consumed: DataFrame | None, new: DataFrame, origin: str) -> DataFrame:
    """The runs of ``consumed`` and ``new`` together."""
    return new if consumed is None else _joined(consumed.unionByName(new), origin)


def unseen(records: DataFrame, consumed: DataFrame | None, origin: str, position: str) -> DataFrame:
    """The ``records`` outside of all consumed runs."""
    if consumed is None:
        return records
    old = consumed.select(F.col(origin).alias("_origin"), F.col("first").alias("_first"), F.col("last").alias("_last"))
    inside = (F.col(origin) == F.col("_origin")) & F.col(position).between(F.col("_first"), F.col("_last"))
    return records.join(old, inside, "left_anti")
