"""Keyed pair averages over the stored keyed-value stream (batch form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators.pairs import DEFAULT_BLOCK
from logtide.operators.pairs import pair_average as pair_average_rows
from logtide.sources.tables import read_table


def pair_average(spark: SparkSession, folder: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """``key, seq, average`` of every two consecutive values of a key, in seq order."""
    return pair_average_rows(read_table(spark, folder, "keyed_values"), block_size=block_size)


# Reference SQL (DuckDB) of the pair averages, used by the tests: a plain per-key row_number.
PAIR_AVERAGE_SQL = """
WITH r AS (SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
           FROM keyed_values)
SELECT key, max(seq) AS seq, CAST(sum(CAST(value AS BIGINT)) // 2 AS BIGINT) AS average
FROM r GROUP BY key, (rn - 1) // 2 HAVING count(*) = 2
"""
