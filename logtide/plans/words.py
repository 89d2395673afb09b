"""Word jobs over comma-separated socket lines: tokens, totals and the retract changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import words as W
from logtide.sources.tables import read_table

# Continuous SQL of the word count, over the token view ``wc``.
WORD_COUNT_VIEW = "wc"
WORD_COUNT_QUERY = "select word, sum(num) as total from wc group by word"


def socket_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored socket lines in arrival order (``line_id``)."""
    return read_table(spark, folder, "socket_lines")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """One lower-cased token per row: ``line_id, pos, word, num``."""
    return W.tokenize(socket_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Case-insensitive token count per word: ``word, total``."""
    tokens = W.tokenize(socket_lines(spark, folder))
    tokens.createOrReplaceTempView(WORD_COUNT_VIEW)
    return tokens.sparkSession.sql(WORD_COUNT_QUERY).selectExpr("word", "cast(total as bigint) as total")


def word_changelog(spark: SparkSession, folder: str, block_size: int = W.DEFAULT_BLOCK) -> DataFrame:
    """Withdrawal and addition rows of the running word count, per token in arrival order."""
    return W.word_changelog(W.tokenize(socket_lines(spark, folder)), block_size)
