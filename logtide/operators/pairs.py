"""Average of every two consecutive values per key (batch form of the keyed-state job).

Per key, rows in ``seq`` order are cut into non-overlapping pairs (1st and 2nd, 3rd and 4th,
...); an odd last row forms no pair. Each pair gives ``(v1 + v2) / 2`` summed in 64 bits and
divided with truncation toward zero (``-9 / 2`` is ``-4``), labelled with the seq of its second
row. Keys are independent; rows of other keys in between do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.ranking import rank_within_key

# Width of a seq block for skew-safe ranking: bounds the rows of one key numbered in one task.
DEFAULT_BLOCK = 1 << 20


def pair_average(
    rows: DataFrame,
    key: str = "key",
    value: str = "value",
    seq: str = "seq",
    block_size: int = DEFAULT_BLOCK,
    prior: DataFrame | None = None,
) -> DataFrame:
    """``key, seq, average`` for every complete pair of consecutive values of a key.

    Rows are ranked within ``(key, seq block)`` (see ``rank_within_key``). A pair starts at
    every odd rank; when its second row is the next row of the same block, the ranking window
    hands it over with ``lead`` and the odd row carries the whole pair. A pair cut by a block
    boundary (at most one per block) arrives as two halves: the odd rank ending one block and
    the even rank opening the next. Whole pairs and halves then meet in one aggregate on
    ``(key, pair)``: a single pipeline, so the ranking - the shuffle and sort of every row - runs
    once, and the aggregate moves one small row per pair.

    ``prior`` (``key, count, pending_seq, pending_value``, see ``pair_state``) describes rows
    of a key that came earlier: ranks continue after ``count``, and a pending first half pairs
    with the key's first row here.
    """
    base = prior.select(key, F.col("count").alias("base")) if prior is not None else None
    ranked = rank_within_key(
        rows.select(key, seq, value),
        [key],
        [seq],
        F.expr(f"`{seq}` div {int(block_size)}"),
        name="_rank",
        following={"_next_seq": seq, "_next_value": value},
        base=base,
    )
    odd = F.col("_rank") % 2 == 1
    whole = odd & F.col("_next_seq").isNotNull()
    opens_block = ~odd & (F.col("_rank") == F.col("_before") + 1)
    # odd ranks carry their pair (whole, or its first half); even ranks only when their first
    # half ended the previous block
    parts = ranked.where(odd | opens_block).select(
        F.col(key),
        F.expr("(_rank - 1) div 2").alias("_pair"),
        F.when(whole, F.lit(2)).otherwise(F.lit(1)).alias("_n"),
        (
            F.col(value).cast("bigint")
            + F.when(whole, F.col("_next_value").cast("bigint")).otherwise(F.lit(0).cast("bigint"))
        ).alias("_sum"),
        F.when(whole, F.col("_next_seq")).otherwise(F.col(seq)).alias("_last"),
    )
    if prior is not None:
        pending = prior.where(F.col("pending_seq").isNotNull()).select(
            key,
            F.expr("(`count` - 1) div 2").alias("_pair"),
            F.lit(1).alias("_n"),
            F.col("pending_value").cast("bigint").alias("_sum"),
            F.col("pending_seq").alias("_last"),
        )
        parts = parts.unionByName(pending)
    return (
        parts.groupBy(key, "_pair")
        .agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.max("_last").alias("_last"))
        .where(F.col("_n") == 2)
        .select(F.col(key), F.col("_last").alias(seq), F.expr("_sum div 2").alias("average"))
    )


def pair_state(
    rows: DataFrame,
    prior: DataFrame | None = None,
    key: str = "key",
    value: str = "value",
    seq: str = "seq",
) -> DataFrame:
    """``key, count, pending_seq, pending_value`` after ``rows``, for the keys in ``rows``.

    ``count`` is 1 when the key's last row waits as the first half of the next pair, else 0:
    complete pairs leave nothing to remember, so a key with count 0 needs no state. Built-in aggregates only, so hot keys are combined before the shuffle.
    """
    last = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(seq).alias("_last_seq"),
        F.max_by(F.col(value).cast("bigint"), F.col(seq)).alias("_last_value"),
    )
    if prior is not None:
        last = last.join(prior.select(key, F.col("count").alias("_prior")), key, "left")
        count = F.col("_n") + F.coalesce(F.col("_prior"), F.lit(0))
    else:
        count = F.col("_n")
    odd = count % 2 == 1
    return last.select(
        key,
        (count % 2).cast("bigint").alias("count"),
        F.when(odd, F.col("_last_seq")).alias("pending_seq"),
        F.when(odd, F.col("_last_value")).alias("pending_value"),
    )
