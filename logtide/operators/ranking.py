"""Row numbers within a key that stay parallel when one key holds a large share of the rows.

``row_number()`` over ``Window.partitionBy(key)`` sends every row of a key to one task; with a
hot key (a third of the input) that task does a third of the work alone. Here the ordering
column is cut into blocks whose values never decrease along the order, e.g.
``seq div 1_000_000``:

1. count rows per ``(key, block)`` - a partial aggregate, so hot keys shrink before the
   shuffle;
2. a running sum over those counts gives, per block, the number of the key's rows in earlier
   blocks - one small row per block, so even a hot key's window is short;
3. join each row to its block's offset and number it within ``(key, block)``, whose size is
   bounded by the block width.

The join and the per-block window share one hash partitioning on ``(key, block)``, so the
data is shuffled once (Spark broadcasts the offsets instead when adaptive execution measures
them below the broadcast threshold).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    name: str = "rank",
    following: dict[str, str] | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row among its key's rows in ``order``.

    ``block`` must be non-decreasing along ``order`` within a key (a coarse prefix of it).
    Rows must be distinct in ``keys + order``; ties would be numbered arbitrarily.
    ``following`` maps new column names to columns whose value on the next row of the same
    key and block they take (null for a block's last row); they come from the same window, at
    no extra shuffle. Each row keeps its block as ``_block`` and the number of its key's rows in
    earlier blocks as ``_before`` (so ``rank == _before + 1`` marks a block's first row).
    """
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    if base is not None:
        offsets = offsets.join(base.select(*keys, "base"), keys, "left").select(
            *keys, "_block", (F.col("_before") + F.coalesce(F.col("base"), F.lit(0))).alias("_before")
        )
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    ranked = blocked.join(offsets, [*keys, "_block"]).withColumn(
        name, F.col("_before") + F.row_number().over(within)
    )
    for new, column in (following or {}).items():
        ranked = ranked.withColumn(new, F.lead(F.col(column)).over(within))
    return ranked
