"""Fail-fast row checks that Catalyst can neither prune nor skip.

A ``raise_error`` inside a projection disappears when the column is unused (``count()``), and
inside a plain filter it may be skipped for rows a later filter drops. Wrapping the check in a
predicate that also references ``spark_partition_id()`` makes it non-deterministic, so the
optimizer keeps it in place and evaluates it on every row. The price is that filters written
after the check are not pushed below it; put cheap scan filters before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_once(fields: dict[str, Column]) -> Column:
    """A struct of parsed fields that Catalyst evaluates once per row, before any filter.

    Catalyst pushes a filter below a projection by copying the projected expressions into the
    predicate, so a filter on parse results would re-run an expensive parse (split, regex,
    time parsing) once per reference. The struct carries ``spark_partition_id()`` as a hidden
    field, which makes it non-deterministic: filters are not moved below it and its projection
    is not merged into consumers that read several fields. Inside the struct, shared
    subexpressions (the split of the line) are computed once by subexpression elimination.
    """
    parts = [expr.alias(name) for name, expr in fields.items()]
    return F.struct(*parts, F.spark_partition_id().alias("_part"))


def fail_on(df: DataFrame, bad: Column, message: Column | str) -> DataFrame:
    """Pass rows through unchanged; fail the job on the first row where ``bad`` is true."""
    msg = F.lit(message) if isinstance(message, str) else message
    check = F.when(F.coalesce(bad, F.lit(False)), F.raise_error(msg)).otherwise(
        F.spark_partition_id() >= 0
    )
    return df.where(check)


def forbid_value(
    df: DataFrame, column: str, forbidden: str = "a", mode: str = "fail"
) -> tuple[DataFrame, DataFrame | None]:
    """Guard rows whose ``column`` equals ``forbidden`` exactly (case-sensitive, untrimmed).

    ``mode="fail"`` returns the rows unchanged and fails the run on a forbidden row, however the
    result is consumed. ``mode="quarantine"`` returns ``(allowed, quarantined)``, where the
    quarantine carries the row and a ``reason``; together they are all rows, without overlap.
    """
    is_bad = F.col(column) == F.lit(forbidden)
    if mode == "fail":
        message = F.concat(F.lit(f"forbidden value in {column}: "), F.lit(forbidden))
        return fail_on(df, is_bad, message), None
    if mode == "quarantine":
        allowed = df.where(~F.coalesce(is_bad, F.lit(False)))
        quarantined = df.where(F.coalesce(is_bad, F.lit(False))).withColumn(
            "reason", F.lit("forbidden_value")
        )
        return allowed, quarantined
    raise ValueError(f"unknown guard mode: {mode}")
