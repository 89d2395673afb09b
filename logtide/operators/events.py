"""Event-log messages: parse, quarantine and the exclusion filter.

Wire format: ``name, en, str, time`` separated by tabs, with time in epoch milliseconds. A
message is well-formed when its line is not null, has at least four fields after the split
(trailing empty fields dropped) and field 3 is a signed ASCII integer within BIGINT; zero and
negative times are valid. Reasons, first that applies: ``null_line``, ``short``, ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import field, split_fields, strict_long
from logtide.functions.time import millis_to_timestamp
from logtide.operators.guard import fail_on, parse_once

TYPED_COLUMNS = ["name", "en", "str", "time_ms", "ts"]
KEY = ["topic_partition", "topic_offset"]


def parse_event_lines(messages: DataFrame) -> DataFrame:
    """Add typed fields and a ``reason`` (null for well-formed messages) to topic messages."""
    f = split_fields(F.col("line"), "\t")
    millis = strict_long(field(f, 3))
    parsed = parse_once(
        {
            "n": F.size(f),
            "name": field(f, 0),
            "en": field(f, 1),
            "str": field(f, 2),
            "time_ms": millis,
            "ts": millis_to_timestamp(millis),
        }
    )
    p = F.col("_p")
    reason = (
        F.when(F.col("line").isNull(), F.lit("null_line"))
        .when(p["n"] < 4, F.lit("short"))
        .when(p["time_ms"].isNull(), F.lit("bad_time"))
    )
    return messages.select(*messages.columns, parsed.alias("_p")).select(
        *messages.columns, *[p[c].alias(c) for c in TYPED_COLUMNS], reason.alias("reason")
    )


def ingest(parsed: DataFrame, on_error: str = "reject") -> DataFrame:
    """Well-formed rows; ``on_error="fail"`` stops the job at the first malformed message."""
    if on_error == "fail":
        message = F.concat(
            F.lit("malformed event message ("),
            F.col("reason"),
            F.lit(") at partition "),
            F.col("topic_partition").cast("string"),
            F.lit(" offset "),
            F.col("topic_offset").cast("string"),
        )
        parsed = fail_on(parsed, F.col("reason").isNotNull(), message)
    elif on_error != "reject":
        raise ValueError(f"unknown error mode: {on_error}")
    return parsed.where(F.col("reason").isNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: each malformed message with its line as received and one reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*KEY, "line", "reason")


def exclude_value(rows: DataFrame, excluded: str = "c", column: str = "str") -> DataFrame:
    """Drop rows whose ``column`` equals ``excluded`` exactly (no case or Unicode folding)."""
    return rows.where(F.col(column) != F.lit(excluded))
