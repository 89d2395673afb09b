"""Traffic-log messages: parse, quarantine, filter.

Wire format: six tab-separated fields, each followed by a tab -
``name, country, level, ip, traffic, time`` with time as ``yyyy-MM-dd HH:mm:ss`` (UTC).

A message is well-formed when its line is not null, has at least six fields after the split
(trailing empty fields dropped) and field 4 is a signed ASCII integer within BIGINT. A
well-formed message may still carry no usable time: an unparseable time, or the epoch, which
the source uses as its failure sentinel. Every message gets the first reason that applies:
``null_line``, ``short``, ``bad_traffic``, ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import field, split_fields, strict_long
from logtide.functions.time import SECOND_FORMAT, is_epoch_zero, strict_timestamp
from logtide.operators.guard import fail_on, parse_once

TYPED_COLUMNS = ["name", "country", "level", "ip", "traffic", "ts"]
KEY = ["topic_partition", "topic_offset"]


def parse_traffic_lines(messages: DataFrame, time_format: str = SECOND_FORMAT) -> DataFrame:
    """Add typed fields and a ``reason`` (null when the row is fully usable) to topic messages.

    The split and the time parse run once per row (see ``parse_once``); later filters on
    ``reason`` read the parsed columns instead of re-running the parse.
    """
    f = split_fields(F.col("line"), "\t")
    parsed = parse_once(
        {
            "n": F.size(f),
            "name": field(f, 0),
            "country": field(f, 1),
            "level": field(f, 2),
            "ip": field(f, 3),
            "traffic": strict_long(field(f, 4)),
            "ts": strict_timestamp(field(f, 5), time_format),
        }
    )
    p = F.col("_p")
    reason = (
        F.when(F.col("line").isNull(), F.lit("null_line"))
        .when(p["n"] < 6, F.lit("short"))
        .when(p["traffic"].isNull(), F.lit("bad_traffic"))
        .when(p["ts"].isNull() | is_epoch_zero(p["ts"]), F.lit("bad_time"))
    )
    return messages.select(*messages.columns, parsed.alias("_p")).select(
        *messages.columns, *[p[c].alias(c) for c in TYPED_COLUMNS], reason.alias("reason")
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    """Rows that parse (time may still be missing or the sentinel)."""
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == "bad_time"))


def enforce_well_formed(parsed: DataFrame) -> DataFrame:
    """Fail mode: stop the job at the first message that does not parse."""
    bad = F.col("reason").isNotNull() & (F.col("reason") != "bad_time")
    message = F.concat(
        F.lit("malformed traffic message ("),
        F.col("reason"),
        F.lit(") at partition "),
        F.col("topic_partition").cast("string"),
        F.lit(" offset "),
        F.col("topic_offset").cast("string"),
    )
    return fail_on(parsed, bad, message)


def ingest(parsed: DataFrame, on_error: str = "reject") -> DataFrame:
    """Typed traffic rows of well-formed messages; ``on_error`` is ``reject`` or ``fail``."""
    if on_error == "fail":
        parsed = enforce_well_formed(parsed)
    elif on_error != "reject":
        raise ValueError(f"unknown error mode: {on_error}")
    return well_formed(parsed).select(*KEY, *TYPED_COLUMNS)


def usable_time(parsed: DataFrame) -> DataFrame:
    """Rows with a parsed, non-sentinel time: the input of every windowed traffic job."""
    return parsed.where(F.col("reason").isNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: each unusable message with its line as received and one reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*KEY, "line", "reason")


def may_have_level(messages: DataFrame, level: str = "E") -> DataFrame:
    """Messages whose line could parse to ``level``: a cheap test before the line is taken apart.

    A usable line has a tab on both sides of its level, so no row of that level is lost.
    """
    return messages.where(F.col("line").contains(F.lit(f"\t{level}\t")))


def level_filter(rows: DataFrame, level: str = "E") -> DataFrame:
    """Rows whose level equals ``level`` exactly (case-sensitive, untrimmed)."""
    return rows.where(F.col("level") == F.lit(level))
