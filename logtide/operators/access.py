"""Access-log lines: parse and quarantine.

Wire format: ``time,domain,num`` without quoting; ``time`` is a number shaped
``yyyyMMddHHmm`` and is never read as a time. One trailing CR is removed before the split
(trailing empty fields dropped). Well-formed: at least three fields, field 0 a signed ASCII
integer within BIGINT, field 2 one within INT. Further fields are ignored, and a quoted field
holding a comma splits like any other. Reasons, first that applies: ``short``, ``bad_time``,
``bad_num``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.text import field, split_fields, strict_int, strict_long, strip_one_cr
from logtide.operators.guard import fail_on, parse_once

TYPED_COLUMNS = ["time", "domain", "num"]
KEY = ["file_name", "line_no"]


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Add ``time, domain, num`` and a ``reason`` (null for well-formed lines) to file lines."""
    f = split_fields(strip_one_cr(F.col("line")), ",")
    parsed = parse_once(
        {
            "n": F.size(f),
            "time": strict_long(field(f, 0)),
            "domain": field(f, 1),
            "num": strict_int(field(f, 2)),
        }
    )
    p = F.col("_p")
    reason = (
        F.when(F.col("line").isNull() | (p["n"] < 3), F.lit("short"))
        .when(p["time"].isNull(), F.lit("bad_time"))
        .when(p["num"].isNull(), F.lit("bad_num"))
    )
    return lines.select(*lines.columns, parsed.alias("_p")).select(
        *lines.columns, *[p[c].alias(c) for c in TYPED_COLUMNS], reason.alias("reason")
    )


def ingest(parsed: DataFrame, on_error: str = "reject") -> DataFrame:
    """Well-formed rows; ``on_error="fail"`` stops the job at the first malformed line."""
    if on_error == "fail":
        message = F.concat(
            F.lit("malformed access line ("),
            F.col("reason"),
            F.lit(") in "),
            F.coalesce(F.col("file_name"), F.lit("")),
            F.lit(" line "),
            F.coalesce(F.col("line_no").cast("string"), F.lit("")),
        )
        parsed = fail_on(parsed, F.col("reason").isNotNull(), message)
    elif on_error != "reject":
        raise ValueError(f"unknown error mode: {on_error}")
    return parsed.where(F.col("reason").isNull())


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: each malformed line as stored, with one reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*KEY, "line", "reason")
