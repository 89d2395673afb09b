"""Column expressions for delimited text.

Log lines in this package follow the JVM's ``String.split`` rules: trailing empty fields are
dropped, leading and inner empty fields are kept, an empty line is one empty field and a line
made only of delimiters has none. Spark's ``split`` keeps trailing empty fields, so the
expression below trims them first. Regular expressions end in ``\\z`` (absolute end) because
``$`` would also match before a final line terminator.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed ASCII integer, nothing else in the field: no padding, no decimal point, no other digits.
ASCII_INTEGER = r"^[+-]?[0-9]+\z"


def split_fields(line: Column, delimiter: str) -> Column:
    """Split ``line`` on a literal ``delimiter`` with trailing empty fields dropped."""
    d = re.escape(delimiter)
    if len(delimiter) == 1:
        trimmed = F.rtrim(line, F.lit(delimiter))
    else:
        trimmed = F.regexp_replace(line, f"(?:{d})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, d))
    )


def field(fields: Column, index: int) -> Column:
    """Zero-based element of a split result, null when the line is too short."""
    return F.get(fields, index)


def strict_long(text: Column) -> Column:
    """``text`` as BIGINT when it is a signed ASCII integer within range, else null."""
    return F.when(text.rlike(ASCII_INTEGER), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``text`` as INT when it is a signed ASCII integer within range, else null."""
    return F.when(text.rlike(ASCII_INTEGER), text.try_cast("int"))


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CR LF line endings."""
    return F.regexp_replace(line, "\\r\\z", "")


def unicode_lower(text: Column) -> Column:
    """Unicode full default lower-case mapping, locale-independent, with the final-sigma rule.

    Spark's ``lower`` already implements exactly this (İ becomes i plus combining dot, a
    word-final capital sigma becomes ς), so it stays inside generated code.
    """
    return F.lower(text)
