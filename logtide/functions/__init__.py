"""Column expressions shared by the operators."""

from logtide.functions.text import (
    ASCII_INTEGER,
    field,
    split_fields,
    strict_int,
    strict_long,
    strip_one_cr,
    unicode_lower,
)
from logtide.functions.time import (
    MINUTE_FORMAT,
    SECOND_FORMAT,
    is_epoch_zero,
    millis_to_timestamp,
    strict_timestamp,
    time_text,
)

__all__ = [
    "ASCII_INTEGER",
    "MINUTE_FORMAT",
    "SECOND_FORMAT",
    "field",
    "is_epoch_zero",
    "millis_to_timestamp",
    "split_fields",
    "strict_int",
    "strict_long",
    "strict_timestamp",
    "strip_one_cr",
    "time_text",
    "unicode_lower",
]
