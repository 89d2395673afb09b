"""Event-time expressions. All jobs run with a UTC session (see ``logtide.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time text of traffic-log lines and of event labels.
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Label of minute windows.
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"

# Microseconds per unit of a fixed duration, as ``window`` and ``withWatermark`` spell them.
_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}

# Largest magnitude of epoch milliseconds that a Spark timestamp (microseconds in a long) holds.
_MAX_MILLIS = 9223372036854775


# Digit layout of SECOND_FORMAT: ASCII digits in fixed places, nothing before or after.
_SECOND_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strict_timestamp(text: Column, fmt: str = SECOND_FORMAT) -> Column:
    """Parse ``text`` strictly with ``fmt``; anything else gives null.

    Unpadded parts, impossible dates (30 February, hour 25, second 60), other formats,
    padding and trailing characters are rejected. For ``SECOND_FORMAT`` a layout check plus
    Spark's strict resolver does this; for other patterns the parsed value must print back as
    exactly ``text``, which costs a second formatter call per row.
    """
    ts = F.try_to_timestamp(text, F.lit(fmt))
    if fmt == SECOND_FORMAT:
        return F.when(text.rlike(_SECOND_LAYOUT), ts)
    return F.when(F.date_format(ts, fmt) == text, ts)


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp; null when Spark cannot represent the instant."""
    return F.when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))


def tumbling_window(ts: Column, width: str) -> Column:
    """The window of ``width`` around ``ts``, as ``F.window`` gives it to an aggregate.

    Works for every timestamp: a bound that no timestamp can hold is null. ``F.window`` fails there,
    but streams need it to close windows.
    """
    micros, size = F.unix_micros(ts), duration_micros(width)
    start = F.try_subtract(micros, F.pmod(micros, F.lit(size)))
    return F.struct(F.timestamp_micros(start).alias("start"), F.timestamp_micros(F.try_add(start, F.lit(size))).alias("end"))


def has_stream_window(ts: Column) -> Column:
    """Whether ``F.window`` can place ``ts``: not within a week of the ends of time."""
    margin = _UNIT_MICROS["week"]
    return F.unix_micros(ts).between(-_MAX_MILLIS * 1000 + margin, _MAX_MILLIS * 1000 - margin)


def is_epoch_zero(ts: Column) -> Column:
    """True for 1970-01-01 00:00:00 UTC, the failure sentinel of the traffic source."""
    return F.unix_micros(ts) == 0


def time_text(ts: Column, fmt: str) -> Column:
    """Format a timestamp as UTC text (fractions of a second are dropped by the pattern)."""
    return F.date_format(ts, fmt)


def duration_micros(text: str) -> int:
    """Microseconds of a fixed duration such as ``60 seconds`` or ``1 hour 30 minutes``."""
    parts = text.split()
    if not parts or len(parts) % 2:
        raise ValueError(f"not a duration: {text!r}")
    total = 0
    for number, unit in zip(parts[::2], parts[1::2]):
        name = unit.lower().removesuffix("s")
        if name not in _UNIT_MICROS:
            raise ValueError(f"unknown unit {unit!r} in duration {text!r}")
        total += int(number) * _UNIT_MICROS[name]
    return total
