"""Small builders for test inputs and plain-Python statements of the expected results."""

from __future__ import annotations

import datetime as dt

from logtide.sources.schemas import FILE_LINE, KEYED_VALUE, SOCKET_LINE, TOPIC_MESSAGE

BASE = dt.datetime(2020, 6, 28, 0, 10, 0, tzinfo=dt.timezone.utc)


def topic(spark, lines, start=BASE, partition=0, step_ms=1000):
    """Topic messages, one per line, at increasing offsets and broker times."""
    rows = [
        (partition, i, start + dt.timedelta(milliseconds=i * step_ms), line)
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def socket(spark, lines):
    rows = [(i + 1, BASE + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SOCKET_LINE)


def file_lines(spark, lines, name="edge/a.log"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)], FILE_LINE)


def keyed(spark, pairs):
    return spark.createDataFrame([(i + 1, k, v) for i, (k, v) in enumerate(pairs)], KEYED_VALUE)


def jvm_split(text: str, delimiter: str) -> list[str]:
    """The JVM's String.split on a literal: trailing empty fields dropped."""
    if text == "":
        return [""]
    trimmed = text.rstrip(delimiter)
    if trimmed == "":
        return []
    return trimmed.split(delimiter)


def tokens_of(lines: list[tuple[int, str]]) -> list[tuple[int, int, str]]:
    """(line_id, pos, word) of every token, lower-cased by Python's full Unicode mapping."""
    out = []
    for line_id, line in lines:
        for pos, token in enumerate(jvm_split(line, ",")):
            out.append((line_id, pos, token.lower()))
    return out


def changelog_of(tokens: list[tuple[int, int, str]]) -> list[tuple]:
    seen: dict[str, int] = {}
    out = []
    for line_id, pos, word in sorted(tokens):
        n = seen.get(word, 0) + 1
        seen[word] = n
        if n > 1:
            out.append((line_id, pos, False, word, n - 1))
        out.append((line_id, pos, True, word, n))
    return out


def pair_averages(rows: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(key, seq of second, average) from (seq, key, value) rows, the keyed-state way."""
    pending: dict[int, tuple[int, int]] = {}
    out = []
    for seq, key, value in sorted(rows):
        if key in pending:
            _, first = pending.pop(key)
            total = first + value
            avg = -((-total) // 2) if total < 0 else total // 2
            out.append((key, seq, avg))
        else:
            pending[key] = (seq, value)
    return out
