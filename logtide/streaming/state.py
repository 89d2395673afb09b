"""Keyed state across micro-batches: any caller's function, pair averages, the word-count retract stream.

All are order-dependent per key, which a shuffle does not preserve, so every row carries its
arrival sequence and the state function sorts a key's rows of one micro-batch before folding
them into the state. Spark hands the function one key's rows of one micro-batch, so the memory
it needs is bounded by the micro-batch size (``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger``),
not by the key's history; the state itself is a single small tuple per key, checkpointed with
the query.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PAIR_OUTPUT = "key int, seq long, average long"
PAIR_STATE = "seq long, value long"
CHANGE_OUTPUT = "line_id long, pos int, is_add boolean, word string, total long"
CHANGE_STATE = "total long"


#: Gets a row and its key's saved state (None at first); returns the new state and output rows.
Step = Callable[[Any, tuple | None], tuple[tuple | None, Iterable[tuple]]]

RUNNING_OUTPUT = "key int, seq long, count long, sum long"
RUNNING_STATE = "count long, sum long"


def _values_in_order(parts: list[pd.DataFrame], order: list[str]) -> Iterator[tuple]:
    """The rows of ``parts`` sorted by the columns ``order``, as tuples with None for nulls.

    Most keys have few rows in a micro-batch, and then every pandas call costs more than the rows do:
    only parts that need it are joined, and only rows with nulls are copied to replace them.
    """
    own = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    own = own.sort_values(order, kind="stable")
    if own.isna().to_numpy().any():
        own = own.astype(object).where(own.notna(), None)
    return zip(*[column.tolist() for _, column in own.items()])


def apply_with_state(rows: DataFrame, key: str, order: list[str], step: Step, output: str, state: str) -> DataFrame:
    """Fold every key's rows of a stream into a saved state with the caller's ``step``.

    ``step`` is called for one row after the other, in the order of the columns ``order`` within a
    micro-batch, with the row as a named tuple (nulls are None). Its output rows follow the
    schema ``output``; the state it returns follows ``state`` and is there again for the key's next row,
    in this or any later micro-batch or run. Returning None as the state forgets the key.
    """
    columns = [field.split()[0].strip("`") for field in output.split(",")]
    named = namedtuple("Row", rows.columns, rename=True)

    def run(_: tuple, batches: Iterator[pd.DataFrame], saved: GroupState) -> Iterator[pd.DataFrame]:
        current, out = saved.get if saved.exists else None, []
        for row in map(named._make, _values_in_order(list(batches), order)):
            current, new = step(row, current)
            out.extend(new)
        if current is not None:
            saved.update(tuple(current))
        elif saved.exists:
            saved.remove()
        if out:
            yield pd.DataFrame(out, columns=columns)

    return rows.groupBy(key).applyInPandasWithState(run, output, state, "append", GroupStateTimeout.NoTimeout)


def running_count_and_sum(row: Any, state: tuple | None) -> tuple[tuple, list[tuple]]:
    """A step that gives each row the count and sum of its key's values so far."""
    count, total = state or (0, 0)
    count, total = count + 1, total + row.value
    return (count, total), [(row.key, row.seq, count, total)]


def truncated_half(total: np.ndarray) -> np.ndarray:
    """``total / 2`` truncated toward zero, as the JVM divides integers."""
    return np.where(total < 0, -((-total) // 2), total // 2)


def _pair_step(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    seqs = rows["seq"].to_numpy(dtype=np.int64)
    values = rows["value"].to_numpy(dtype=np.int64)
    if state.exists:
        pending_seq, pending_value = state.get
        seqs = np.concatenate([[pending_seq], seqs])
        values = np.concatenate([[pending_value], values])
    complete = len(values) // 2 * 2
    averages = truncated_half(values[0:complete:2] + values[1:complete:2])
    if len(values) % 2:
        state.update((int(seqs[-1]), int(values[-1])))
    else:
        state.remove()
    yield pd.DataFrame(
        {"key": np.full(len(averages), key[0], dtype=np.int32), "seq": seqs[1:complete:2], "average": averages}
    )


def pair_average_stream(rows: DataFrame, key: str = "key", value: str = "value", seq: str = "seq") -> DataFrame:
    """``key, seq, average`` for each pair as it completes; an unpaired value waits in state."""
    return (
        rows.select(
            rows[key].cast("int").alias("key"),
            rows[seq].cast("long").alias("seq"),
            rows[value].cast("long").alias("value"),
        )
        .groupBy("key")
        .applyInPandasWithState(
            _pair_step, PAIR_OUTPUT, PAIR_STATE, "append", GroupStateTimeout.NoTimeout
        )
    )


def _change_step(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    tokens = pd.concat(list(batches), ignore_index=True).sort_values(
        ["line_id", "pos"], kind="stable"
    )
    before = state.get[0] if state.exists else 0
    n = before + np.arange(1, len(tokens) + 1, dtype=np.int64)
    line_ids = tokens["line_id"].to_numpy(dtype=np.int64)
    positions = tokens["pos"].to_numpy(dtype=np.int32)
    again = n > 1
    state.update((int(before + len(tokens)),))
    adds = pd.DataFrame(
        {"line_id": line_ids, "pos": positions, "is_add": True, "word": key[0], "total": n}
    )
    withdrawals = pd.DataFrame(
        {
            "line_id": line_ids[again],
            "pos": positions[again],
            "is_add": False,
            "word": key[0],
            "total": n[again] - 1,
        }
    )
    yield pd.concat([withdrawals, adds], ignore_index=True)


def word_changelog_stream(tokens: DataFrame) -> DataFrame:
    """``line_id, pos, is_add, word, total``: withdraw the old total, add the new one."""
    return (
        tokens.select("line_id", "pos", "word")
        .groupBy("word")
        .applyInPandasWithState(
            _change_step, CHANGE_OUTPUT, CHANGE_STATE, "append", GroupStateTimeout.NoTimeout
        )
    )
