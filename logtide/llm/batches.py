"""Per-text Python work inside Spark tasks, one Arrow batch at a time."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows, and bytes of text, handed to a function at once; a longer text comes alone.
ROWS, BYTES = 1024, 1 << 21


def parts(batch: pa.RecordBatch, column: int, most: int = BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``most`` bytes in ``column``, or one text each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = min(max(int(np.searchsorted(size, before + most, "right")), start + 1), start + ROWS)
        yield batch.slice(start, end - start)
        start = end


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_columns(
    rows: DataFrame, column: str, schema: str, compute: Callable[[list[str]], Sequence]
) -> DataFrame:
    """``rows`` with the columns of ``schema`` appended, computed from the texts in ``column``.

    ``compute`` gets a list of texts (null counts as empty) and returns one sequence of values
    per new column. All other columns pass through untouched; an existing column with the name
    of a new one is replaced.
    """
    added = StructType.fromDDL(schema)
    names = {field.name.lower() for field in added}
    kept = [field for field in rows.schema if field.name.lower() not in names]
    passed = [field.name for field in kept]
    source = rows.select(*[F.col(f"`{name}`") for name in passed], F.col(column).cast("string").alias("_text_"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [field.type for field in to_arrow_schema(added)]
        for batch in batches:
            for part in parts(batch, batch.num_columns - 1):
                texts = [text or "" for text in part.column(part.num_columns - 1).to_pylist()]
                new = [pa.array(v, type=t) for v, t in zip(compute(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *new], names=[*passed, *[f.name for f in added]]
                )

    return source.mapInArrow(run, StructType([*kept, *added]))


def kept(name: str, make: Callable[[], object]):
    """``make()``, remembered by the Python process under ``name``.

    Functions reach the workers by value, with module variables of their own in every task;
    what is slow to build is therefore kept outside of them.
    """
    store = sys.modules.setdefault("_logtide_kept", types.ModuleType("_logtide_kept"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)


def remainder(key: str, divisor: int):
    """CRC-32 of the key written as text, modulo ``divisor``: a fixed, even split of rows.

    A null key has remainder 0.
    """
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor, F.lit(0))
