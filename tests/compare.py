"""Compare a Spark result with a DuckDB statement of the same result over the raw tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return _norm(value.tolist())
    return value


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(df, folder: str, sql: str) -> int:
    """Same columns and the same multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; "
            f"only in spark {only_s}; only in duckdb {only_d}"
        )
    return len(s_rows)
