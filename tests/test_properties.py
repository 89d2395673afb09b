"""Randomized checks against plain-Python statements of the same rules (Hypothesis)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtide.functions import split_fields
from logtide.operators.pairs import pair_average

from .helpers import jvm_split, keyed, pair_averages

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=["a", "A", ",", "\t", " ", "İ", "Σ", "é", "\r", "\n"], max_size=12)


@SLOW
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_split_matches_jvm(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: (r.c, r.t) for r in df.select("i", split_fields(F.col("s"), ",").alias("c"),
                                              split_fields(F.col("s"), "\t").alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (jvm_split(t, ","), jvm_split(t, "\t"))


@SLOW
@given(
    st.lists(st.tuples(st.integers(1, 4), st.integers(-2**31, 2**31 - 1)), min_size=1, max_size=60),
    st.integers(1, 9),
)
def test_pair_average_matches_replay(spark, pairs, block):
    got = sorted(tuple(r) for r in pair_average(keyed(spark, pairs), block_size=block).collect())
    assert got == sorted(pair_averages([(i + 1, k, v) for i, (k, v) in enumerate(pairs)]))
