"""Pair averages: sample pairs, truncation, and a plain-Python keyed-state replay."""

from __future__ import annotations

import pytest

from logtide.operators.pairs import pair_average
from logtide.plans import pairs

from .compare import assert_same_rows
from .helpers import keyed, pair_averages

SAMPLES = [
    ([(1, 3), (1, 5), (1, 7), (1, 2)], [(1, 4), (1, 4)]),
    ([(1, 1), (2, 10), (1, 2), (2, 20), (1, 99)], [(1, 1), (2, 15)]),
    ([(3, -7), (3, -2)], [(3, -4)]),
    ([(4, 2147483647), (4, 2147483647)], [(4, 2147483647)]),
]


@pytest.mark.parametrize("rows,expected", SAMPLES)
@pytest.mark.parametrize("block", [1, 2, 1 << 20])
def test_samples(spark, rows, expected, block):
    got = [(r.key, r.average) for r in pair_average(keyed(spark, rows), block_size=block).orderBy("seq").collect()]
    assert got == expected


def test_against_python(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.seq, r.key, r.value) for r in pairs.read_table(spark, folder, "keyed_values").collect()]
        expected = sorted(pair_averages(rows))
        for block in (13, 1 << 20):
            got = sorted(tuple(r) for r in pairs.pair_average(spark, folder, block_size=block).collect())
            assert got == expected


def test_against_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same_rows(pairs.pair_average(spark, folder), folder, pairs.PAIR_AVERAGE_SQL) > 0
