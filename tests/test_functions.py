"""Column expressions: the JVM split, strict numbers and times, Unicode lower-casing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtide.functions import split_fields, strict_int, strict_long, strict_timestamp, unicode_lower
from logtide.functions.time import duration_micros
from logtide.sources.topic import PARTITION_OFFSET_RANK

from .helpers import jvm_split

SPLIT_CASES = [
    ("a,b,,", ["a", "b"]),
    (",a", ["", "a"]),
    ("a,,b", ["a", "", "b"]),
    ("", [""]),
    (",,", []),
    (" a , b", [" a ", " b"]),
    ("a,,\n", ["a", "", "\n"]),
    ("x", ["x"]),
]


@pytest.mark.parametrize("text,expected", SPLIT_CASES)
def test_split_matches_jvm_rules(spark, text, expected):
    assert jvm_split(text, ",") == expected
    got = spark.createDataFrame([(text,)], "s string").select(split_fields(F.col("s"), ",")).first()[0]
    assert got == expected


def test_split_tabs_and_null(spark):
    df = spark.createDataFrame([("a\tb\t\t",), (None,), ("\t",)], "s string")
    got = [r[0] for r in df.select(split_fields(F.col("s"), "\t")).collect()]
    assert got == [["a", "b"], None, []]


def test_strict_integers(spark):
    values = ["12", "+5", "-0", "007", " 42", "4.5", "12k", "１２３", "", "9223372036854775807",
              "9223372036854775808", "2147483647", "2147483648", "12\n", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(strict_long(F.col("s")), strict_int(F.col("s"))).collect()
    longs = [r[0] for r in rows]
    ints = [r[1] for r in rows]
    assert longs == [12, 5, 0, 7, None, None, None, None, None, 9223372036854775807, None,
                     2147483647, 2147483648, None, None]
    assert ints == [12, 5, 0, 7, None, None, None, None, None, None, None, 2147483647, None, None, None]


def test_strict_timestamp(spark):
    values = ["2024-05-06 00:00:13", "2024-5-6 00:00:13", "2024-02-30 10:00:00", "2024-05-06 25:61:00",
              "2024-05-07T10:00:00", "2024/05/07 10:00:00", "1715072400", "", " 2024-05-06 00:00:13",
              "2024-05-06 00:00:13 ", "2024-05-06 00:00:60", "2024-02-29 23:59:59", "1970-01-01 00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(F.date_format(strict_timestamp(F.col("s")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2024-05-06 00:00:13", None, None, None, None, None, None, None, None, None, None,
                   "2024-02-29 23:59:59", "1970-01-01 00:00:00"]


def test_unicode_lower_full_mapping(spark):
    words = ["İ", "ΑΣ", "ΣΑ", "ÀB", "ß", "ＡＢ", "ΌΣΟΣ", "Straße", "é", "É"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [r[0] for r in df.select(unicode_lower(F.col("s"))).collect()]
    assert got == [w.lower() for w in words]
    assert got[0] == "i̇" and got[1] == "ας"


def test_duration_micros():
    assert duration_micros("60 seconds") == 60_000_000
    assert duration_micros("1 hour") == 3_600_000_000
    assert duration_micros("3500 milliseconds") == 3_500_000
    assert duration_micros("1 Hour 30 minutes") == 5_400_000_000
    for bad in ["", "60", "sixty seconds", "5 fortnights"]:
        with pytest.raises(ValueError):
            duration_micros(bad)


def test_partition_offset_rank_keeps_order_at_the_limits(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    long_min, long_max = -(2**63), 2**63 - 1
    keys = [
        (p, o)
        for p in (int_min, -1, 0, 1, int_max)
        for o in (long_min, long_min + 1, -1, 0, 1, long_max - 1, long_max)
    ]
    df = spark.createDataFrame(keys, "topic_partition int, topic_offset bigint")
    ranked = df.select("topic_partition", "topic_offset", F.expr(PARTITION_OFFSET_RANK).alias("rank"))
    ordered = [(r.topic_partition, r.topic_offset) for r in ranked.orderBy("rank").collect()]
    assert ordered == sorted(keys)
    assert ranked.select("rank").distinct().count() == len(keys)


def test_extreme_epoch_milliseconds(spark):
    from logtide.functions.time import millis_to_timestamp, tumbling_window

    values = [-(2**63), 2**63 - 1, 9223372036854775, -9223372036854775, 0]
    times = spark.createDataFrame([(v,) for v in values], "ms long").select(millis_to_timestamp(F.col("ms")).alias("ts"))
    windows = times.where("ts IS NOT NULL").groupBy(tumbling_window(F.col("ts"), "1 day").alias("w")).count()
    assert sorted((r.w.start is None, r.w.end is None) for r in windows.selectExpr(
        "struct(unix_micros(w.start) AS start, unix_micros(w.end) AS end) AS w").collect()) == [(False, False), (False, True), (True, True)]
