"""Guard, quarantine, counted write, side file and text files."""

from __future__ import annotations


import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logtide.operators.guard import forbid_value
from logtide.operators.rows import map_with_side_file, ship_file, write_counted
from logtide.sinks.text import write_lines
from logtide.sources.text import read_lines, read_text_lines

from .helpers import socket


def test_guard_passes_allowed_values(spark):
    df = socket(spark, ["x", "A", "aa", "a "])
    guarded, _ = forbid_value(df, "line", "a")
    assert guarded.count() == 4


@pytest.mark.parametrize("consume", ["count", "filtered", "collect"])
def test_guard_fires_however_consumed(spark, consume):
    guarded, _ = forbid_value(socket(spark, ["x", "a", "y"]), "line", "a")
    with pytest.raises(PySparkException, match="forbidden value in line"):
        if consume == "count":
            guarded.count()
        elif consume == "filtered":
            guarded.where(F.col("line") == "x").collect()
        else:
            guarded.collect()


def test_counted_write(spark, tmp_path):
    df = socket(spark, ["张三", "李四"])
    target = str(tmp_path / "out")
    assert write_counted(df, target) == 2
    assert write_counted(df, target) == 2  # overwrite: still two lines, counted once
    assert sorted(r.line for r in read_lines(spark, target).collect()) == ["张三", "李四"]


def test_side_file_loaded_by_every_task(spark, tmp_path):
    side = tmp_path / "side.txt"
    side.write_text("k1\nk2\n", encoding="utf-8")
    name = ship_file(spark, str(side))
    df = socket(spark, ["张三", "李四", "x", "y"]).repartition(3)

    def tag(batch: pd.DataFrame, side_lines: list[str]) -> pd.DataFrame:
        return batch.assign(line=batch["line"] + "|" + ",".join(side_lines))

    got = map_with_side_file(df, name, tag).collect()
    assert {r.line.split("|")[1] for r in got} == {"k1,k2"}
    assert sorted(r.line.split("|")[0] for r in got) == ["x", "y", "张三", "李四"]
    unchanged = map_with_side_file(df, name).collect()
    assert sorted(r.line for r in unchanged) == ["x", "y", "张三", "李四"]


def test_text_roundtrip_keeps_every_line(spark, tmp_path):
    lines = ["a", "", " padded ", "İ", "x\r", "é", "é", ""]
    target = str(tmp_path / "lines")
    df = socket(spark, lines)
    write_lines(df, target)
    write_lines(df, target)
    assert sorted(r.line for r in read_lines(spark, target).collect()) == sorted(lines)


def test_text_lines_numbered_per_file(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "edge0").mkdir(parents=True)
    (root / "edge0" / "a.log").write_bytes(b"1,a,1\r\n\n2,b,2\n3,c,3\r\r\n")
    (root / "edge1.log").write_bytes(b"x\ny")
    got = sorted(tuple(r) for r in read_text_lines(spark, str(root)).collect())
    assert got == [
        ("edge0/a.log", 1, "1,a,1"),
        ("edge0/a.log", 2, ""),
        ("edge0/a.log", 3, "2,b,2"),
        ("edge0/a.log", 4, "3,c,3\r"),
        ("edge1.log", 1, "x"),
        ("edge1.log", 2, "y"),
    ]


def test_text_lines_across_file_splits(spark, tmp_path):
    root = tmp_path / "big"
    root.mkdir()
    lines = [f"{i},d{i % 7}.com,{i}" for i in range(20000)]
    (root / "one.log").write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_lines(spark, str(root))
        assert df.rdd.getNumPartitions() > 1
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(lines)}
