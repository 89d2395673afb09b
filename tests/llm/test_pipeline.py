"""Every stage of the corpus pipeline on odd rows, and general helpers of the corpus operators."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtide.llm import batches

# made up for the tests: null and repeated keys, null, empty and very long texts, clashing names
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ROWS = [
    (1, "some plain words of a first text", 0.5, 1), (1, "some plain words of a first text", 0.5, 1), (1, "another text, same id", 0.1, 2),
    (2, None, None, None), (3, "", 0.2, 3), (None, "a text without an id", 0.3, 4), (5, LONG, 0.4, 5), (6, LONG, 0.4, 6),
]
SCHEMA = "doc_id long, text string, score double, `row` int"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i % 2 == 0), int(i % 3 == 0)) for i in range(12)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("n_chars", F.char_length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def _sorted(rows):
    return sorted((tuple(row) for row in rows.collect()), key=str)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:4]])
def test_stages_keep_columns_and_whole_rows(spark, stored, stage):
    docs = spark.read.parquet(f"{stored}/documents.parquet")
    out = stage(spark, docs, stored)
    assert out.columns == docs.columns
    got = _sorted(out)
    if stage is not corpus_pipeline.private:
        assert set(got) <= set(_sorted(docs))
    assert got == _sorted(stage(spark, docs.repartition(5), stored))  # the order of rows doesn't matter
    assert stage(spark, docs.limit(0), stored).count() == 0


def test_one_row_of_each_group_stays(spark, stored):
    docs = spark.read.parquet(f"{stored}/documents.parquet")
    got = corpus_pipeline.one_of_each_group(spark, docs, stored).select("doc_id", F.left("text", F.lit(10)).alias("t"))
    want = [(1, "some plain"), (1, "another te"), (2, None), (None, "a text wit"), (5, LONG[:10])]
    assert _sorted(got) == sorted(want, key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_all_stages(spark, stored):
    assert {"doc_id", "sequence_id", "offset"} <= set(corpus_pipeline.run(spark, stored).columns)


def test_batches_are_cut_by_size_of_text():
    texts = ["a" * 900_000, None, "b" * 5_000_000, "", *["c" * 1000] * 3000]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    parts = [part.column(0).to_pylist() for part in batches.parts(batch, 0)]
    assert [text for part in parts for text in part] == texts
    assert all(len(part) == 1 or sum(len(t or "") for t in part) <= batches.BYTES and len(part) <= batches.ROWS for part in parts)
