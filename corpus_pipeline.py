"""The corpus pipeline: raw documents to packed training sequences, in five stored stages.

Each stage takes the documents that the one before kept. Low-quality and toxic documents are
dropped, one document of each group of near-duplicates stays, personal data is hidden, and the
remaining texts are packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import jobs, packing, privacy, scoring, simhash
from logtide.llm.batches import free_name, remainder
from logtide.session import fresh_dir


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = scoring.fit_quality(scoring.labelled(docs, labels, "quality", remainder("doc_id", 5) != 0))
    score = free_name(docs, "score")
    return scoring.with_quality(docs, model, score=score).where(F.col(score) >= 0.3).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = scoring.fit_toxicity(scoring.labelled(docs, labels, "toxic", remainder("doc_id", 3) != 1))
    score = free_name(docs, "score")
    return scoring.with_toxicity(docs, model, score=score).where(F.col(score) < 0.7).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents without an id come last. Rows that repeat an id are documents of their own; of those
    with equal id and text, the one with the smallest other values stays.
    """
    row = free_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicate_groups(rows, key=row, shingle=3, distance=3).select(row, "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = rows.select("doc_id", row).join(groups, row).groupBy("component_id").agg(F.min(order).alias("first"))
    kept = rows.join(first.select(F.col(f"first.{row}").alias(row)), row, "left_semi")
    return kept.groupBy(row).agg(F.min(F.struct(*docs.columns)).alias("kept")).select("kept.*")


def private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with personal data hidden in their texts."""
    return privacy.sanitise(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.packed_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("good_quality", good_quality),
    ("not_toxic", not_toxic),
    ("one_of_each_group", one_of_each_group),
    ("private", private),
    ("packed", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents, each written before the next one reads it."""
    out = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
