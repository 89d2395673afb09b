"""End-to-end jobs over the stored corpus tables: functions of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import centroids, packing, privacy, scoring, segmentations, shingles, simhash
from logtide.llm.batches import add_columns, remainder
from logtide.llm.html_text import main_text
from logtide.llm.top_products import top_products


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _listed(spans):
    """Spans as text: kind:start:end, comma-joined in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every document by kind, a digest of their places, and all spans to hide."""
    found = privacy.find_personal_data(_documents(spark, folder))
    base = F.filter("spans", lambda s: s["kind"].isin(*privacy.KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packing.packed_documents(_documents(spark, folder), tokenizer_file())


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner products."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), lambda key: key % 100 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over three-word shingles, and its group at three bits or fewer."""
    groups = simhash.near_duplicate_groups(_documents(spark, folder), shingle=3, distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document, for subword regularisation.

    ``decoded_sha256`` is the digest of the text that the pieces spell, which is the document's own.
    """
    model = tokenizer_file("piece_bpe_32k.model")
    found = segmentations.sampled_segmentations(_documents(spark, folder), model, k=2)
    decoded = segmentations.decoded_texts(found, model)
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of the fit."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = scoring.fit_toxicity(scoring.labelled(docs, labels, "toxic", remainder("doc_id", 3) != 1))
    scored = scoring.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the ids is held out of the fit."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    model = scoring.fit_languages(docs.where(remainder("doc_id", 3) != 1))
    scored = scoring.with_language(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "unfamiliar")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of the fit."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = scoring.fit_quality(scoring.labelled(docs, labels, "quality", remainder("doc_id", 5) != 0))
    scored = scoring.with_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = add_columns(pages, "html", "text string", lambda pages: [[main_text(page) for page in pages]])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every 64-component vector's k-means cluster among 40, after five rounds."""
    return centroids.centroid_clusters(spark.read.parquet(f"{folder}/embeddings.parquet"), width=64, k=40, rounds=5)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates: five-word shingle sets that overlap by 85%."""
    return shingles.near_duplicate_documents(_documents(spark, folder), words=5, percent=85)
