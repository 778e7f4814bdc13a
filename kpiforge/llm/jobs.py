"""Jobs of the text operators: each reads its table below ``data_dir`` whole and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm import (alignment, compression, language, licences, mixing, near_duplicates, neighbours, packing, repetition,
                          toxicity, vectors, warc)
from kpiforge.sources.storage import materialize, shared_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(folds: int, fold: int) -> Column:
    """True for documents whose id falls in one of ``folds`` equal parts, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is kept out of the training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", in_fold(4, 2).alias("held_out"))
    model = language.fit_languages(docs.where("not held_out"), vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    found = language.identify_language(model, "text")
    return (docs.select("doc_id", "held_out", found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def repetition_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the repetition rules for every document."""
    return repetition.repetition_report(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle_words=2)


def mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and its source's target."""
    plan = mixing.mix_plan(read(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.size("places") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is kept out of the training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", in_fold(3, 1).alias("held_out"))
    labels = read(spark, data_dir, "labels").where(~in_fold(3, 1)).select("doc_id", "toxic")
    grammar = toxicity.fit_toxicity(docs, labels)
    return (docs.select("doc_id", "held_out", toxicity.toxicity(grammar, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is kept out of the training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    learned = compression.fit(docs.where(~in_fold(5, 1)))
    return (compression.score_documents(docs, *learned)
            .select("doc_id", in_fold(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return vectors.near_vectors(read(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives without repeated payloads, and list the records found there."""
    path = warc.new_folder(f"{shared_dir(spark)}/kpiforge")
    pages = read(spark, data_dir, "pages").select(
        F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    warc.write_archives(pages, path, "2025-01-01T00:00:00Z")
    records = materialize(warc.read_archives(spark, path).drop("payload"))
    return warc.resolved(records).select(
        F.col("key").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("original").alias("refers_to"))


def licences_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.find_licences(read(spark, data_dir, "documents"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    return alignment.align(read(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"),
                           vocabulary_file("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
