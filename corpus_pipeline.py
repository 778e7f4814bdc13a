"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kpiforge.llm import jobs, language, mixing, near_duplicates, packing, repetition
from kpiforge.sources.storage import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or without a clear language."""
    model = language.fit_languages(docs, jobs.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return language.keep_languages(docs, model)


def little_repetition(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.keep_unrepetitive(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_first_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources by weight; documents of heavy sources come up to three times."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("repetition", little_repetition),
    ("near duplicates", one_of_each),
    ("mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents below ``data_dir``. Each stage's table is written to the
    shared checkpoint folder and read again, so a lost machine costs one stage at most."""
    folder = f"{shared_dir(spark)}/kpiforge/corpus/{uuid.uuid4().hex}"
    docs = jobs.read(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
