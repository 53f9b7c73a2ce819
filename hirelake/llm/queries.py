"""Training-data jobs as functions of (spark, folder) over a folder of ``<table>.parquet`` inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (decontamination, language_model, licenses, mixing, packing, phrases, quality, simhash, spelling, tokens,
                          toxicity, vector_tree)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: four-word shingles, fingerprints at most four bits apart."""
    return simhash.simhash_groups(_table(spark, folder, "documents"), shingle=4, max_bits=4)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, notices and full texts found in every document."""
    return licenses.license_report(licenses.license_matches(_table(spark, folder, "documents")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in tokens of the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return tokens.token_counts(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every embedding whose id is divisible by 20."""
    return vector_tree.nearest_vectors(_table(spark, folder, "embeddings"), lambda c: F.col(c) % 20 == 0, k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling probability of every document for the target mix of sources, languages and topics."""
    return mixing.mixed(_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word frequencies and under the attention model."""
    return language_model.document_scores(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents beside the frequent word that each is a misspelling of."""
    return spelling.spelling_variants(_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2,048 tokens."""
    return packing.packed_sequences(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
