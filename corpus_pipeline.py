"""From raw documents to a training corpus: filter, deduplicate, decontaminate, mix.

Each stage takes the session, the documents that the stage before it kept, and the folder with the other
tables.  Its result is written as Parquet and read again by the next one.  Every stage returns an empty table
for an empty one and keeps extra columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import decontamination, mixing, quality, simhash, toxicity
from hirelake.llm.labelled import score_column
from hirelake.llm.words import saved, without


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below 0.5; null and empty texts are scored like any others."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(score_column(spark, model) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a quality score of 0.3 or more; null and empty texts are scored like any others."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(score_column(spark, model) >= 0.3)


def without_rows(docs: DataFrame, refused: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``refused`` names by ``doc_id``.

    For that decision every row gets an id of its own, written down with it.  Rows that share an id or have none
    are therefore judged one by one.
    """
    rows = saved(docs.withColumn("own_row", F.monotonically_increasing_id()), "numbered")
    gone = refused(rows.withColumn("doc_id", F.col("own_row")).drop("own_row"))
    kept = without(rows.select(F.col("own_row").alias("doc_id"), F.struct(*docs.columns).alias("row")), gone)
    return kept.select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the first in the table.

    Repeated rows are duplicates of each other, with or without an id; so are null and empty texts.
    """
    return without_rows(docs, lambda rows: simhash.simhash_groups(rows, shingle=4, max_bits=4).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item, whether they have an id or not."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without_rows(docs, lambda rows: decontamination.benchmark_overlaps(rows, benchmark))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn for the target mix of sources, languages and topics; every row has a draw of its own."""
    return without_rows(docs, lambda rows: mixing.mixed(rows).filter(~F.col("selected")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
