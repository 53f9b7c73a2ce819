"""Labelled training rows for text classifiers, and scoring of whole tables with a fitted model."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.words import text_blocks

#: A document is held out of training when crc32 of its id, as text, leaves this remainder.
FOLDS, HELD_OUT_FOLD = 5, 0


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label may not be learned from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                  encode: Callable[[list[bytes]], list[bytes]]) -> tuple[list[bytes], np.ndarray]:
    """At most ``limit`` encoded labelled texts, drawn by a hash of their id, and their 0/1 labels.

    Held-out documents and null labels are not learned from.  A document labelled more than once counts with
    its larger label.  The driver holds all codes, so ``encode`` must bound the size of each.
    """
    named = labels.filter(~held_out()).filter(F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    chosen = named.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(limit)
    texts = docs.select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id").select("doc_id", F.col("text").cast("string").alias("text"), "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [c for block in text_blocks(batch.column("text")) for c in encode(block)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(coded, pa.binary()), batch.column("label")], names=["doc_id", "coded", "label"])

    found = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "label").mapInArrow(
        run, "doc_id bigint, coded binary, label int").toArrow().sort_by("doc_id")
    # A repeated id could bring more rows than asked for.
    found = found.slice(0, limit)
    return found["coded"].to_pylist(), found["label"].to_numpy().astype(np.float32)


def score_column(spark: SparkSession, model: object, text: str = "text") -> Column:
    """``model.score`` of every text, called with blocks of UTF-8 texts; a null text is scored as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score(block) for block in text_blocks(texts)]
        return pa.array(np.concatenate(scores or [np.empty(0)]).astype(np.float64))

    return score(F.col(text).cast("string"))


def scored(docs: DataFrame, model: object, threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row; other columns are dropped."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), score_column(docs.sparkSession, model).alias("score")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_odds(share: float) -> float:
    return float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
