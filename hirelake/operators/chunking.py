"""Semantic text of Gold postings and overlapping character windows over it.

Windows are produced with ``sequence`` + ``transform`` + ``posexplode`` in the JVM: one
generator per posting, no Python, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_unicode
from ..rules import ChunkSettings


def semantic_text_col(title: Column, company: Column, location: Column, skills: Column,
                      description: Column) -> Column:
    """``Role: … Company: … Location: … Skills: a, b. Description: …`` with null as ''."""
    def v(c):
        return F.coalesce(c, F.lit(""))
    return F.concat(F.lit("Role: "), v(title), F.lit(". Company: "), v(company), F.lit(". Location: "),
                    v(location), F.lit(". Skills: "), v(F.array_join(skills, ", ")), F.lit(". Description: "),
                    v(description))


def semantic_text(gold: DataFrame) -> DataFrame:
    return gold.select("dedup_key", "job_id", semantic_text_col(
        F.col("title"), F.col("company"), F.col("location"), F.col("extracted_skills"),
        F.col("description_text")).alias("semantic_text"))


def chunk_windows(text: Column, settings: ChunkSettings = ChunkSettings()) -> Column:
    """The non-blank stripped windows of a text, in order (an ``array<string>``).

    With ``stride = size - overlap`` and ``L`` code points there are
    ``max(1, ceil((L - overlap) / stride))`` windows starting at ``i * stride``.
    """
    size, overlap = settings.size, settings.overlap
    stride = size - overlap
    t = strip_unicode(text)
    n = F.greatest(F.lit(1), F.ceil((F.length(t) - F.lit(overlap)) / F.lit(stride)).cast("int"))
    windows = F.transform(F.sequence(F.lit(0), n - 1),
                          lambda i: strip_unicode(F.substring(t, i * stride + 1, size)))
    kept = F.filter(windows, lambda w: F.length(w) > 0)
    return F.when(F.length(t) > 0, kept).otherwise(F.array().cast("array<string>"))


def chunk_text(texts: DataFrame, text_col: str = "semantic_text", keys=("dedup_key", "job_id"),
               settings: ChunkSettings = ChunkSettings()) -> DataFrame:
    """One row per non-blank window: ``keys``, ``chunk_index`` from 0, ``chunk_text``."""
    return texts.select(*keys, F.posexplode(chunk_windows(F.col(text_col), settings))
                        .alias("chunk_index", "chunk_text")) \
                .withColumn("chunk_index", F.col("chunk_index").cast("int"))
