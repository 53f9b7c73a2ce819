"""Text encoders, vector validation, the vector-table fold and incremental embedding.

The encoder is a protocol: anything with ``name``, ``dim`` and ``encode(text_col)``
returning an ``array<float>`` Column.  The built-in ``HashingEncoder`` is a lexical
stand-in (signed feature hashing of word unigrams and bigrams, Weinberger et al. 2009):
tokens are hashed in the JVM and only the array of 64-bit hashes crosses to an
Arrow-batched pandas UDF that scatters them into a unit vector with NumPy.  It is
deterministic across processes, batches and partitions, but it is not semantic; a
pretrained sentence encoder can be plugged in through the same protocol.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

from ..rules import DEFAULT_MODEL, VECTOR_DIM, ChunkSettings
from .chunking import chunk_text, semantic_text

VECTOR_KEY = ["job_id", "chunk_index", "model_name"]


def _scatter(hashes: pd.Series, dim: int) -> pd.Series:
    lengths = hashes.map(len).to_numpy()
    n = len(lengths)
    flat = np.concatenate([np.asarray(h, dtype=np.int64) for h in hashes]) if n else np.zeros(0, np.int64)
    flat = flat.view(np.uint64)
    rows = np.repeat(np.arange(n), lengths)
    bucket = (flat % np.uint64(dim)).astype(np.int64)
    sign = np.where((flat >> np.uint64(63)) == 1, -1.0, 1.0)
    mat = np.bincount(rows * dim + bucket, weights=sign, minlength=n * dim).reshape(n, dim)
    norms = np.linalg.norm(mat, axis=1)
    empty = norms == 0
    if empty.any():
        # All hashes cancelled out: fall back to the first token's bucket.
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        for i in np.nonzero(empty)[0]:
            mat[i, :] = 0.0
            mat[i, int(bucket[starts[i]]) if lengths[i] else 0] = 1.0
        norms = np.linalg.norm(mat, axis=1)
    mat = (mat / norms[:, None]).astype(np.float32)
    return pd.Series(list(mat))


def _scatter_udf(dim: int):
    @pandas_udf(ArrayType(FloatType()))
    def scatter(hashes: pd.Series) -> pd.Series:
        return _scatter(hashes, dim)
    return scatter


class HashingEncoder:
    """Signed feature hashing of lower-cased word unigrams and bigrams into ``dim`` floats."""

    def __init__(self, name: str = DEFAULT_MODEL, dim: int = VECTOR_DIM):
        self.name = name
        self.dim = dim
        self._udf = _scatter_udf(dim)

    def tokens(self, text: Column) -> Column:
        words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)[^\w]+"),
                         lambda w: F.length(w) > 0)
        n = F.size(words)
        bigrams = F.zip_with(F.slice(words, 1, F.greatest(n - 1, F.lit(0))),
                             F.slice(words, 2, F.greatest(n - 1, F.lit(0))),
                             lambda a, b: F.concat(a, F.lit(" "), b))
        all_tokens = F.concat(words, F.when(n > 1, bigrams).otherwise(F.array().cast("array<string>")))
        return F.when(F.size(all_tokens) > 0, all_tokens).otherwise(F.array(F.lit("\u0000")))

    def encode(self, text: Column) -> Column:
        salt = F.lit(self.name + "\u0001")
        hashes = F.transform(self.tokens(text), lambda t: F.xxhash64(F.concat(salt, t)))
        return self._udf(hashes)


def resolve_encoder(model: str, encoder=None):
    return encoder if encoder is not None else HashingEncoder(model)


# ---------------------------------------------------------------- vectors

def vector_problem(vec: Column, dim: int = VECTOR_DIM) -> Column:
    """First failing check of a stored vector, or null when it is usable."""
    non_finite = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    zero = F.forall(vec, lambda x: x == 0)
    return (F.when(vec.isNull() | (F.size(vec) != dim), F.lit("wrong_dimension"))
            .when(non_finite, F.lit("non_finite"))
            .when(zero, F.lit("zero_vector")))


def vector_literal(vec: Column) -> Column:
    """``[v1,v2,…]`` with each float written in fixed point with 9 decimals."""
    return F.concat(F.lit("["), F.array_join(F.transform(vec, lambda x: F.format_string("%.9f", x.cast("double"))),
                                             ","), F.lit("]"))


def validate_vectors(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Check dimension and finiteness; render valid vectors in the export text form."""
    checked = vectors.withColumn("reason", vector_problem(F.col("embedding"), dim))
    return checked.select("embedding_id", F.col("reason").isNull().alias("valid"), "reason",
                          F.when(F.col("reason").isNull(), vector_literal(F.col("embedding")))
                          .alias("vector_text"))


def valid_vectors(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    return vectors.where(vector_problem(F.col("embedding"), dim).isNull())


def invalid_vectors(vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Quarantine rows: invalid vectors with their reason."""
    return vectors.withColumn("reason", vector_problem(F.col("embedding"), dim)).where(F.col("reason").isNotNull())


def upsert_embeddings(log: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Fold a log of vector writes into one row per (job_id, chunk_index, model_name).

    The id comes from the key's first write and text, vector and time from its last,
    both ordered by (created_at, embedding_id).  The fold is a grouped ``min_by`` /
    ``max_by``, so it aggregates map-side and is the same for any split of the log.
    """
    valid = valid_vectors(log, dim)
    order = F.struct("created_at", "embedding_id")
    folded = valid.groupBy(*VECTOR_KEY).agg(
        F.min_by("embedding_id", order).alias("embedding_id"),
        F.max_by(F.struct("chunk_text", "embedding", "created_at"), order).alias("_last"))
    return folded.select("embedding_id", "job_id", "chunk_index", F.col("_last.chunk_text").alias("chunk_text"),
                         F.col("_last.embedding").alias("embedding"), "model_name",
                         F.col("_last.created_at").alias("created_at"))


# ---------------------------------------------------------------- incremental embedding

def pending_order() -> list[Column]:
    return [F.col("quality_score").desc(), F.col("published_at").desc_nulls_last(), F.col("job_id").asc(),
            F.col("dedup_key").asc()]


def pending_rows(gold: DataFrame, vectors: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Gold rows whose ``job_id`` has no vector at all for ``model`` (any vector counts)."""
    have = vectors.where(F.col("model_name") == F.lit(model)).select("job_id")
    return gold.join(have, "job_id", "left_anti")


def embed_chunks(chunks: DataFrame, model: str = DEFAULT_MODEL, encoder=None) -> DataFrame:
    """Encode each chunk into a unit vector with the model's encoder."""
    enc = resolve_encoder(model, encoder)
    return chunks.withColumn("model_name", F.lit(model)) \
                 .withColumn("embedding", enc.encode(F.col("chunk_text")))


def embed_queries(requests: DataFrame, encoder_for=None) -> DataFrame:
    """Encode search texts with each request's model; blank web searches are rejected.

    ``encoder_for(model_name)`` returns an encoder; the default is ``HashingEncoder``.
    Requests are grouped by model only logically: one encoder Column per distinct model
    name in the request table.
    """
    models = [r[0] for r in requests.select("model_name").distinct().collect()]
    blank = (F.col("channel") == "web") & (F.col("query_text").isNull()
                                            | (F.length(F.regexp_replace("query_text", r"(?U)[\s\x1c-\x1f]", "")) == 0))
    text = F.coalesce(F.col("query_text"), F.lit(""))
    encoded = F.lit(None).cast("array<float>")
    for m in models:
        enc = encoder_for(m) if encoder_for else HashingEncoder(m)
        encoded = F.when(F.col("model_name") == m, enc.encode(text)).otherwise(encoded)
    return requests.select("query_id", "model_name",
                           F.when(blank, "rejected_blank").otherwise("ok").alias("status"),
                           F.when(~blank, encoded).alias("embedding"))


def stable_embedding_id(job_id: Column, chunk_index: Column, model: Column) -> Column:
    """A deterministic positive id for a (posting, chunk, model) key."""
    return F.abs(F.xxhash64(job_id, chunk_index, model)) % F.lit(2 ** 62)


def first_pending_per_job(pending: DataFrame) -> DataFrame:
    """When a job id is pending twice (two Gold identities), keep its first in pending order."""
    w = Window.partitionBy("job_id").orderBy(*pending_order())
    return pending.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def embed_pending(gold: DataFrame, vectors: DataFrame, model: str = DEFAULT_MODEL,
                  settings: ChunkSettings = ChunkSettings(), created_at=None, encoder=None,
                  limit: int | None = None) -> DataFrame:
    """New vector rows for every pending Gold posting of ``model`` (not yet upserted)."""
    pending = pending_rows(gold, vectors, model)
    if limit is not None:
        pending = pending.orderBy(*pending_order()).limit(limit)
    return embed_postings(first_pending_per_job(pending), model, settings, created_at, encoder)


def embed_postings(postings: DataFrame, model: str = DEFAULT_MODEL, settings: ChunkSettings = ChunkSettings(),
                   created_at=None, encoder=None) -> DataFrame:
    """Vector rows for every chunk of ``postings``, Gold rows with distinct job ids."""
    return embed_new_chunks(chunk_text(semantic_text(postings), settings=settings), model, created_at, encoder)


def embed_new_chunks(chunks: DataFrame, model: str = DEFAULT_MODEL, created_at=None, encoder=None) -> DataFrame:
    """Vector rows for ``chunks`` (job_id, chunk_index, chunk_text), with ids made from their keys."""
    stamped = F.lit(created_at).cast("timestamp") if created_at is not None else F.current_timestamp()
    return embed_chunks(chunks, model, encoder).select(
        stable_embedding_id(F.col("job_id"), F.col("chunk_index"), F.lit(model)).alias("embedding_id"),
        "job_id", "chunk_index", "chunk_text", "embedding", "model_name", stamped.alias("created_at"))


def chunk_digests(chunks: DataFrame) -> DataFrame:
    """``digest`` of each posting's chunk texts in order; equal digests mean equal texts."""
    return chunks.select("job_id", F.struct("chunk_index", F.sha2("chunk_text", 256).alias("hash")).alias("c")) \
        .groupBy("job_id").agg(F.array_sort(F.collect_list("c")).alias("c")) \
        .select("job_id", F.sha2(F.array_join("c.hash", ""), 256).alias("digest"))


def backfill_report(batch: DataFrame, model: str, settings: ChunkSettings, dim: int = VECTOR_DIM) -> DataFrame:
    """One report row over a written batch of new vectors."""
    return batch.agg(F.countDistinct("job_id").alias("jobs_processed"),
                     F.count(F.lit(1)).alias("chunks_embedded")).select(
        "jobs_processed", "chunks_embedded", F.lit(model).alias("model"), F.lit(dim).alias("dimensions"),
        F.lit(settings.size).alias("chunk_size"), F.lit(settings.overlap).alias("chunk_overlap"))


def stale_embeddings(gold: DataFrame, current_vectors: DataFrame, model: str = DEFAULT_MODEL,
                     settings: ChunkSettings = ChunkSettings()) -> DataFrame:
    """Postings whose stored chunk texts differ from the chunks of their current Gold text.

    Compares per posting the ordered list of stored chunk texts with the ordered list of
    current chunk texts (a grouped ``collect`` of one posting's chunks, bounded by its
    text length).  Orphans and unchanged postings give no row.
    """
    w = Window.partitionBy("job_id").orderBy(F.col("quality_score").desc(), F.col("dedup_key").asc())
    one_per_job = gold.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    current = chunk_text(semantic_text(one_per_job), settings=settings).groupBy("job_id").agg(
        F.sort_array(F.collect_list(F.struct("chunk_index", "chunk_text"))).alias("_cur"))
    stored = current_vectors.where(F.col("model_name") == F.lit(model)).groupBy("job_id").agg(
        F.sort_array(F.collect_list(F.struct("chunk_index", "chunk_text"))).alias("_old"))
    both = stored.join(current, "job_id", "left").join(one_per_job.select("job_id"), "job_id", "left_semi")
    both = both.withColumn("_cur", F.coalesce("_cur", F.array().cast(stored.schema["_old"].dataType)))
    changed = F.transform("_old", lambda s: s["chunk_text"]) != F.transform("_cur", lambda s: s["chunk_text"])
    return both.where(changed).select("job_id", F.lit(model).alias("model_name"),
                                      F.size("_old").cast("int").alias("stored_chunks"),
                                      F.size("_cur").cast("int").alias("current_chunks"))
