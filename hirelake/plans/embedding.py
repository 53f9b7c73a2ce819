"""Incremental embedding jobs: backfill pending Gold postings and the scheduled refresh."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import embedding as E
from ..operators.chunking import chunk_text, semantic_text
from ..operators.curation import gold_by_job
from ..operators.sync import publish_snapshot
from ..rules import DEFAULT_MODEL, ChunkSettings
from ..schemas import JOB_VECTORS
from ..session import cut_lineage
from ..sources.storage import VersionedTable, mark, marks
from ..sources.vector_store import VectorStore
from . import curation as PC

#: Parts of a run that are embedded and committed one by one.
SLICES = 8


def embed_backfill(spark: SparkSession, gold: DataFrame, store: VectorStore, model: str = DEFAULT_MODEL,
                   settings: ChunkSettings = ChunkSettings(), limit: int | None = None, run_time=None,
                   encoder=None, batch_id: str | None = None, slices: int = SLICES) -> DataFrame:
    """Embed every pending Gold posting of ``model`` and append the vectors to ``store``.

    Pending postings are split into ``slices`` hash slices committed one by one.  After a stop, the
    next run finds the postings of committed slices no longer pending, so at most one slice is
    embedded again.  A run with a ``limit`` is one slice, so that the limit holds for the whole run
    and the first postings in line are taken.  Returns the report row over everything written under
    ``batch_id``.
    """
    run_time = run_time or spark.range(1).select(F.current_timestamp()).first()[0]
    batch_id = batch_id or f"backfill-{model}-{run_time:%Y%m%dT%H%M%S%f}"
    slices = 1 if limit is not None else slices
    pending = E.pending_rows(gold, store.log(), model)
    if limit is not None:
        pending = pending.orderBy(*E.pending_order()).limit(limit)
    pending = cut_lineage(E.first_pending_per_job(pending))
    written = []
    for s in range(slices):
        name = f"{batch_id}-{s}"
        if not store.has_batch(name):
            part = pending.where(F.pmod(F.xxhash64("job_id"), F.lit(slices)) == s)
            store.append(E.embed_postings(part, model, settings, run_time, encoder), name)
        written.append(store.batch(name))
    return E.backfill_report(reduce(DataFrame.unionByName, written), model, settings)


def refresh_embeddings(spark: SparkSession, gold: DataFrame, stored: DataFrame, target: str, model: str = DEFAULT_MODEL,
                       settings: ChunkSettings = ChunkSettings(), encoder=None, slices: int = SLICES) -> DataFrame:
    """Bring ``model``'s stored vectors in line with Gold; returns them with ``renewed`` for those embedded anew.

    ``stored`` is the folded vector table of all models.  A posting whose chunk texts changed loses all its
    rows, left-over chunks included, and gets new ones; postings that Gold lacks keep theirs.  New vectors go
    to a log slice by slice, where a run that follows a stop finds them; the next vector table of all models
    is committed last, under ``target``.
    """
    chunks = cut_lineage(chunk_text(semantic_text(gold_by_job(gold)), settings=settings).select("job_id", "chunk_index", "chunk_text"))
    own = stored.where(F.col("model_name") == model)
    old = E.chunk_digests(own).withColumnRenamed("digest", "old")
    jobs = gold.select("job_id").distinct().join(E.chunk_digests(chunks), "job_id", "left").join(old, "job_id", "left")
    changed = cut_lineage(jobs.where(~F.col("digest").eqNullSafe(F.col("old"))).select("job_id"))
    new = chunks.join(changed, "job_id", "left_semi")
    log = VectorStore(spark, f"{target}/renewed")
    key = ["job_id", "chunk_index", "chunk_text"]
    done = log.log().where(F.col("model_name") == model).select(*key)
    todo = cut_lineage(new.join(done, key, "left_anti"))
    run = uuid.uuid4().hex[:12]
    for s in range(slices):
        part = todo.where(F.pmod(F.xxhash64("job_id"), F.lit(slices)) == s)
        log.append(E.embed_new_chunks(part, model, encoder=encoder), f"{run}-{s}")
    renewed = log.log().where(F.col("model_name") == model).join(new, key, "left_semi").dropDuplicates(key)
    columns = JOB_VECTORS.fieldNames()
    following = stored.join(changed.withColumn("model_name", F.lit(model)), ["job_id", "model_name"], "left_anti").select(
        *columns, F.lit(False).alias("renewed")).unionByName(renewed.select(*columns, F.lit(True).alias("renewed")))
    table = VersionedTable(spark, f"{target}/job_vectors")
    table.commit(following)
    return table.read().where(F.col("model_name") == model).select(
        "job_id", "chunk_index", "model_name", "chunk_text", "embedding", "renewed")


def refresh_catalog(spark: SparkSession, pages: DataFrame, store: VectorStore, run_id: str, target: str,
                    model: str = DEFAULT_MODEL, run_time=None) -> DataFrame:
    """Curate landed pages, embed new Gold postings, publish the serving snapshot.

    Every run has its own layers and stage markers under ``target``, by its ``run_id``.  Called again with
    the same id after a stop, it goes on behind the last finished stage; a new id takes in all pages anew.
    """
    layers, stages = f"{target}/runs/{run_id}", f"{target}/_stages/{run_id}"
    if "curated" not in marks(spark, stages):
        PC.curation_run(spark, pages, run_id, layers)
        mark(spark, stages, "curated")
    gold = spark.read.parquet(f"{layers}/gold")
    report = embed_backfill(spark, gold, store, model, run_time=run_time, batch_id=f"refresh-{run_id}").first()
    mark(spark, stages, "embedded")
    done = marks(spark, stages)
    if "published" not in done and "refused" not in done:
        _, published = publish_snapshot(gold, VersionedTable(spark, f"{target}/serving"))
        mark(spark, stages, "published" if published else "refused")
    return spark.createDataFrame([(gold.count(), report["jobs_processed"], report["chunks_embedded"], "published" in marks(spark, stages))],
                                 "gold_rows bigint, jobs_embedded bigint, chunks_embedded bigint, published boolean")
