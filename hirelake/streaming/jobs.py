"""Structured Streaming jobs over landed files: curation, embedding, tracker folds, sync.

Each job reads a folder of Parquet files as a stream with its declared schema and
applies every micro-batch with ``foreachBatch``.  Progress lives in the stream's
checkpoint; every batch's effect is a merge that is idempotent (keep-best per key,
order statistics per pair, keyed replace), so a replayed batch after a restart
changes nothing, and each state version is committed by a pointer written last.

Triggers: ``available_now=True`` drains what has landed and stops (run-until-caught-up);
otherwise ``processing_time`` runs periodically until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators import curation as C
from ..operators import embedding as E
from ..operators.profiles import parse_updates, rejected_updates, replace_skills, upsert_profiles
from ..operators.sync import apply_changes, gold_changes
from ..operators.reports import candidate_standing
from ..operators.tracker import PAIR, TrackerBatch, apply_stage_stats, fold_stage_stats
from ..plans.tracker import OUTPUTS, next_tables
from ..rules import DEFAULT_MODEL, ChunkSettings
from ..schemas import FEED_PAGES, JOB_POSTINGS, JOB_VECTORS, PROFILE_UPDATES, SILVER_COLUMNS, TRACKER_ACTIONS
from ..sources import feeds as FD
from ..sources.storage import BatchLog, BucketedState, VersionedTable, mark, marks
from ..session import cut_lineage
from ..sources.vector_index import VectorIndex
from ..sources.vector_store import VectorStore

SERVING_COLUMNS = ["job_id", "dedup_key", "title", "company", "location", "quality_score", "relevance_score",
                   "extracted_skills"]


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
         processing_time: str = "1 minute", timeout: float | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def _reader(spark: SparkSession, schema, source: str, files_per_batch: int):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def spread(batch: DataFrame) -> DataFrame:
    """A batch's rows in partitions of limited size, however large the files are that it came in."""
    return batch.hint("rebalance")


class _Applied:
    """Batch ids whose effect is committed, kept as markers beside the state they guard."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def done(self, batch_id: int) -> bool:
        return str(batch_id) in marks(self.spark, self.path)

    def mark(self, batch_id: int) -> None:
        mark(self.spark, self.path, str(batch_id))


def silver_state(spark: SparkSession, work: str) -> BucketedState:
    """Keep-best Silver rows per ``dedup_key``, bucketed so a batch rewrites only its buckets."""
    return BucketedState(spark, f"{work}/silver_state", "dedup_key")


def merge_silver(state: BucketedState, candidates: DataFrame) -> DataFrame:
    """Keep the best row per ``dedup_key`` over the state and a batch of scored rows."""
    state.merge(candidates.select(*SILVER_COLUMNS), lambda df: C.keep_best_per_key(df).select(*SILVER_COLUMNS))
    return state.read()


# ---------------------------------------------------------------- curation

def stream_curation(spark: SparkSession, source: str, work: str, run_id: str, files_per_batch: int = 1,
                    available_now: bool = True) -> DataFrame:
    """Curate feed pages as they land; returns Gold over everything seen so far."""
    state = silver_state(spark, work)
    applied = _Applied(spark, f"{work}/_APPLIED")

    def handle(batch: DataFrame, batch_id: int):
        if applied.done(batch_id):
            return
        classified = FD.read_feed_pages(batch)
        BatchLog(spark, f"{work}/quarantine").add(batch_id, FD.rejected_pages(classified))
        normalized = FD.union_sources(FD.normalize_remoteok(classified), FD.normalize_adzuna(classified),
                                      check_empty=False)
        scored = C.score_postings(C.bronze_jobs(normalized, run_id)).select(*SILVER_COLUMNS)
        merge_silver(state, scored)
        applied.mark(batch_id)

    _run(_reader(spark, FEED_PAGES, source, files_per_batch), handle, f"{work}/checkpoint", available_now)
    return C.to_gold(state.read())


# ---------------------------------------------------------------- embedding

def stream_embed_backfill(spark: SparkSession, source: str, work: str, run_id: str, store: VectorStore,
                          model: str = DEFAULT_MODEL, settings: ChunkSettings = ChunkSettings(),
                          files_per_batch: int = 1, available_now: bool = True, encoder=None) -> DataFrame:
    """Embed each Gold posting once per model as postings land; returns the model's vectors."""
    state = silver_state(spark, work)
    applied = _Applied(spark, f"{work}/_APPLIED")

    def handle(batch: DataFrame, batch_id: int):
        if applied.done(batch_id):
            return
        scored = C.score_postings(C.bronze_jobs(spread(batch), run_id)).select(*SILVER_COLUMNS)
        gold = C.to_gold(merge_silver(state, scored))
        name = f"stream-{batch_id}"
        if not store.has_batch(name):
            rows = E.embed_pending(gold, store.log(), model, settings, encoder=encoder)
            store.append(rows, name)
        applied.mark(batch_id)

    _run(_reader(spark, JOB_POSTINGS, source, files_per_batch), handle, f"{work}/checkpoint", available_now)
    return store.current().where(F.col("model_name") == model).select(
        "job_id", "chunk_index", "model_name", "chunk_text", "embedding")


def stream_vector_index(spark: SparkSession, source: str, work: str, files_per_batch: int = 1,
                        available_now: bool = True) -> DataFrame:
    """Keep the stored search index current as chunk vectors are written; returns each chunk's cell."""
    index = VectorIndex(spark, f"{work}/index")
    _run(_reader(spark, JOB_VECTORS, source, files_per_batch), lambda batch, batch_id: index.add(batch, str(batch_id)),
         f"{work}/checkpoint", available_now)
    return index.entries().select("embedding_id", "model_name", "cell")


# ---------------------------------------------------------------- tracker

def stream_tracker_actions(spark: SparkSession, source: str, work: str, gold: DataFrame, profiles: DataFrame,
                           applications: DataFrame, files_per_batch: int = 1,
                           available_now: bool = True) -> DataFrame:
    """Fold stage actions into applications as they arrive, late and replayed ones included.

    State is the per-pair stage statistics table, bucketed by pair; merging a batch is
    associative, so the result equals folding all actions at once in (ts, seq) order, and a
    batch rewrites only the buckets of the pairs it touches.
    """
    state = BucketedState(spark, f"{work}/stage_state", ["profile_id", "job_id"])
    applied = _Applied(spark, f"{work}/_APPLIED")
    # The posting and profile sides are static for the stream: materialize them once.
    gold = cut_lineage(gold.select("job_id", "dedup_key", "company", "title", "quality_score"))
    profiles = cut_lineage(profiles.select("profile_id"))
    empty = spark.createDataFrame([], "saved_job_id bigint, profile_id bigint, job_id string, notes string, "
                                      "saved_at timestamp")
    empty_notes = spark.createDataFrame([], "note_id bigint, application_id bigint, note_text string, "
                                            "created_at timestamp")

    def handle(batch: DataFrame, batch_id: int):
        if applied.done(batch_id):
            return
        tb = TrackerBatch(batch, gold, profiles, empty, applications, empty_notes)
        # Whether a note has an application is for the job that stores notes to say.
        BatchLog(spark, f"{work}/rejected").add(batch_id, tb.checked().where(F.col("reason").isNotNull()).select(
            "seq", "ts", "channel", "action", "profile_id", "job_id", "reason"))
        state.merge(tb.stage_stats(), fold_stage_stats)
        applied.mark(batch_id)

    _run(_reader(spark, TRACKER_ACTIONS, source, files_per_batch), handle, f"{work}/checkpoint", available_now)
    snapshots = C.gold_by_job(gold).select("job_id", F.col("company").alias("_g_company"),
                                           F.col("title").alias("_g_title"))
    if not state.exists():
        return applications
    return apply_stage_stats(applications, state.read(), snapshots).select(*applications.columns)


class TrackerState:
    """The five tracker tables under a stream of actions, kept as what each batch wrote for the pairs it touched.

    A late action can change whatever its (profile, job) pair had before: bookmarks, the application, which notes
    find one, audit rows and refusals.  So a batch computes its pairs anew from all their actions, and appends the
    result; a pair's rows are those of the last batch that touched it, or the given ones.  No other pair is rewritten.
    """

    def __init__(self, spark: SparkSession, work: str, saved: DataFrame, applications: DataFrame, notes: DataFrame):
        self.given = {"saved_jobs": saved, "applications": applications, "interview_notes": notes}
        self.actions = BatchLog(spark, f"{work}/actions")
        self.tables = {name: BatchLog(spark, f"{work}/{name}") for name in OUTPUTS}

    def apply(self, batch: DataFrame, batch_id: int, gold: DataFrame, profiles: DataFrame) -> None:
        """Add a batch of actions; one that was added before, wholly or in part, is completed but not repeated."""
        self.actions.add(batch_id, batch.withColumn("batch", F.lit(batch_id)))
        pairs = cut_lineage(batch.select(*PAIR).distinct())
        own = lambda table: table.join(pairs, PAIR, "left_semi")
        seen = cut_lineage(own(self.actions.read()).drop("batch").dropDuplicates(["seq"]))
        # All five tables start from the validated actions, so these are worked out once.
        actions = TrackerBatch(seen, gold, profiles, own(self.given["saved_jobs"]), own(self.given["applications"]),
                               self.given["interview_notes"].limit(0)).materialize()
        tables = next_tables(actions)
        # Notes and audit rows carry the number of their action, which names the pair.
        for name, number in (("interview_notes", "note_id"), ("agent_action_log", "action_id")):
            tables[name] = tables[name].drop("profile_id").join(seen.select(F.col("seq").alias(number), *PAIR), number)
        for name, rows in tables.items():
            self.tables[name].add(batch_id, rows.withColumn("batch", F.lit(batch_id)))
        actions.release()

    def read(self, name: str) -> DataFrame:
        """The current rows of a table; audit rows and refusals need a first batch."""
        given = self.given.get(name)
        if not self.actions.exists():
            return given
        last = self.actions.read().groupBy(*PAIR).agg(F.max("batch").alias("batch"))
        rows = self.tables[name].read().join(last, [*PAIR, "batch"], "left_semi").drop("batch")
        if given is None:
            return rows.drop("job_id") if name == "agent_action_log" else rows
        kept = given if name == "interview_notes" else given.join(last, PAIR, "left_anti")
        return kept.unionByName(rows.select(*given.columns))


def stream_tracker_state(spark: SparkSession, source: str, work: str, gold: DataFrame, profiles: DataFrame, saved: DataFrame,
                         applications: DataFrame, notes: DataFrame, files_per_batch: int = 1, available_now: bool = True) -> DataFrame:
    """Keep bookmarks, applications, notes, audit log and refusals current; returns where each candidate stands.

    Whatever the arrival order, batch bounds, repeats or restarts, the tables equal those of one run over all actions.
    """
    state = TrackerState(spark, work, saved, applications, notes)
    applied = _Applied(spark, f"{work}/_APPLIED")
    gold = cut_lineage(gold.select("job_id", "dedup_key", "company", "title", "quality_score"))
    profiles = cut_lineage(profiles.select("profile_id"))

    def handle(batch: DataFrame, batch_id: int):
        if not applied.done(batch_id):
            state.apply(batch, batch_id, gold, profiles)
            applied.mark(batch_id)

    _run(_reader(spark, TRACKER_ACTIONS, source, files_per_batch), handle, f"{work}/checkpoint", available_now)
    return candidate_standing(*(state.read(name) for name in ("saved_jobs", "applications", "interview_notes")))


# ---------------------------------------------------------------- profiles

def stream_profile_updates(spark: SparkSession, source: str, work: str, profiles: DataFrame, skills: DataFrame,
                           files_per_batch: int = 1, available_now: bool = True) -> DataFrame:
    """Apply profile write requests as they arrive; returns every profile with its skill names.

    The state holds the requests that can still matter: of those for a known profile, the last by
    (ts, update_id); of those that create profiles, all, since a late request may change whom they write.
    So any arrival order, batch bounds and repeats give what one run over all requests gives.  Every batch
    writes the next profiles and skills tables, and its refused requests with their reason.
    """
    given = cut_lineage(profiles)
    known = given.select(F.col("profile_id").alias("_known"))
    state = BucketedState(spark, f"{work}/requests", "slot", schema=StructType([*PROFILE_UPDATES.fields, StructField("slot", LongType())]))
    tables = {name: VersionedTable(spark, f"{work}/{name}") for name in ("profiles", "profile_skills")}
    applied = _Applied(spark, f"{work}/_APPLIED")

    def last_per_slot(requests: DataFrame) -> DataFrame:
        fields = [f for f in requests.columns if f != "slot"]
        return requests.groupBy("slot").agg(F.max_by(F.struct(*fields), F.struct("ts", "update_id")).alias("r")).select("r.*", "slot")

    def handle(batch: DataFrame, batch_id: int):
        if applied.done(batch_id):
            return
        BatchLog(spark, f"{work}/rejected").add(batch_id, rejected_updates(batch))
        accepted = batch.join(parse_updates(batch).where("reason IS NULL").select("update_id").distinct(), "update_id", "left_semi")
        # Known profiles share a slot by their id; every other request has one of its own, below zero.
        state.merge(accepted.join(known, F.col("profile_id") == F.col("_known"), "left").select(
            *PROFILE_UPDATES.fieldNames(), F.coalesce("_known", -F.col("update_id") - 1).alias("slot")), last_per_slot)
        requests = state.read().drop("slot")
        tables["profiles"].commit(upsert_profiles(given, requests))
        tables["profile_skills"].commit(replace_skills(given, skills, requests))
        applied.mark(batch_id)

    _run(_reader(spark, PROFILE_UPDATES, source, files_per_batch), handle, f"{work}/checkpoint", available_now)
    current = {name: table.read() if table.exists() else start for (name, table), start in zip(tables.items(), (given, skills), strict=True)}
    names = current["profile_skills"].groupBy("profile_id").agg(F.array_sort(F.collect_list("skill_name")).alias("skills"))
    return current["profiles"].join(names, "profile_id", "left").withColumn(
        "skills", F.coalesce("skills", F.array().cast("array<string>"))).select(*given.columns, "skills")


# ---------------------------------------------------------------- serving sync

def incremental_sync(spark: SparkSession, source: str, work: str, run_id: str, files_per_batch: int = 1,
                     available_now: bool = True, processing_time: str = "1 minute") -> DataFrame:
    """Keep the serving copy of Gold current from Gold's change stream.

    After each batch Gold is the keep-best state over all postings so far; its changes
    against the current serving version are applied by ``job_id`` and committed as the
    next serving version, guarded by the batch id so a replay is a no-op.
    """
    state = silver_state(spark, work)
    serving = VersionedTable(spark, f"{work}/serving")
    applied = _Applied(spark, f"{work}/_APPLIED")

    def handle(batch: DataFrame, batch_id: int):
        if applied.done(batch_id):
            return
        scored = C.score_postings(C.bronze_jobs(spread(batch), run_id)).select(*SILVER_COLUMNS)
        gold = C.gold_by_job(C.to_gold(merge_silver(state, scored))).select(*SERVING_COLUMNS)
        # Compared with what is served, not with the state before this batch: if a run stops after
        # the state was merged, its replay still finds every row that the serving copy lacks.
        current = serving.read() if serving.exists() else gold.limit(0)
        serving.commit(apply_changes(current, gold_changes(current, gold, columns=SERVING_COLUMNS[1:])))
        applied.mark(batch_id)

    _run(_reader(spark, JOB_POSTINGS, source, files_per_batch), handle, f"{work}/checkpoint", available_now,
         processing_time)
    return serving.read()


__all__ = ["stream_curation", "stream_embed_backfill", "stream_vector_index", "stream_tracker_actions", "stream_tracker_state",
           "stream_profile_updates", "incremental_sync"]
