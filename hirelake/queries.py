"""Named jobs over a data folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is a folder holding the input tables as ``<name>.parquet``.  Jobs that write
tables write them to a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import chunking as CH
from .operators import curation as C
from .operators import embedding as E
from .operators import retrieval as RT
from .plans import curation as PC
from .plans import search as PS
from .rules import DEFAULT_MODEL, ChunkSettings
from .session import apply_defaults, checkpoint_root, cut_lineage, new_work_dir
from .sources import feeds as FD
from .sources.storage import VersionedTable, table_state
from .sources.tables import read_or_empty, read_table, table_path
from .sources.vector_index import VectorIndex

RUN_ID = "run-00000000"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, base, name)


def _postings(spark, base) -> DataFrame:
    return _t(spark, base, "job_postings")


def gold(spark: SparkSession, base: str, run_id: str = RUN_ID) -> DataFrame:
    """Gold of the posting table (the table every ranking and tracker job trusts)."""
    return C.to_gold(C.silver_jobs(C.bronze_jobs(_postings(spark, base), run_id)))


def current_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The vector log folded to one valid row per posting, chunk and model."""
    return E.upsert_embeddings(_t(spark, base, "job_vectors"))


def _written(spark: SparkSession, rows: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Commit ``rows`` as the next version of table ``name`` under ``target`` and return them as written."""
    table = VersionedTable(spark, f"{target or new_work_dir(spark, name)}/{name}")
    table.commit(rows)
    return table.read()


# ---------------------------------------------------------------- curation rules

def _scored(spark, base) -> DataFrame:
    return C.score_postings(_postings(spark, base))


def collapse_description(spark, base):
    return C.collapse_description(_postings(spark, base)).select("job_id", "ingested_at", "description_text")


def search_text(spark, base):
    return C.with_search_text(C.collapse_description(_postings(spark, base))) \
            .select("job_id", "ingested_at", "search_text")


def quality_score(spark, base):
    return _scored(spark, base).select("job_id", "ingested_at", "quality_score")


def quality_flags(spark, base):
    return _scored(spark, base).select("job_id", "ingested_at", "quality_flags")


def relevance_score(spark, base):
    return _scored(spark, base).select("job_id", "ingested_at", "relevance_score")


def extract_skills(spark, base):
    return _scored(spark, base).select("job_id", "ingested_at", "extracted_skills")


def dedup_key(spark, base):
    return _postings(spark, base).select(
        "job_id", "ingested_at", C.dedup_key_col(F.col("company"), F.col("title"), F.col("location")).alias("dedup_key"))


def classify_jobs(spark, base):
    return _scored(spark, base).select("job_id", "ingested_at", "quality_score", "relevance_score",
                                       "is_high_quality", "is_data_ai_role")


def bronze_jobs(spark, base, run_id: str = RUN_ID):
    return C.bronze_jobs(_postings(spark, base), run_id)


def silver_jobs(spark, base, run_id: str = RUN_ID):
    return C.silver_jobs(bronze_jobs(spark, base, run_id))


def gold_jobs(spark, base, run_id: str = RUN_ID):
    return gold(spark, base, run_id)


def write_layers(spark, base, run_id: str = RUN_ID, target: str | None = None):
    target = target or new_work_dir(spark, "layers")
    layers = PC.write_layers(spark, _postings(spark, base), run_id, target)
    return PC.layer_counts(spark, layers)


def curation_metrics(spark, base, run_id: str = RUN_ID):
    bronze = bronze_jobs(spark, base, run_id)
    silver = C.silver_jobs(bronze)
    return PC.curation_metrics(bronze, silver, C.to_gold(silver), run_id)


# ---------------------------------------------------------------- feeds

def _pages(spark, base):
    return FD.read_feed_pages(_t(spark, base, "feed_pages"))


def read_feed_pages(spark, base, target: str | None = None):
    pages = _pages(spark, base)
    _written(spark, FD.rejected_pages(pages), "rejected_pages", target)
    return FD.page_report(pages)


def _fetched(spark, base, target: str | None) -> DataFrame:
    """All feed requests, fetched once from the recorded answers and written; failed ones are reported beside them."""
    from .sources import http
    target = target or new_work_dir(spark, "feeds")
    fetched = _written(spark, http.fetch_requests(_t(spark, base, "feed_requests"), _t(spark, base, "feed_responses")), "fetched", target)
    _written(spark, http.failed_requests(fetched), "failed_requests", target)
    return fetched


def feed_scan(spark, base, target: str | None = None):
    from .sources.http import fetched_pages
    return fetched_pages(_fetched(spark, base, target))


def ingest_feeds(spark, base, run_id: str = RUN_ID, target: str | None = None):
    target = target or new_work_dir(spark, "ingest")
    return PC.ingest_feeds(spark, _fetched(spark, base, target), run_id, f"{target}/layers")


def normalize_remoteok(spark, base):
    return FD.normalize_remoteok(_pages(spark, base))


def normalize_adzuna(spark, base):
    return FD.normalize_adzuna(_pages(spark, base))


def coerce_salary(spark, base):
    return FD.salaries(_pages(spark, base))


def clean_tags(spark, base):
    return FD.remoteok_tags(_pages(spark, base))


def clean_html(spark, base):
    from .functions.text import clean_html as clean
    html = _postings(spark, base).select("description_html").distinct()
    return html.select("description_html", clean(F.col("description_html")).alias("description_text"))


def union_sources(spark, base):
    pages = _pages(spark, base)
    return FD.union_sources(FD.normalize_remoteok(pages), FD.normalize_adzuna(pages))


def curation_run(spark, base, run_id: str = RUN_ID, target: str | None = None):
    target = target or new_work_dir(spark, "curation")
    gold_df, _ = PC.curation_run(spark, _t(spark, base, "feed_pages"), run_id, target)
    return gold_df


# ---------------------------------------------------------------- chunks and vectors

def pending_jobs(spark, base, run_id: str = RUN_ID, model: str = DEFAULT_MODEL, limit: int | None = None):
    from .functions.ordering import with_position
    pending = E.pending_rows(gold(spark, base, run_id), _t(spark, base, "job_vectors"), model)
    cols = ["dedup_key", "job_id", "company", "title", "location", "description_text", "extracted_skills",
            "quality_score", "published_at"]
    if limit is not None:
        pending = pending.orderBy(*E.pending_order()).limit(limit)
    return with_position(pending.select(*cols), E.pending_order(), "pos").select("pos", *cols)


def semantic_text(spark, base, run_id: str = RUN_ID):
    return CH.semantic_text(gold(spark, base, run_id))


def chunk_text(spark, base, run_id: str = RUN_ID, size: int = 1200, overlap: int = 150):
    return CH.chunk_text(CH.semantic_text(gold(spark, base, run_id)), settings=ChunkSettings(size, overlap))


def embed_chunks(spark, base, run_id: str = RUN_ID, model: str = DEFAULT_MODEL):
    return E.embed_chunks(chunk_text(spark, base, run_id), model).select(
        "dedup_key", "job_id", "chunk_index", "chunk_text", "model_name", "embedding")


def embed_queries(spark, base):
    return E.embed_queries(_t(spark, base, "search_requests"))


def validate_vectors(spark, base, target: str | None = None):
    vectors = _t(spark, base, "job_vectors")
    _written(spark, E.invalid_vectors(vectors), "rejected_vectors", target)
    return E.validate_vectors(vectors)


def upsert_embeddings(spark, base, target: str | None = None):
    return _written(spark, current_vectors(spark, base), "job_vectors", target)


def stale_embeddings(spark, base, run_id: str = RUN_ID, model: str = DEFAULT_MODEL):
    return E.stale_embeddings(gold(spark, base, run_id), current_vectors(spark, base), model)


# ---------------------------------------------------------------- retrieval and ranking

def _queries(spark, base):
    return RT.usable_queries(_t(spark, base, "search_requests"))


def cosine_similarity(spark, base):
    return RT.cosine_similarity(current_vectors(spark, base), _queries(spark, base))


def vector_topk(spark, base, run_id: str = RUN_ID, pool: int = 40):
    vectors = current_vectors(spark, base)
    chunks = RT.gold_chunks(vectors, gold(spark, base, run_id))
    return RT.vector_topk(chunks, _queries(spark, base), pool=pool, count_from=vectors)


def _gap(spark, base, run_id, pool):
    requests = _t(spark, base, "search_requests")
    g = gold(spark, base, run_id)
    best = PS.candidates(requests, current_vectors(spark, base), g, pool=pool)
    return PS.with_skill_gap(best, requests, g, _t(spark, base, "profiles"), _t(spark, base, "profile_skills"))


def skill_gap(spark, base, run_id: str = RUN_ID, pool: int = 40):
    from .functions.text import round_half_up
    return _gap(spark, base, run_id, pool).select(
        "query_id", "job_id", "matched_skills", "missing_skills",
        round_half_up(F.col("_overlap"), 4).alias("skill_overlap"))


def _search_inputs(spark, base, run_id):
    return (_t(spark, base, "search_requests"), current_vectors(spark, base), gold(spark, base, run_id),
            _t(spark, base, "profiles"), _t(spark, base, "profile_skills"))


def search_jobs(spark, base, run_id: str = RUN_ID):
    return PS.search_jobs(*_search_inputs(spark, base, run_id))


def search_alerts(spark, base, run_id: str = RUN_ID, cutoff: str = "2025-10-01T00:00:00Z"):
    """Postings that entered Gold since ``cutoff`` and fit searches that candidates made."""
    requests, vectors, _, profiles, skills = _search_inputs(spark, base, run_id)
    return PS.search_alerts(requests, vectors, cut_lineage(gold(spark, base, run_id)), _gold_before(spark, base, cutoff, run_id), profiles, skills)


def search_jobs_compact(spark, base, run_id: str = RUN_ID):
    return PS.search_jobs_compact(*_search_inputs(spark, base, run_id))


def _of_both(spark, base, refused, given: str, queued: str) -> DataFrame:
    """What ``refused`` finds in the given and in the queued requests, with the name of their table."""
    found = [refused(_t(spark, base, name)).select(F.lit(name).alias("table_name"), "*") for name in (given, queued)]
    return found[0].unionByName(found[1])


def rejected_requests(spark, base, target: str | None = None):
    """Web searches refused before ranking, and why, so that a client can be told."""
    return _written(spark, _of_both(spark, base, PS.rejected_requests, "search_requests", "queued_searches"), "rejected_requests", target)


def match_profiles(spark, base, run_id: str = RUN_ID, model: str = DEFAULT_MODEL, k: int = 8, target: str | None = None):
    """Every candidate's best-fitting postings, found through an index of Gold's chunks."""
    trusted = cut_lineage(gold(spark, base, run_id))
    index = VectorIndex(spark, target or new_work_dir(spark, "gold-index"))
    index.add(E.embed_postings(C.gold_by_job(trusted), model), run_id)
    return PS.match_profiles(_t(spark, base, "profiles"), _t(spark, base, "profile_skills"), trusted, index, k, model)


def _index(spark, base) -> VectorIndex:
    """The stored index of the vector table as it stands; built when its first search finds none."""
    path = table_path(base, "job_vectors")
    index = VectorIndex(spark, f"{checkpoint_root(spark)}/vector-index-{table_state(spark, path)}")
    if not index.exists():
        index.build(cut_lineage(current_vectors(spark, base)))
    return index


def ann_index_build(spark, base, cells: int | None = None, target: str | None = None):
    """Build the search index and store it with its centroids; without ``target``, where searches look for it."""
    apply_defaults(spark)
    root = target or f"{checkpoint_root(spark)}/vector-index-{table_state(spark, table_path(base, 'job_vectors'))}"
    index = VectorIndex(spark, root)
    index.build(cut_lineage(current_vectors(spark, base)), cells)
    return index.entries().select("embedding_id", "model_name", "cell")


def ann_topk(spark, base, run_id: str = RUN_ID, pool: int = 40, probes: int = 8):
    queries, index = _queries(spark, base), _index(spark, base)
    chunks = RT.gold_chunks(index.entries(), gold(spark, base, run_id))
    return RT.ann_topk(chunks, index.entries(), index.centroids(), queries, pool=pool, probes=probes)


def ann_recall(spark, base, run_id: str = RUN_ID, pool: int = 40, probes: int = 8, target: str | None = None):
    """Recall of the stored index against exact search, recorded with the settings used."""
    from .operators.reports import recall
    queries, index = _queries(spark, base), _index(spark, base)
    chunks = cut_lineage(RT.gold_chunks(index.entries(), gold(spark, base, run_id)))
    exact = RT.vector_topk(chunks, queries, pool=pool)
    approx = RT.ann_topk(chunks, index.entries(), index.centroids(), queries, pool=pool, probes=probes)
    cells = index.centroids().groupBy("model_name").agg(F.count("*").alias("cells"))
    found = recall(exact, approx, queries).join(cells, "model_name").select(
        "*", F.lit(pool).alias("pool"), F.lit(probes).alias("probes"), F.current_timestamp().alias("measured_at"))
    return _written(spark, found, "search_recall", target).select("model_name", "queries", "mean_recall")


# ---------------------------------------------------------------- tracker


def list_applications(spark, base):
    from .operators.reports import list_applications as run
    return run(_t(spark, base, "applications"))


def stale_applications(spark, base, as_of: str = "2026-01-01T00:00:00Z", days: int = 7):
    from .operators.reports import stale_applications as run
    return run(_t(spark, base, "applications"), as_of, days)


def stage_board(spark, base):
    from .operators.reports import stage_board as run
    return run(_t(spark, base, "profiles"), _t(spark, base, "applications"))


def _state(spark, base) -> dict:
    names = ("profiles", "profile_skills", "saved_jobs", "applications", "interview_notes", "job_vectors")
    return {n: _t(spark, base, n) for n in names}


def constraint_violations(spark, base):
    from .operators.integrity import constraint_violations as run
    return run(_state(spark, base))


def repair_state(spark, base, target: str | None = None):
    """Bring the tracker's tables in line with their constraints; writes them and the rows set aside as one version."""
    from .operators.integrity import repair_state as run
    from .sources.storage import commit_together
    tables = _state(spark, base)
    del tables["job_vectors"]
    report, repaired, aside = run(tables)
    frames = {"repairs": report, **repaired, **{f"rejected_{name}": rows for name, rows in aside.items()}}
    return commit_together(spark, target or new_work_dir(spark, "repair"), frames)["repairs"]


def purge_profiles(spark, base, ids: tuple = (1,), target: str | None = None):
    from .operators.integrity import purge_profiles as run
    optional = {name: read_or_empty(spark, base, name) for name in ("contacts", "agent_action_log")}
    present = {name: table for name, (table, found) in optional.items() if found}
    report, nxt = run({**_state(spark, base), **present}, list(ids))
    target = target or new_work_dir(spark, "purge")
    for name, df in nxt.items():
        VersionedTable(spark, f"{target}/{name}").commit(df)
    return report


def state_scan(spark, base, run_id: str = RUN_ID):
    from .sources.tables import state_scan as run
    return run(spark, base, gold_builder=lambda: gold(spark, base, run_id))


def catalog_stats(spark, base, run_id: str = RUN_ID):
    from .operators.reports import catalog_stats as run
    return run(lambda: gold(spark, base, run_id))


def activity_stats(spark, base):
    from .operators.reports import activity_stats as run
    return run(_t(spark, base, "profiles"), _t(spark, base, "saved_jobs"), _t(spark, base, "applications"),
               current_vectors(spark, base))


def job_lookup(spark, base, run_id: str = RUN_ID):
    ids = _t(spark, base, "saved_jobs").select("job_id").unionByName(
        _t(spark, base, "applications").select("job_id")).unionByName(
        _t(spark, base, "tracker_actions").select("job_id")).distinct()
    cols = ["dedup_key", "source", "source_url", "apply_url", "company", "title", "location", "salary_min",
            "salary_max", "tags", "description_text", "published_at", "ingested_at", "quality_score",
            "relevance_score", "quality_flags", "extracted_skills", "is_data_ai_role"]
    rows = C.gold_by_job(gold(spark, base, run_id)).select("job_id", F.lit(True).alias("_found"), *cols)
    return ids.join(rows, "job_id", "left").select(
        "job_id", F.coalesce("_found", F.lit(False)).alias("found"), *cols)


# ---------------------------------------------------------------- profiles

def upsert_profiles(spark, base, target: str | None = None):
    from .operators.profiles import upsert_profiles as run
    return _written(spark, run(_t(spark, base, "profiles"), _t(spark, base, "profile_updates")), "profiles", target)


def rejected_updates(spark, base, target: str | None = None):
    """Profile write requests without effect, and why."""
    from .operators.profiles import rejected_updates as run
    return _written(spark, _of_both(spark, base, run, "profile_updates", "queued_profile_updates"), "rejected_updates", target)


def replace_skills(spark, base, target: str | None = None):
    from .operators.profiles import replace_skills as run
    return _written(spark, run(_t(spark, base, "profiles"), _t(spark, base, "profile_skills"), _t(spark, base, "profile_updates")), "profile_skills", target)


def profiles_with_skills(spark, base):
    from .operators.profiles import profiles_with_skills as run
    return run(_t(spark, base, "profiles"), _t(spark, base, "profile_skills"))


def seed_profiles(spark, base, name: str = "Demo Candidate", target: str | None = None):
    from .operators.profiles import seed_profile
    from .rules import DemoProfile
    result, profiles, skills = seed_profile(spark, _t(spark, base, "profiles"), _t(spark, base, "profile_skills"),
                                            DemoProfile(display_name=name))
    if result.first()["created"]:
        target = target or new_work_dir(spark, "seed")
        _written(spark, skills, "profile_skills", target)
        _written(spark, profiles, "profiles", target)
    return result


# ---------------------------------------------------------------- serving copy

def export_json(spark, base, run_id: str = RUN_ID, folder: str | None = None):
    from .operators.sync import export_json as run
    return run(gold(spark, base, run_id), folder or new_work_dir(spark, "export"))


def publish_snapshot(spark, base, run_id: str = RUN_ID, target: str | None = None):
    from .operators.sync import publish_snapshot as run
    report, _ = run(gold(spark, base, run_id), VersionedTable(spark, target or new_work_dir(spark, "serving")))
    return report


def _gold_before(spark, base, cutoff: str, run_id: str) -> DataFrame:
    """Gold as it stood before ``cutoff``."""
    from .functions.time import parse_iso_timestamp
    older = _postings(spark, base).where(parse_iso_timestamp(F.col("ingested_at")) < F.to_timestamp(F.lit(cutoff)))
    return C.to_gold(C.silver_jobs(C.bronze_jobs(older, run_id)))


def gold_changes(spark, base, cutoff: str = "2025-10-01T00:00:00Z", run_id: str = RUN_ID):
    from .operators.sync import gold_changes as run
    return run(_gold_before(spark, base, cutoff, run_id), gold(spark, base, run_id))


def gold_change_log(spark, base, run_id: str = RUN_ID, target: str | None = None):
    """Every day's changes to Gold, as stored; a log already at ``target`` gains the days it lacks."""
    from .operators.change_log import GoldChangeLog
    apply_defaults(spark)
    log = GoldChangeLog(spark, target or new_work_dir(spark, "change-log"))
    log.update(_postings(spark, base), run_id)
    return log.changes().select("version", "fetched_on", "job_id", "change", "dedup_key", "title", "company", "location",
                                "quality_score", "description_text")


# ---------------------------------------------------------------- incremental embedding and refresh

def embed_backfill(spark, base, run_id: str = RUN_ID, model: str = DEFAULT_MODEL, limit: int | None = None,
                   target: str | None = None):
    from .plans.embedding import embed_backfill as run
    from .sources.vector_store import VectorStore
    store = VectorStore(spark, target or new_work_dir(spark, "vectors"), base=table_path(base, "job_vectors"))
    return run(spark, gold(spark, base, run_id), store, model, limit=limit)


def refresh_embeddings(spark, base, run_id: str = RUN_ID, model: str = DEFAULT_MODEL, size: int = 1200, overlap: int = 150,
                       target: str | None = None):
    """Renew the vectors of edited and new postings; runs on one ``target`` build on each other."""
    from .plans.embedding import refresh_embeddings as run
    target = target or new_work_dir(spark, "refreshed")
    table = VersionedTable(spark, f"{target}/job_vectors")
    stored = table.read() if table.exists() else cut_lineage(current_vectors(spark, base))
    return run(spark, gold(spark, base, run_id), stored, target, model, ChunkSettings(size, overlap))


def refresh_catalog(spark, base, run_id: str = RUN_ID, model: str = DEFAULT_MODEL, target: str | None = None):
    from .plans.embedding import refresh_catalog as run
    from .sources.vector_store import VectorStore
    target = target or new_work_dir(spark, "refresh")
    store = VectorStore(spark, f"{target}/vectors", base=table_path(base, "job_vectors"))
    return run(spark, _t(spark, base, "feed_pages"), store, run_id, target, model)
