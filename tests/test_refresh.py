"""Renewed vectors, scheduled refreshes and matches for every profile."""

from pyspark.sql import functions as F

from hirelake import queries as Q
from hirelake.operators import embedding as E
from hirelake.operators import retrieval as RT
from hirelake.plans import search as PS
from hirelake.plans.embedding import refresh_catalog
from hirelake.rules import DEFAULT_MODEL
from hirelake.sources.storage import VersionedTable
from hirelake.sources.tables import read_table
from hirelake.sources.vector_index import VectorIndex
from hirelake.sources.vector_store import VectorStore


def test_vectors_follow_gold(spark, sf001, tmp_path):
    gold, stored = Q.gold(spark, sf001).cache(), Q.current_vectors(spark, sf001).cache()
    own = stored.where(F.col("model_name") == DEFAULT_MODEL)
    old = {}
    for r in own.collect():
        old.setdefault(r.job_id, {})[r.chunk_index] = (r.chunk_text, r.embedding)
    current = {}
    for r in E.chunk_text(E.semantic_text(Q.C.gold_by_job(gold))).collect():
        current.setdefault(r.job_id, {})[r.chunk_index] = r.chunk_text
    trusted = {r.job_id for r in gold.select("job_id").distinct().collect()}

    def same(job):
        return [t for _, (t, _) in sorted(old.get(job, {}).items())] == [t for _, t in sorted(current.get(job, {}).items())]
    wanted = {(job, i, t, False) for job, parts in old.items() if job not in trusted or same(job) for i, (t, _) in parts.items()}
    wanted |= {(job, i, t, True) for job, parts in current.items() if not same(job) for i, t in parts.items()}
    rows = Q.refresh_embeddings(spark, sf001, target=str(tmp_path)).collect()
    assert sorted((r.job_id, r.chunk_index, r.chunk_text, r.renewed) for r in rows) == sorted(wanted)
    assert all(r.renewed or r.embedding == old[r.job_id][r.chunk_index][1] for r in rows)
    assert any(r.renewed for r in rows)

    table = VersionedTable(spark, f"{tmp_path}/job_vectors").read()
    assert E.stale_embeddings(gold, table).isEmpty() and E.pending_rows(gold, table).isEmpty()
    others = F.col("model_name") != DEFAULT_MODEL
    assert table.where(others).count() == stored.where(others).count()
    log = VectorStore(spark, f"{tmp_path}/renewed")
    embedded = log.log().count()
    again = Q.refresh_embeddings(spark, sf001, target=str(tmp_path))
    assert again.where("renewed").isEmpty() and again.count() == len(rows) and log.log().count() == embedded


def test_every_run_takes_in_new_pages(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "feed_pages").cache()
    store = VectorStore(spark, str(tmp_path / "vectors"))
    few = refresh_catalog(spark, pages.where("source = 'remoteok'"), store, "first", str(tmp_path)).first()
    whole = refresh_catalog(spark, pages, store, "second", str(tmp_path)).first()
    assert whole.gold_rows == Q.curation_run(spark, sf001).count() > few.gold_rows
    serving = VersionedTable(spark, f"{tmp_path}/serving")
    version = serving.current_version()
    assert refresh_catalog(spark, pages, store, "second", str(tmp_path)).first() == whole
    assert serving.current_version() == version


def test_matches_of_every_profile(spark, sf001, tmp_path):
    rows = Q.match_profiles(spark, sf001, target=str(tmp_path)).collect()
    by_profile = {}
    for r in rows:
        by_profile.setdefault(r.profile_id, []).append(r)
    for found in by_profile.values():
        found.sort(key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, len(found) + 1)) and len(found) <= 8
        assert len({r.job_id for r in found}) == len(found)
        assert [r.match_score for r in found] == sorted((r.match_score for r in found), reverse=True)
    profiles, skills = read_table(spark, sf001, "profiles"), read_table(spark, sf001, "profile_skills")
    searches = PS.profile_searches(profiles, skills, 8, DEFAULT_MODEL).cache()
    assert by_profile.keys() == {r.query_id for r in searches.collect()}

    index = VectorIndex(spark, str(tmp_path))
    entries = index.entries().cache()
    exact = {(r.query_id, r.embedding_id) for r in RT.vector_topk(entries.drop("cell", "spill"), searches).collect()}
    probes = RT.probes_for_recall(entries, index.centroids(), searches, sample=30)
    near = {(r.query_id, r.embedding_id) for r in RT.ann_topk(entries, entries, index.centroids(), searches, probes=probes).collect()}
    assert probes < index.centroids().count() and len(near & exact) >= 0.9 * len(exact)
