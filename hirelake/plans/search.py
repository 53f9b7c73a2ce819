"""Whole search jobs: a table of requests in, ranked postings with explanations out.

request table -> usable embeddings -> blocked exact top pool per request (chunks of
Gold postings of the request's model) -> best chunk per posting -> join the posting's
Gold row and the profile's skill set -> blended score -> top k per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import with_group_position
from ..functions.text import round_half_up, strip_unicode
from ..operators import ranking as RK
from ..operators import retrieval as RT
from ..operators.curation import gold_by_job
from ..operators.embedding import resolve_encoder, vector_problem
from ..rules import DEFAULT_MODEL, TOOL_POLICY, WEB_POLICY, SearchPolicy
from ..session import cut_lineage
from ..sources.vector_index import VectorIndex


def candidates(requests: DataFrame, chunks: DataFrame, gold: DataFrame, pool=40) -> DataFrame:
    """Best chunk per (request, posting) inside each request's exact top pool."""
    queries = RT.usable_queries(requests)
    largest = RT.largest_pool(queries, pool)
    pools = RT.vector_topk(RT.gold_chunks(chunks, gold), queries, pool=pool, max_pool=largest, count_from=chunks)
    return RK.best_chunk(pools)


def with_skill_gap(best: DataFrame, requests: DataFrame, gold: DataFrame, profiles: DataFrame,
                   skills: DataFrame, policy: SearchPolicy = WEB_POLICY) -> DataFrame:
    """Attach the posting's Gold columns and the profile's matched and missing skills."""
    if policy.collapse_skill_spaces:
        prof = RK.normalize_skills(profiles, skills, "skill_name", collapse=True)
    else:
        prof = RK.normalize_skills(profiles, skills, "normalized_skill", collapse=False)
    postings = gold_by_job(gold).select(
        "job_id", "title", "company", "location", "apply_url", "quality_score", "relevance_score", "description_text",
        RK.normalize_skill_array(F.col("extracted_skills"), policy.collapse_skill_spaces).alias("_job_skills"))
    req = requests.select("query_id", "profile_id")
    joined = best.join(req, "query_id").join(prof, "profile_id", "left").join(postings, "job_id", "left")
    joined = joined.withColumn("skills", F.coalesce("skills", F.array().cast("array<string>"))) \
                   .withColumn("_job_skills", F.coalesce("_job_skills", F.array().cast("array<string>"))) \
                   .withColumn("_has_skills", F.size("skills") > 0)
    return RK.skill_gap(joined, F.col("skills"), F.col("_job_skills"))


def search(requests: DataFrame, chunks: DataFrame, gold: DataFrame, profiles: DataFrame, skills: DataFrame,
           policy: SearchPolicy = WEB_POLICY) -> DataFrame:
    """Ranked postings for every request of ``policy.channel`` with a usable embedding."""
    reqs = requests.where(F.col("channel") == policy.channel)
    k, pool = RK.policy_k_and_pool(F.col("top_k"), policy)
    reqs = reqs.withColumn("_k", k).withColumn("_pool", pool)
    best = candidates(reqs.withColumn("embedding", F.col("embedding")), chunks, gold, pool=F.col("_pool"))
    gap = with_skill_gap(best, reqs, gold, profiles, skills, policy)
    scored = RK.match_score(gap, policy)
    ranked = RK.rank_matches(scored.join(reqs.select("query_id", "_k"), "query_id"), F.col("_k"), policy,
                             max_k=policy.k_max)
    return ranked


def search_jobs(requests, chunks, gold, profiles, skills) -> DataFrame:
    """Web search output: scores, skill gap and the best chunk's text."""
    ranked = search(requests.where(refusal().isNull()), chunks, gold, profiles, skills, WEB_POLICY)
    texts = chunks.select("embedding_id", "chunk_text")
    return ranked.join(texts, "embedding_id", "left").select(
        "query_id", "rank", "job_id", "title", "company", "location", "quality_score", "relevance_score",
        round_half_up(F.col("_s"), 4).alias("similarity"), round_half_up(F.col("_overlap"), 4).alias("skill_overlap"),
        "match_score", "matched_skills", "missing_skills", "chunk_index", "chunk_text", "weights")


def search_alerts(requests: DataFrame, chunks: DataFrame, gold: DataFrame, old_gold: DataFrame, profiles: DataFrame,
                  skills: DataFrame) -> DataFrame:
    """Postings new to Gold that fit the web searches of each profile, best fit first.

    Every search is ranked again among the chunks of postings that ``gold`` has and ``old_gold`` lacks, so older
    postings take no place.  A posting that several searches of a profile find is reported once, with the search
    that it fits best.
    """
    new_ids = gold.select("job_id").distinct().join(old_gold.select("job_id"), "job_id", "left_anti")
    new_chunks = cut_lineage(RT.gold_chunks(chunks, new_ids))
    found = search(requests.where(refusal().isNull()), new_chunks, gold, profiles, skills, WEB_POLICY)
    shown = ["query_id", "title", "company", "apply_url", "quality_score", "similarity", "match_score", "matched_skills", "missing_skills"]
    best = found.withColumn("similarity", round_half_up(F.col("_s"), 4)).groupBy("profile_id", "job_id").agg(
        F.min_by(F.struct(*shown), F.struct(-F.col("match_score"), "query_id")).alias("best")).select("profile_id", "job_id", "best.*")
    order = [F.col("match_score").desc(), F.col("quality_score").desc(), F.col("job_id").asc()]
    return with_group_position(best, ["profile_id"], order).select("profile_id", "pos", "job_id", *shown)


def search_jobs_compact(requests, chunks, gold, profiles, skills) -> DataFrame:
    """Tool search output: fixed weights and a 700-character description preview."""
    ranked = search(requests, chunks, gold, profiles, skills, TOOL_POLICY)
    return ranked.select(
        "query_id", "rank", "job_id", "title", "company", "location", "quality_score",
        round_half_up(F.col("_s"), 4).alias("similarity"), "match_score", "matched_skills", "missing_skills",
        F.substring(F.coalesce(F.col("description_text"), F.lit("")), 1, 700).alias("preview"))


def profile_searches(profiles: DataFrame, skills: DataFrame, k: int, model: str, encoder=None) -> DataFrame:
    """One web search per profile, for its headline, roles, skills and résumé; none if all are blank."""
    names = skills.groupBy("profile_id").agg(F.array_sort(F.collect_list("skill_name")).alias("_skills"))
    text = strip_unicode(F.concat_ws(" ", "headline", F.array_join("target_roles", " "), F.array_join("_skills", " "), "resume_text"))
    asked = profiles.join(names, "profile_id", "left").select("profile_id", text.alias("query_text")).where(F.length("query_text") > 0)
    return asked.select(F.col("profile_id").alias("query_id"), "profile_id", "query_text", F.lit(k).alias("top_k"),
                        F.lit(model).alias("model_name"), resolve_encoder(model, encoder).encode(F.col("query_text")).alias("embedding"))


def match_profiles(profiles: DataFrame, skills: DataFrame, gold: DataFrame, index: VectorIndex, k: int = 8, model: str = DEFAULT_MODEL,
                   probes: int | None = None, policy: SearchPolicy = WEB_POLICY, encoder=None) -> DataFrame:
    """The ``k`` best-fitting Gold postings of every profile, with the skills it has and lacks.

    ``index`` holds the chunks of ``gold``.  Profiles are grouped by the cells they probe, so each chunk is
    read once for all of them.  Unless ``probes`` fixes how many cells that are, as many are searched as find
    95 % of the true nearest chunks of a sample of profiles.
    """
    k_col, pool = RK.policy_k_and_pool(F.col("top_k"), policy)
    searches = cut_lineage(profile_searches(profiles, skills, k, model, encoder)).withColumn("_k", k_col).withColumn("_pool", pool)
    entries = index.entries()
    if probes is None:
        probes = RT.probes_for_recall(entries, index.centroids(), searches, RT.largest_pool(searches, F.col("_pool")))
    found = RT.ann_topk(entries, entries, index.centroids(), searches, pool=F.col("_pool"), probes=probes)
    gap = with_skill_gap(RK.best_chunk(found), searches, gold, profiles, skills, policy)
    scored = RK.match_score(gap, policy).join(searches.select("query_id", "_k"), "query_id")
    ranked = RK.rank_matches(scored, F.col("_k"), policy, max_k=policy.k_max)
    return ranked.select("profile_id", "rank", "job_id", "title", "company", "quality_score", round_half_up(F.col("_s"), 4).alias("similarity"),
                         round_half_up(F.col("_overlap"), 4).alias("skill_overlap"), "match_score", "matched_skills", "missing_skills")


def refusal() -> Column:
    """Why a web request is refused before ranking, or null: blank text, or an unusable vector."""
    text, vector = strip_unicode(F.col("query_text")), F.col("embedding")
    return (F.when(text.isNull() | (text == ""), F.lit("blank_text")).when(vector.isNull(), F.lit("no_vector"))
            .otherwise(vector_problem(vector)))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Refused web requests, each with the first rule it breaks."""
    return requests.where(F.col("channel") == WEB_POLICY.channel).withColumn("reason", refusal()) \
        .where(F.col("reason").isNotNull()).select("query_id", "profile_id", "requested_at", "reason")
