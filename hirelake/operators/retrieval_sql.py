"""Reference SQL (DuckDB dialect) for vector validation, the vector fold, exact search and ranking."""

from __future__ import annotations

from .curation_sql import OLD_LAYERS_CTE, SILVER_CTE, UNICODE_SPACE_CLASS, strip_sql

_PROBLEM = """CASE WHEN {v} IS NULL OR len({v}) <> 384 THEN 'wrong_dimension'
     WHEN list_bool_or(list_transform({v}, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
     WHEN list_bool_and(list_transform({v}, lambda x: x = 0)) THEN 'zero_vector' END"""


def problem(col: str) -> str:
    return _PROBLEM.format(v=col)


VALIDATE_VECTORS_SQL = f"""
SELECT embedding_id, ({problem('embedding')}) IS NULL AS valid, {problem('embedding')} AS reason,
       CASE WHEN ({problem('embedding')}) IS NULL
            THEN '[' || array_to_string(list_transform(embedding, lambda x: printf('%.9f', x::DOUBLE)), ',') || ']'
       END AS vector_text
FROM job_vectors"""

VECTORS_CTE = f"""
valid_vectors AS (SELECT * FROM job_vectors WHERE ({problem('embedding')}) IS NULL),
vectors AS (
  SELECT first(embedding_id) OVER (PARTITION BY job_id, chunk_index, model_name
                                   ORDER BY created_at, embedding_id) AS embedding_id,
         job_id, chunk_index, chunk_text, embedding, model_name, created_at
  FROM valid_vectors
  QUALIFY row_number() OVER (PARTITION BY job_id, chunk_index, model_name
                             ORDER BY created_at DESC, embedding_id DESC) = 1
),
queries AS (
  SELECT * FROM search_requests WHERE embedding IS NOT NULL AND ({problem('embedding')}) IS NULL
)"""

UPSERT_EMBEDDINGS_SQL = f"WITH {VECTORS_CTE} SELECT * FROM vectors"

_SIM = """greatest(-1.0, least(1.0, list_dot_product(q.embedding::DOUBLE[], c.embedding::DOUBLE[])
        / (sqrt(list_dot_product(q.embedding::DOUBLE[], q.embedding::DOUBLE[]))
           * sqrt(list_dot_product(c.embedding::DOUBLE[], c.embedding::DOUBLE[])))))"""

COSINE_SIMILARITY_SQL = f"""WITH {VECTORS_CTE}
SELECT q.query_id, c.embedding_id, {_SIM} AS similarity
FROM queries q JOIN vectors c ON q.model_name = c.model_name"""


def _topk_cte(pool_expr: str, request_filter: str = "TRUE", layers: str = SILVER_CTE, postings: str = "SELECT job_id FROM gold") -> str:
    return f"""{layers}, {VECTORS_CTE},
reqs AS (SELECT *, {pool_expr} AS pool FROM queries WHERE {request_filter}),
pool AS (
  SELECT q.query_id, row_number() OVER (PARTITION BY q.query_id ORDER BY {_SIM} DESC, c.embedding_id)::INT AS rank,
         c.embedding_id, c.job_id, c.chunk_index, {_SIM} AS similarity, q.pool
  FROM reqs q JOIN vectors c ON q.model_name = c.model_name
  WHERE c.job_id IN ({postings})
  QUALIFY rank <= q.pool
),
best AS (
  SELECT query_id, job_id, rank AS pool_rank, embedding_id, chunk_index, similarity
  FROM pool QUALIFY row_number() OVER (PARTITION BY query_id, job_id ORDER BY rank) = 1
),
gold_one AS (
  SELECT * FROM gold QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY quality_score DESC, dedup_key) = 1
)"""


VECTOR_TOPK_SQL = f"""WITH {_topk_cte('40')}
SELECT query_id, rank, embedding_id, job_id, chunk_index, similarity FROM pool"""

BEST_CHUNK_SQL = f"WITH {_topk_cte('40')} SELECT * FROM best"


def _norm_skill(col: str, collapse: bool) -> str:
    if collapse:
        return f"lower(regexp_replace({strip_sql(col)}, '{UNICODE_SPACE_CLASS}+', ' ', 'g'))"
    return f"lower({col})"


def _scored(collapse: bool, skill_col: str, weights_without: tuple | None) -> str:
    ps = f"""
prof_skills AS (
  SELECT p.profile_id,
         coalesce(list_sort(list_distinct(list(n.s) FILTER (WHERE n.s IS NOT NULL AND n.s <> ''))), []) AS skills
  FROM profiles p LEFT JOIN (SELECT profile_id, {_norm_skill(skill_col, collapse)} AS s FROM profile_skills) n
    ON p.profile_id = n.profile_id
  GROUP BY p.profile_id
),
cand AS (
  SELECT b.*, r.profile_id, g.title, g.company, g.location, g.quality_score, g.relevance_score, g.description_text,
         coalesce(ps.skills, []::VARCHAR[]) AS pskills,
         coalesce(list_sort(list_distinct(list_filter(list_transform(g.extracted_skills,
                  lambda x: {_norm_skill('x', collapse)}), lambda y: y IS NOT NULL AND y <> ''))), []::VARCHAR[]) AS jskills
  FROM best b JOIN reqs r ON b.query_id = r.query_id
  LEFT JOIN prof_skills ps ON r.profile_id = ps.profile_id
  LEFT JOIN gold_one g ON b.job_id = g.job_id
),
gap AS (
  SELECT *, list_sort(list_filter(jskills, lambda x: list_contains(pskills, x))) AS matched_skills,
         list_sort(list_filter(jskills, lambda x: NOT list_contains(pskills, x))) AS missing_skills,
         CASE WHEN len(jskills) = 0 THEN 0.5 ELSE len(list_filter(jskills, lambda x: list_contains(pskills, x)))::DOUBLE
              / len(jskills) END AS overlap,
         greatest(0.0, least(1.0, coalesce(similarity, 0.0))) AS s,
         greatest(0.0, least(1.0, coalesce(quality_score, 0)::DOUBLE / 100.0)) AS q
  FROM cand
),"""
    if weights_without is None:
        w = "0.65::DOUBLE AS ws, 0.25::DOUBLE AS wo, 0.1::DOUBLE AS wq"
    else:
        w = ("CASE WHEN len(pskills) > 0 THEN 0.65 ELSE 0.85 END::DOUBLE AS ws, "
             "CASE WHEN len(pskills) > 0 THEN 0.25 ELSE 0.0 END::DOUBLE AS wo, "
             "CASE WHEN len(pskills) > 0 THEN 0.1 ELSE 0.15 END::DOUBLE AS wq")
    return ps + f"""
weighted AS (SELECT *, {w} FROM gap),
ranked_in AS (
  SELECT *, floor(100.0 * (ws * s + wo * overlap + wq * q) * 10 + 0.5) / 10 AS match_score,
         floor(s * 10000 + 0.5) / 10000 AS similarity_r, floor(overlap * 10000 + 0.5) / 10000 AS overlap_r
  FROM weighted
)"""


_WEB_POOL = "greatest(1, least(4 * least(20, greatest(1, coalesce(top_k, 8))), 80))"
_WEB_K = "least(20, greatest(1, coalesce(top_k, 8)))"
_TOOL_POOL = "greatest(10, least(5 * coalesce(top_k, 5), 60))"
_TOOL_K = "least(10, greatest(1, coalesce(top_k, 5)))"

SKILL_GAP_SQL = f"""WITH {_topk_cte('40')}, {_scored(True, 'skill_name', (0.85, 0.0, 0.15))}
SELECT query_id, job_id, matched_skills, missing_skills, overlap_r AS skill_overlap FROM ranked_in"""

MATCH_SCORE_SQL = f"""WITH {_topk_cte('40')}, {_scored(True, 'skill_name', (0.85, 0.0, 0.15))}
SELECT query_id, job_id, similarity_r AS similarity, match_score,
       {{'similarity': ws, 'skill_overlap': wo, 'quality': wq}} AS weights
FROM ranked_in"""

RANK_MATCHES_SQL = f"""WITH {_topk_cte('40')}, {_scored(True, 'skill_name', (0.85, 0.0, 0.15))}
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY match_score DESC, quality_score DESC NULLS LAST,
                                                         pool_rank)::INT AS rank, job_id, match_score
FROM ranked_in QUALIFY rank <= 8"""

_WEB_RANKED_CTE = f"""{_scored(True, 'skill_name', (0.85, 0.0, 0.15))},
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.query_id ORDER BY match_score DESC, quality_score DESC NULLS LAST,
                                                           pool_rank)::INT AS rank, {_WEB_K} AS k
  FROM ranked_in s JOIN reqs r ON s.query_id = r.query_id
  QUALIFY rank <= k
)"""

SEARCH_JOBS_SQL = f"""WITH {_topk_cte(_WEB_POOL, "channel = 'web'")}, {_WEB_RANKED_CTE}
SELECT r.query_id, r.rank, r.job_id, r.title, r.company, r.location, r.quality_score, r.relevance_score,
       r.similarity_r AS similarity, r.overlap_r AS skill_overlap, r.match_score, r.matched_skills, r.missing_skills,
       r.chunk_index, v.chunk_text, {{'similarity': ws, 'skill_overlap': wo, 'quality': wq}} AS weights
FROM ranked r LEFT JOIN vectors v ON r.embedding_id = v.embedding_id"""

SEARCH_ALERTS_SQL = f"""WITH {_topk_cte(_WEB_POOL, "channel = 'web'", f"{SILVER_CTE}, {OLD_LAYERS_CTE}",
                                        "SELECT job_id FROM gold WHERE job_id NOT IN (SELECT job_id FROM old_gold)")}, {_WEB_RANKED_CTE},
alerts AS (
  SELECT * FROM ranked QUALIFY row_number() OVER (PARTITION BY profile_id, job_id ORDER BY match_score DESC, query_id) = 1
)
SELECT a.profile_id, row_number() OVER (PARTITION BY a.profile_id ORDER BY a.match_score DESC, a.quality_score DESC, a.job_id)::INT AS pos,
       a.job_id, a.query_id, a.title, a.company, g.apply_url, a.quality_score, a.similarity_r AS similarity, a.match_score,
       a.matched_skills, a.missing_skills
FROM alerts a JOIN gold_one g ON a.job_id = g.job_id"""

SEARCH_JOBS_COMPACT_SQL = f"""WITH {_topk_cte(_TOOL_POOL, "channel = 'tool'")},
{_scored(False, 'normalized_skill', None)},
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.query_id ORDER BY match_score DESC, pool_rank)::INT AS rank,
         {_TOOL_K} AS k
  FROM ranked_in s JOIN reqs r ON s.query_id = r.query_id
  QUALIFY rank <= k
)
SELECT query_id, rank, job_id, title, company, location, quality_score, similarity_r AS similarity, match_score,
       matched_skills, missing_skills, substring(coalesce(description_text, ''), 1, 700) AS preview
FROM ranked"""

NORMALIZE_SKILLS_SQL = f"""
SELECT p.profile_id,
       coalesce(list_sort(list_distinct(list(n.s) FILTER (WHERE n.s IS NOT NULL AND n.s <> ''))), []) AS skills
FROM profiles p LEFT JOIN (SELECT profile_id, {_norm_skill('skill_name', True)} AS s FROM profile_skills) n
  ON p.profile_id = n.profile_id
GROUP BY p.profile_id"""

_WORD_CHARACTER = r"\p{L}\p{Nd}_"
UNTAGGED_SKILLS_SQL = f"""WITH {SILVER_CTE},
held AS (SELECT unnest(skills) AS skill, count(*) AS profiles FROM ({NORMALIZE_SKILLS_SQL}) GROUP BY 1),
texts AS (
  SELECT extracted_skills, regexp_replace(lower(concat_ws(' ', coalesce(title, ''), coalesce(company, ''), coalesce(location, ''),
           coalesce(description_text, ''), coalesce(array_to_string(tags, ' '), ''))), '{UNICODE_SPACE_CLASS}+', ' ', 'g') AS t
  FROM gold
)
SELECT skill, count(*) AS mentions, count(*) FILTER (WHERE NOT list_contains(extracted_skills, skill)) AS missed,
       any_value(profiles) AS profiles
FROM held JOIN texts ON contains(t, skill)
  AND regexp_matches(t, '(^|[^{_WORD_CHARACTER}])' || regexp_escape(skill) || '([^{_WORD_CHARACTER}]|$)')
GROUP BY skill HAVING missed > 0"""

REFERENCE_SQL = {
    "validate_vectors": VALIDATE_VECTORS_SQL,
    "upsert_embeddings": UPSERT_EMBEDDINGS_SQL,
    "cosine_similarity": COSINE_SIMILARITY_SQL,
    "vector_topk": VECTOR_TOPK_SQL,
    "skill_gap": SKILL_GAP_SQL,
    "search_jobs": SEARCH_JOBS_SQL,
    "search_alerts": SEARCH_ALERTS_SQL,
    "search_jobs_compact": SEARCH_JOBS_COMPACT_SQL,
}
