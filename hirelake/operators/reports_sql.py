"""Reference SQL (DuckDB dialect) for reports, lookups, constraint checks and feed-page checks."""

from __future__ import annotations

from .curation_sql import OLD_LAYERS_CTE, SILVER_CTE
from .retrieval_sql import VECTORS_CTE

_STAGES = "('saved', 'applied', 'interviewing', 'rejected', 'offer', 'withdrawn')"
_GOLD_ONE = """gold_one AS (
  SELECT * FROM gold QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY quality_score DESC, dedup_key) = 1
)"""

LIST_APPLICATIONS_SQL = """
SELECT application_id, profile_id, job_id, company_snapshot AS company, title_snapshot AS title, stage, follow_up_at,
       created_at, updated_at,
       row_number() OVER (PARTITION BY profile_id ORDER BY updated_at DESC, application_id)::INT AS pos
FROM applications"""

STALE_APPLICATIONS_SQL = """
SELECT application_id, profile_id, job_id, company_snapshot AS company, title_snapshot AS title, stage, updated_at,
       floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(updated_at)) / 86400000000)::INT AS days_stale,
       row_number() OVER (PARTITION BY profile_id ORDER BY updated_at, application_id)::INT AS pos
FROM applications
WHERE stage IN ('saved', 'applied', 'interviewing')
  AND updated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 7 DAY"""

STAGE_BOARD_SQL = """
WITH grid AS (SELECT profile_id, unnest(['saved', 'applied', 'interviewing', 'offer']) AS stage FROM profiles),
b AS (
  SELECT profile_id, stage, count(*) AS n, list(application_id ORDER BY updated_at DESC, application_id) AS items
  FROM applications WHERE stage IN ('saved', 'applied', 'interviewing', 'offer') GROUP BY profile_id, stage
)
SELECT g.profile_id, g.stage, coalesce(b.n, 0) AS n, coalesce(b.items, []::BIGINT[]) AS items
FROM grid g LEFT JOIN b ON g.profile_id = b.profile_id AND g.stage = b.stage"""

CATALOG_STATS_SQL = f"""WITH {SILVER_CTE}
SELECT count(*) AS total_jobs, count(*) FILTER (WHERE quality_score >= 80) AS high_quality_jobs,
       CASE WHEN count(quality_score) > 0
            THEN ((20 * sum(quality_score) + count(quality_score)) // (2 * count(quality_score))) / 10.0 END
         AS avg_quality,
       max(ingested_at) AS last_ingested_at
FROM gold"""

ACTIVITY_STATS_SQL = f"""WITH {VECTORS_CTE}
SELECT p.profile_id,
       (SELECT count(*) FROM saved_jobs s WHERE s.profile_id = p.profile_id) AS saved_jobs,
       (SELECT count(*) FROM applications a WHERE a.profile_id = p.profile_id) AS applications,
       (SELECT count(*) FROM vectors) AS embedded_chunks,
       (SELECT count(DISTINCT job_id) FROM vectors) AS embedded_jobs
FROM profiles p"""

PROFILES_WITH_SKILLS_SQL = """
WITH k AS (
  SELECT profile_id, list_sort(list(skill_name)) AS skills, list_sort(list_distinct(list(normalized_skill))) AS ns
  FROM profile_skills GROUP BY profile_id
)
SELECT p.profile_id, p.display_name, p.headline, p.target_roles, p.preferred_locations, p.remote_only, p.min_salary,
       coalesce(k.skills, []::VARCHAR[]) AS skills, coalesce(k.ns, []::VARCHAR[]) AS normalized_skills
FROM profiles p LEFT JOIN k ON p.profile_id = k.profile_id"""

JOB_LOOKUP_SQL = f"""WITH {SILVER_CTE}, {_GOLD_ONE},
ids AS (SELECT job_id FROM saved_jobs UNION SELECT job_id FROM applications UNION SELECT job_id FROM tracker_actions)
SELECT ids.job_id, g.job_id IS NOT NULL AS found, g.dedup_key, g.source, g.source_url, g.apply_url, g.company, g.title,
       g.location, g.salary_min, g.salary_max, g.tags, g.description_text, g.published_at, g.ingested_at,
       g.quality_score, g.relevance_score, g.quality_flags, g.extracted_skills, g.is_data_ai_role
FROM ids LEFT JOIN gold_one g ON ids.job_id = g.job_id"""

SEED_PROFILES_SQL = """
SELECT coalesce(min(profile_id) FILTER (WHERE display_name = 'Demo Candidate'), coalesce(max(profile_id), 0) + 1)
         AS profile_id,
       min(profile_id) FILTER (WHERE display_name = 'Demo Candidate') IS NULL AS created
FROM profiles"""

READ_FEED_PAGES_SQL = """
WITH c AS (
  SELECT *, CASE WHEN source IS NULL OR source NOT IN ('remoteok', 'adzuna') THEN 'unknown_source'
                 WHEN NOT json_valid(payload) THEN 'bad_json'
                 WHEN source = 'remoteok' AND json_type(payload) <> 'ARRAY' THEN 'bad_shape'
                 WHEN source = 'adzuna' AND (json_type(payload) <> 'OBJECT'
                                             OR coalesce(json_type(payload, '$.results'), '') <> 'ARRAY')
                   THEN 'bad_shape' END AS reason
  FROM feed_pages
)
SELECT page_id, source, fetched_at, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
       (CASE WHEN reason IS NULL THEN CASE WHEN source = 'remoteok' THEN json_array_length(payload)
                                           ELSE json_array_length(payload, '$.results') END END)::INT AS n_elements
FROM c"""

PENDING_JOBS_SQL = f"""WITH {SILVER_CTE},
pending AS (
  SELECT * FROM gold
  WHERE job_id NOT IN (SELECT job_id FROM job_vectors WHERE model_name = 'text-encoder-384-a')
)
SELECT row_number() OVER (ORDER BY quality_score DESC, published_at DESC NULLS LAST, job_id, dedup_key) AS pos,
       dedup_key, job_id, company, title, location, description_text, extracted_skills, quality_score, published_at
FROM pending"""

_NOT_NULL = {
    "profiles": ("profile_id", ["display_name", "target_roles", "preferred_locations", "remote_only", "created_at",
                                "updated_at"]),
    "profile_skills": ("skill_id", ["profile_id", "skill_name", "normalized_skill", "created_at"]),
    "saved_jobs": ("saved_job_id", ["profile_id", "job_id", "saved_at"]),
    "applications": ("application_id", ["profile_id", "job_id", "stage", "created_at", "updated_at"]),
    "interview_notes": ("note_id", ["application_id", "note_text", "created_at"]),
    "job_vectors": ("embedding_id", ["embedding_id", "job_id", "chunk_index", "chunk_text", "embedding", "model_name",
                                     "created_at"]),
}
_UNIQUE = {"profile_skills": ["profile_id", "normalized_skill"], "saved_jobs": ["profile_id", "job_id"],
           "applications": ["profile_id", "job_id"], "job_vectors": ["job_id", "chunk_index", "model_name"]}


def _violations() -> str:
    parts = []
    for t, (rid, cols) in _NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, {rid} AS row_id FROM {t} "
                         f"WHERE {c} IS NULL")
    for t, key in _UNIQUE.items():
        rid = _NOT_NULL[t][0]
        k = ", ".join(key)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
        parts.append(f"SELECT '{t}', 'unique:{','.join(key)}', {rid} FROM {t} WHERE {nn} "
                     f"QUALIFY count(*) OVER (PARTITION BY {k}) > 1")
    for t in ("profile_skills", "saved_jobs", "applications"):
        rid = _NOT_NULL[t][0]
        parts.append(f"SELECT '{t}', 'foreign_key:profile_id', {rid} FROM {t} WHERE profile_id IS NOT NULL "
                     f"AND profile_id NOT IN (SELECT profile_id FROM profiles WHERE profile_id IS NOT NULL)")
    parts.append("SELECT 'interview_notes', 'foreign_key:application_id', note_id FROM interview_notes "
                 "WHERE application_id IS NOT NULL AND application_id NOT IN "
                 "(SELECT application_id FROM applications WHERE application_id IS NOT NULL)")
    parts.append(f"SELECT 'applications', 'check:stage', application_id FROM applications "
                 f"WHERE stage IS NOT NULL AND stage NOT IN {_STAGES}")
    parts.append("SELECT 'job_vectors', 'check:chunk_index', embedding_id FROM job_vectors WHERE chunk_index < 0")
    parts.append("SELECT 'job_vectors', 'check:dimension', embedding_id FROM job_vectors "
                 "WHERE embedding IS NOT NULL AND len(embedding) <> 384")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _violations()


def _repairs() -> str:
    marked, reports = [], []
    parents = {"profile_skills": ("profiles", "profile_id"), "saved_jobs": ("profiles", "profile_id"),
               "applications": ("profiles", "profile_id"), "interview_notes": ("applications", "application_id")}
    for t in ("profiles", *parents):
        rid, cols = _NOT_NULL[t]
        rules = f"WHEN {' OR '.join(f'{c} IS NULL' for c in cols)} THEN 'not_null'"
        if t == "applications":
            rules += f" WHEN stage NOT IN {_STAGES} THEN 'check'"
        if t in parents:
            parent, key = parents[t]
            rules += f" WHEN {key} NOT IN (SELECT {key} FROM {parent}_m WHERE reason IS NULL) THEN 'foreign_key'"
        kept = f"min({rid}) OVER (PARTITION BY reason IS NULL, {', '.join(_UNIQUE[t])})" if t in _UNIQUE else rid
        marked.append(f"{t}_m AS (SELECT *, {rid} AS row_id, {kept} AS kept FROM (SELECT *, CASE {rules} END AS reason FROM {t}))")
        reports.append(f"SELECT '{t}' AS table_name, row_id, 'set_aside' AS action, reason, NULL::BIGINT AS kept_id FROM {t}_m "
                       "WHERE reason IS NOT NULL")
        reports.append(f"SELECT '{t}', row_id, 'merged', 'unique', kept FROM {t}_m WHERE reason IS NULL AND kept <> row_id")
    reports.append("SELECT 'interview_notes', n.row_id, 'moved', 'unique', a.kept FROM interview_notes_m n "
                   "JOIN applications_m a USING (application_id) WHERE n.reason IS NULL AND a.kept <> a.row_id")
    return f"WITH {', '.join(marked)}\n" + "\nUNION ALL\n".join(reports)


REPAIR_STATE_SQL = _repairs()

GOLD_CHANGES_SQL = f"""WITH {SILVER_CTE},
{OLD_LAYERS_CTE},
n AS (SELECT * FROM gold QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY quality_score DESC, dedup_key) = 1),
o AS (SELECT * FROM old_gold
      QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY quality_score DESC, dedup_key) = 1),
j AS (
  SELECT coalesce(n.job_id, o.job_id) AS job_id,
         CASE WHEN o.job_id IS NULL THEN 'insert' WHEN n.job_id IS NULL THEN 'delete'
              WHEN (n.source, n.source_native_id, n.source_url, n.apply_url, n.company, n.title, n.location,
                    n.salary_min, n.salary_max, n.tags, n.description_text, n.published_at, n.quality_score,
                    n.relevance_score, n.quality_flags, n.extracted_skills, n.dedup_key, n.is_data_ai_role)
                   IS DISTINCT FROM
                   (o.source, o.source_native_id, o.source_url, o.apply_url, o.company, o.title, o.location,
                    o.salary_min, o.salary_max, o.tags, o.description_text, o.published_at, o.quality_score,
                    o.relevance_score, o.quality_flags, o.extracted_skills, o.dedup_key, o.is_data_ai_role)
              THEN 'update' END AS change,
         CASE WHEN n.job_id IS NULL THEN o.dedup_key ELSE n.dedup_key END AS dedup_key,
         CASE WHEN n.job_id IS NULL THEN o.title ELSE n.title END AS title,
         CASE WHEN n.job_id IS NULL THEN o.company ELSE n.company END AS company,
         CASE WHEN n.job_id IS NULL THEN o.location ELSE n.location END AS location,
         CASE WHEN n.job_id IS NULL THEN o.quality_score ELSE n.quality_score END AS quality_score,
         CASE WHEN n.job_id IS NULL THEN o.description_text ELSE n.description_text END AS description_text
  FROM n FULL OUTER JOIN o ON n.job_id = o.job_id
)
SELECT * FROM j WHERE change IS NOT NULL"""

REFERENCE_SQL = {
    "list_applications": LIST_APPLICATIONS_SQL,
    "stale_applications": STALE_APPLICATIONS_SQL,
    "stage_board": STAGE_BOARD_SQL,
    "catalog_stats": CATALOG_STATS_SQL,
    "activity_stats": ACTIVITY_STATS_SQL,
    "profiles_with_skills": PROFILES_WITH_SKILLS_SQL,
    "job_lookup": JOB_LOOKUP_SQL,
    "seed_profiles": SEED_PROFILES_SQL,
    "read_feed_pages": READ_FEED_PAGES_SQL,
    "pending_jobs": PENDING_JOBS_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "repair_state": REPAIR_STATE_SQL,
    "gold_changes": GOLD_CHANGES_SQL,
}
