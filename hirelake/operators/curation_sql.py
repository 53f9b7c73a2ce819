"""Reference SQL (DuckDB dialect) for the curation rules, Bronze, Silver and Gold.

Each constant states in plain SQL what the matching DataFrame job returns, over views
named after the input tables.  The tests run both and compare.  DuckDB's regex engine
has no look-behind, so whole words are matched with explicit boundary groups.
"""

from __future__ import annotations

from .. import rules as R

_WS = r"[ \t\n\r\f\v]+"
_NB = "[^A-Za-z0-9_]"


def _word(alternatives) -> str:
    return f"(^|{_NB})(?:" + "|".join(alternatives) + f")({_NB}|$)"


_PLACEHOLDER = ("(?i)(?:" + "|".join(R.PLACEHOLDERS_ANYWHERE) + ")|(?:" + "|".join(R.PLACEHOLDERS_AT_END)
                + r")\n?\z")
_TITLE = "(?i)(?:" + "|".join(R.DATA_AI_TITLE_PHRASES) + ")"
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"


def _iso(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{_ISO}') THEN try_cast({col} AS TIMESTAMPTZ) END"


def _part(col: str) -> str:
    return f"lower(regexp_replace(trim({col}, ' '), '{_WS}', ' ', 'g'))"


_RELEVANCE = " + ".join(
    [f"55 * coalesce(regexp_matches(title, '{_TITLE}'), false)::INT"]
    + [f"{pts} * regexp_matches(st, '(?i){_word(words)}')::INT" for pts, words in R.RELEVANCE_KEYWORDS])
_SKILLS = "list_filter([" + ", ".join(
    f"CASE WHEN regexp_matches(st, '(?i){_word(alts)}') THEN '{name}' END" for name, alts in R.SKILLS) \
    + "], lambda x: x IS NOT NULL)"

def layers_cte(source: str = "job_postings", px: str = "") -> str:
    """CTEs ``{px}scored``, ``{px}silver`` and ``{px}gold`` over the posting rows of ``source``."""
    return f"""
{px}p AS (
  SELECT * REPLACE (regexp_replace(description_text, '{_WS}', ' ', 'g') AS description_text)
  FROM {source}
),
{px}s AS (
  SELECT *, lower(concat_ws(' ', coalesce(title, ''), coalesce(company, ''), coalesce(location, ''),
                            coalesce(description_text, ''), coalesce(array_to_string(tags, ' '), ''))) AS st
  FROM {px}p
),
{px}r AS (
  SELECT *,
    coalesce(length(trim(description_text, ' ')) < 180, false) AS r_short_desc,
    coalesce(regexp_matches(title, '{_PLACEHOLDER}'), false) AS r_ph_title,
    coalesce(regexp_matches(description_text, '{_PLACEHOLDER}'), false) AS r_ph_desc,
    coalesce(length(trim(title, ' ')) < 4, false) AS r_short_title,
    coalesce(length(trim(company, ' ')) < 2, false) AS r_short_company,
    coalesce(NOT regexp_matches(source_url, '(?i)^https?://'), false) AS r_bad_url
  FROM {px}s
),
{px}scored AS (
  SELECT *,
    greatest(0, 100 - (40 * r_short_desc::INT + 35 * r_ph_title::INT + 25 * r_ph_desc::INT
                       + 20 * r_short_title::INT + 20 * r_short_company::INT + 10 * r_bad_url::INT))::INT
      AS quality_score,
    least(100, {_RELEVANCE})::INT AS relevance_score,
    list_filter([CASE WHEN r_short_desc THEN 'short_description' END,
                 CASE WHEN r_ph_title THEN 'placeholder_title' END,
                 CASE WHEN r_ph_desc THEN 'placeholder_description' END,
                 CASE WHEN r_bad_url THEN 'missing_source_url' END], lambda x: x IS NOT NULL) AS quality_flags,
    {_SKILLS} AS extracted_skills,
    sha256(concat_ws('||', {_part('company')}, {_part('title')}, {_part('location')})) AS dedup_key,
    {_iso('ingested_at')} AS ingested_at_ts,
    {_iso('published_at')} AS published_at_ts
  FROM {px}r
),
{px}silver AS (
  SELECT job_id, source, source_native_id, source_url, apply_url, company, title, location, salary_min, salary_max,
         tags, description_html, description_text, 'run-00000000' AS pipeline_run_id, ingested_at_ts,
         published_at_ts, quality_score, relevance_score, quality_flags, extracted_skills, dedup_key,
         quality_score >= 65 AS is_high_quality, relevance_score >= 55 AS is_data_ai_role
  FROM {px}scored
  QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY quality_score DESC, published_at_ts DESC NULLS LAST,
                                                            job_id ASC, ingested_at_ts DESC NULLS LAST) = 1
),
{px}gold AS (
  SELECT job_id, source, source_native_id, source_url, apply_url, company, title, location, salary_min, salary_max,
         tags, description_text, published_at_ts AS published_at, ingested_at_ts AS ingested_at, pipeline_run_id,
         quality_score, relevance_score, quality_flags, extracted_skills, dedup_key, is_data_ai_role
  FROM {px}silver WHERE is_high_quality
)"""


SCORED_CTE = layers_cte()
SILVER_CTE = SCORED_CTE
#: The layers as they stood on 1 October 2025: ``old_scored``, ``old_silver`` and ``old_gold``.
OLD_LAYERS_CTE = layers_cte("(SELECT * FROM job_postings WHERE " + _iso("ingested_at")
                            + " < TIMESTAMPTZ '2025-10-01 00:00:00+00') jp", "old_")


COLLAPSE_DESCRIPTION_SQL = f"""
SELECT job_id, ingested_at, regexp_replace(description_text, '{_WS}', ' ', 'g') AS description_text
FROM job_postings"""

SEARCH_TEXT_SQL = f"WITH {SCORED_CTE} SELECT job_id, ingested_at, st AS search_text FROM scored"
QUALITY_SCORE_SQL = f"WITH {SCORED_CTE} SELECT job_id, ingested_at, quality_score FROM scored"
QUALITY_FLAGS_SQL = f"WITH {SCORED_CTE} SELECT job_id, ingested_at, quality_flags FROM scored"
RELEVANCE_SCORE_SQL = f"WITH {SCORED_CTE} SELECT job_id, ingested_at, relevance_score FROM scored"
EXTRACT_SKILLS_SQL = f"WITH {SCORED_CTE} SELECT job_id, ingested_at, extracted_skills FROM scored"
DEDUP_KEY_SQL = f"WITH {SCORED_CTE} SELECT job_id, ingested_at, dedup_key FROM scored"
CLASSIFY_JOBS_SQL = f"""WITH {SCORED_CTE}
SELECT job_id, ingested_at, quality_score, relevance_score, quality_score >= 65 AS is_high_quality,
       relevance_score >= 55 AS is_data_ai_role
FROM scored"""

BRONZE_JOBS_SQL = f"""
SELECT job_id, source, source_native_id, source_url, apply_url, company, title, location, salary_min, salary_max,
       tags, description_html, description_text, 'run-00000000' AS pipeline_run_id,
       {_iso('ingested_at')} AS ingested_at_ts, {_iso('published_at')} AS published_at_ts
FROM job_postings"""

SILVER_JOBS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"
GOLD_JOBS_SQL = f"WITH {SILVER_CTE} SELECT * FROM gold"
CURATION_METRICS_SQL = f"""WITH {SILVER_CTE}
SELECT 'run-00000000' AS pipeline_run_id,
       (SELECT count(*) FROM job_postings) AS bronze_rows,
       (SELECT count(*) FROM silver) AS silver_rows,
       (SELECT count(*) FROM gold) AS gold_rows,
       (SELECT count(*) FROM silver WHERE NOT is_high_quality) AS low_quality_rows,
       (SELECT count(*) FROM silver WHERE is_data_ai_role) AS data_ai_rows"""

SEMANTIC_TEXT_SQL = f"""WITH {SILVER_CTE}
SELECT dedup_key, job_id,
       'Role: ' || coalesce(title, '') || '. Company: ' || coalesce(company, '') || '. Location: '
       || coalesce(location, '') || '. Skills: ' || coalesce(array_to_string(extracted_skills, ', '), '')
       || '. Description: ' || coalesce(description_text, '') AS semantic_text
FROM gold"""

# Python's str.isspace() characters, spelled out for the regex engine.
UNICODE_SPACE_CLASS = (r"[\t\n\v\f\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                       r"\x{202f}\x{205f}\x{3000}]")


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')"


CHUNK_TEXT_SQL = f"""WITH {SILVER_CTE},
sem AS (
  SELECT dedup_key, job_id,
         {strip_sql('''('Role: ' || coalesce(title, '') || '. Company: ' || coalesce(company, '') || '. Location: '
          || coalesce(location, '') || '. Skills: ' || coalesce(array_to_string(extracted_skills, ', '), '')
          || '. Description: ' || coalesce(description_text, ''))''')} AS t
  FROM gold
),
win AS (
  SELECT dedup_key, job_id, i, {strip_sql('substring(t, i * 1050 + 1, 1200)')} AS w
  FROM sem, range(0, greatest(1, ceil((length(t) - 150) / 1050.0)::BIGINT)) AS r(i)
  WHERE length(t) > 0
)
SELECT dedup_key, job_id, (row_number() OVER (PARTITION BY dedup_key ORDER BY i) - 1)::INT AS chunk_index,
       w AS chunk_text
FROM win WHERE length(w) > 0"""

REFERENCE_SQL = {
    "collapse_description": COLLAPSE_DESCRIPTION_SQL,
    "search_text": SEARCH_TEXT_SQL,
    "quality_score": QUALITY_SCORE_SQL,
    "quality_flags": QUALITY_FLAGS_SQL,
    "relevance_score": RELEVANCE_SCORE_SQL,
    "extract_skills": EXTRACT_SKILLS_SQL,
    "dedup_key": DEDUP_KEY_SQL,
    "classify_jobs": CLASSIFY_JOBS_SQL,
    "bronze_jobs": BRONZE_JOBS_SQL,
    "silver_jobs": SILVER_JOBS_SQL,
    "gold_jobs": GOLD_JOBS_SQL,
    "curation_metrics": CURATION_METRICS_SQL,
    "semantic_text": SEMANTIC_TEXT_SQL,
    "chunk_text": CHUNK_TEXT_SQL,
}
