"""Reference SQL (DuckDB dialect) for the tracker folds, written action by action with windows.

Where the DataFrame jobs fold order statistics per pair, these queries follow each
action in (ts, seq) order with running windows, so the two formulations check each other.
"""

from __future__ import annotations

from .curation_sql import SILVER_CTE, strip_sql
from .retrieval_sql import SEARCH_JOBS_SQL

_STAGES = "('saved', 'applied', 'interviewing', 'rejected', 'offer', 'withdrawn')"
_TS = "'%Y-%m-%dT%H:%M:%S.%fZ'"

ACTIONS_CTE = f"""{SILVER_CTE},
gold_one AS (
  SELECT * FROM gold QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY quality_score DESC, dedup_key) = 1
),
a AS (
  SELECT DISTINCT ON (seq) *, lower({strip_sql('stage')}) AS stage_norm, {strip_sql('note')} AS note_strip
  FROM tracker_actions ORDER BY seq
),
c AS (
  SELECT a.*,
    CASE WHEN action IS NULL OR action NOT IN ('save', 'stage', 'note') THEN 'unknown_action'
         WHEN action = 'stage' AND (stage_norm IS NULL OR stage_norm NOT IN {_STAGES}) THEN 'bad_stage'
         WHEN action = 'note' AND (note_strip IS NULL OR note_strip = '') THEN 'blank_note'
         WHEN action IN ('save', 'stage') AND job_id NOT IN (SELECT job_id FROM gold) THEN 'unknown_job'
         WHEN action IN ('save', 'stage') AND profile_id NOT IN (SELECT profile_id FROM profiles) THEN 'unknown_profile'
    END AS reason
  FROM a
),
st AS (
  SELECT *,
    first_value(seq) OVER (PARTITION BY profile_id, job_id ORDER BY ts, seq) AS first_seq,
    first_value(ts) OVER (PARTITION BY profile_id, job_id ORDER BY ts, seq) AS first_ts,
    last_value(follow_up_at IGNORE NULLS) OVER (PARTITION BY profile_id, job_id ORDER BY ts, seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_fu,
    bool_or(channel = 'web') OVER (PARTITION BY profile_id, job_id ORDER BY ts, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_web,
    row_number() OVER (PARTITION BY profile_id, job_id ORDER BY ts DESC, seq DESC) AS from_last
  FROM c WHERE action = 'stage' AND reason IS NULL
),
pa AS (
  SELECT * FROM applications
  QUALIFY row_number() OVER (PARTITION BY profile_id, job_id ORDER BY application_id) = 1
),
nt AS (
  SELECT c.*, pa.application_id AS p_app, pa.created_at AS p_created,
    (SELECT min(st.first_seq) FROM st WHERE st.profile_id = c.profile_id AND st.job_id = c.job_id
       AND (st.ts < c.ts OR (st.ts = c.ts AND st.seq < c.seq))) AS staged_first
  FROM c LEFT JOIN pa ON c.profile_id = pa.profile_id AND c.job_id = pa.job_id
  WHERE c.action = 'note' AND c.reason IS NULL
),
notes_ok AS (
  SELECT *, CASE WHEN (p_app IS NOT NULL AND p_created <= ts) OR staged_first IS NOT NULL
                 THEN coalesce(p_app, staged_first) END AS app_id
  FROM nt
),
sv AS (
  SELECT *,
    first_value(seq) OVER (PARTITION BY profile_id, job_id ORDER BY ts, seq) AS first_seq,
    channel = 'tool' OR note IS NOT NULL AS sets_note,
    CASE WHEN channel = 'tool' THEN nullif(note, '') ELSE note END AS note_value,
    row_number() OVER (PARTITION BY profile_id, job_id ORDER BY ts DESC, seq DESC) AS from_last
  FROM c WHERE action = 'save' AND reason IS NULL
),
ps AS (
  SELECT * FROM saved_jobs
  QUALIFY row_number() OVER (PARTITION BY profile_id, job_id ORDER BY saved_job_id) = 1
)"""

REJECT_ACTIONS_SQL = f"""WITH {ACTIONS_CTE}
SELECT seq, ts, channel, action, profile_id, job_id, reason FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT seq, ts, channel, action, profile_id, job_id, 'no_application' FROM notes_ok WHERE app_id IS NULL"""

SAVE_JOBS_SQL = f"""WITH {ACTIONS_CTE},
last_note AS (
  SELECT profile_id, job_id, note_value FROM sv WHERE sets_note
  QUALIFY row_number() OVER (PARTITION BY profile_id, job_id ORDER BY ts DESC, seq DESC) = 1
),
touched AS (
  SELECT coalesce(ps.saved_job_id, l.first_seq) AS saved_job_id, l.profile_id, l.job_id,
         CASE WHEN n.profile_id IS NOT NULL THEN n.note_value ELSE ps.notes END AS notes, l.ts AS saved_at
  FROM (SELECT * FROM sv WHERE from_last = 1) l
  LEFT JOIN ps ON l.profile_id = ps.profile_id AND l.job_id = ps.job_id
  LEFT JOIN last_note n ON l.profile_id = n.profile_id AND l.job_id = n.job_id
)
SELECT * FROM saved_jobs s
WHERE s.saved_job_id NOT IN (SELECT ps.saved_job_id FROM ps JOIN (SELECT DISTINCT profile_id, job_id FROM sv) k
                             ON ps.profile_id = k.profile_id AND ps.job_id = k.job_id)
UNION ALL SELECT * FROM touched"""

SET_STAGES_SQL = f"""WITH {ACTIONS_CTE},
touched AS (
  SELECT coalesce(pa.application_id, l.first_seq) AS application_id, l.profile_id, l.job_id,
         CASE WHEN pa.application_id IS NULL OR l.run_web THEN g.company ELSE pa.company_snapshot END AS company_snapshot,
         CASE WHEN pa.application_id IS NULL OR l.run_web THEN g.title ELSE pa.title_snapshot END AS title_snapshot,
         l.stage_norm AS stage, coalesce(l.run_fu, pa.follow_up_at) AS follow_up_at,
         coalesce(pa.created_at, l.first_ts) AS created_at, l.ts AS updated_at
  FROM (SELECT * FROM st WHERE from_last = 1) l
  LEFT JOIN pa ON l.profile_id = pa.profile_id AND l.job_id = pa.job_id
  LEFT JOIN gold_one g ON l.job_id = g.job_id
)
SELECT * FROM applications a
WHERE a.application_id NOT IN (SELECT pa.application_id FROM pa JOIN (SELECT DISTINCT profile_id, job_id FROM st) k
                               ON pa.profile_id = k.profile_id AND pa.job_id = k.job_id)
UNION ALL SELECT * FROM touched"""

APPEND_NOTES_SQL = f"""WITH {ACTIONS_CTE}
SELECT note_id, application_id, note_text, created_at FROM interview_notes
UNION ALL
SELECT seq AS note_id, app_id AS application_id, note_strip AS note_text, ts AS created_at
FROM notes_ok WHERE app_id IS NOT NULL"""

AUDIT_LOG_SQL = f"""WITH {ACTIONS_CTE}
SELECT s.seq AS action_id, s.profile_id, 'save_job' AS tool_name,
       json_object('job_id', s.job_id, 'notes', coalesce(s.note, ''))::VARCHAR AS arguments,
       json_object('saved_job_id', coalesce(ps.saved_job_id, s.first_seq), 'profile_id', s.profile_id,
                   'job_id', s.job_id, 'notes', nullif(s.note, ''), 'saved_at', strftime(s.ts, {_TS}))::VARCHAR AS result,
       s.ts AS created_at
FROM sv s LEFT JOIN ps ON s.profile_id = ps.profile_id AND s.job_id = ps.job_id
WHERE s.channel = 'tool'
UNION ALL
SELECT t.seq, t.profile_id, 'move_application',
       json_object('job_id', t.job_id, 'stage', t.stage_norm)::VARCHAR,
       json_object('application_id', coalesce(pa.application_id, t.first_seq), 'profile_id', t.profile_id,
                   'job_id', t.job_id,
                   'company', CASE WHEN pa.application_id IS NULL OR t.run_web THEN g.company ELSE pa.company_snapshot END,
                   'title', CASE WHEN pa.application_id IS NULL OR t.run_web THEN g.title ELSE pa.title_snapshot END,
                   'stage', t.stage_norm,
                   'follow_up_at', strftime(coalesce(t.run_fu, pa.follow_up_at), {_TS}),
                   'updated_at', strftime(t.ts, {_TS}))::VARCHAR,
       t.ts
FROM st t LEFT JOIN pa ON t.profile_id = pa.profile_id AND t.job_id = pa.job_id
LEFT JOIN gold_one g ON t.job_id = g.job_id
WHERE t.channel = 'tool'
UNION ALL
SELECT n.seq, n.profile_id, 'add_interview_note', json_object('job_id', n.job_id)::VARCHAR,
       json_object('note_id', n.seq, 'application_id', n.app_id, 'note_text', n.note_strip,
                   'created_at', strftime(n.ts, {_TS}))::VARCHAR,
       n.ts
FROM notes_ok n WHERE n.channel = 'tool' AND n.app_id IS NOT NULL"""

SEARCH_OUTCOMES_SQL = f"""WITH results AS ({SEARCH_JOBS_SQL}),
accepted AS (
  SELECT * FROM tracker_actions WHERE seq NOT IN (SELECT seq FROM ({REJECT_ACTIONS_SQL}))
),
judged AS (
  SELECT r.rank,
    EXISTS (SELECT 1 FROM accepted a WHERE a.profile_id = q.profile_id AND a.job_id = r.job_id AND a.ts > q.requested_at
            AND a.action = 'save') AS saved,
    EXISTS (SELECT 1 FROM accepted a WHERE a.profile_id = q.profile_id AND a.job_id = r.job_id AND a.ts > q.requested_at
            AND a.action = 'stage' AND lower({strip_sql('a.stage')}) = 'applied') AS applied
  FROM results r JOIN search_requests q ON r.query_id = q.query_id
)
SELECT rank, count(*) AS results, count(*) FILTER (WHERE saved) AS saved, count(*) FILTER (WHERE applied) AS applied,
       avg(saved::INT) AS saved_share, avg(applied::INT) AS applied_share
FROM judged GROUP BY rank"""

REFERENCE_SQL = {
}
