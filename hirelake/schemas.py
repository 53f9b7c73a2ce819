"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STR, LONG, INT, BOOL, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()
STR_ARRAY = ArrayType(StringType())
VECTOR = ArrayType(FloatType())

FEED_PAGES = _s(("page_id", LONG), ("source", STR), ("search", STR), ("page_no", INT),
                ("payload", STR), ("fetched_at", TS))

FEED_REQUESTS = _s(("request_id", LONG), ("source", STR), ("country", STR), ("search", STR), ("place", STR), ("page_no", INT),
                   ("results_per_page", INT), ("requested_at", TS))

FEED_RESPONSES = _s(("response_id", LONG), ("request_id", LONG), ("attempt", INT), ("status", INT), ("retry_after", INT),
                    ("body", STR), ("answered_at", TS))

#: The 15 columns both feed adapters emit.
NORMALIZED = _s(("job_id", STR), ("source", STR), ("source_native_id", STR), ("source_url", STR),
                ("apply_url", STR), ("company", STR), ("title", STR), ("location", STR),
                ("salary_min", LONG), ("salary_max", LONG), ("tags", STR_ARRAY),
                ("description_html", STR), ("description_text", STR), ("published_at", STR),
                ("ingested_at", STR))
JOB_POSTINGS = NORMALIZED

JOB_VECTORS = _s(("embedding_id", LONG), ("job_id", STR), ("chunk_index", INT), ("chunk_text", STR),
                 ("embedding", VECTOR), ("model_name", STR), ("created_at", TS))

SEARCH_REQUESTS = _s(("query_id", LONG), ("profile_id", LONG), ("channel", STR), ("query_text", STR),
                     ("top_k", INT), ("model_name", STR), ("embedding", VECTOR), ("requested_at", TS))

PROFILES = _s(("profile_id", LONG), ("display_name", STR), ("headline", STR), ("target_roles", STR_ARRAY),
              ("preferred_locations", STR_ARRAY), ("remote_only", BOOL), ("min_salary", INT),
              ("resume_text", STR), ("created_at", TS), ("updated_at", TS))

PROFILE_SKILLS = _s(("skill_id", LONG), ("profile_id", LONG), ("skill_name", STR),
                    ("normalized_skill", STR), ("created_at", TS))

PROFILE_UPDATES = _s(("update_id", LONG), ("profile_id", LONG), ("ts", TS), ("body", STR))

TRACKER_ACTIONS = _s(("seq", LONG), ("ts", TS), ("channel", STR), ("action", STR), ("profile_id", LONG),
                     ("job_id", STR), ("stage", STR), ("note", STR), ("follow_up_at", TS))

SAVED_JOBS = _s(("saved_job_id", LONG), ("profile_id", LONG), ("job_id", STR), ("notes", STR),
                ("saved_at", TS))

APPLICATIONS = _s(("application_id", LONG), ("profile_id", LONG), ("job_id", STR),
                  ("company_snapshot", STR), ("title_snapshot", STR), ("stage", STR),
                  ("follow_up_at", TS), ("created_at", TS), ("updated_at", TS))

INTERVIEW_NOTES = _s(("note_id", LONG), ("application_id", LONG), ("note_text", STR), ("created_at", TS))

CONTACTS = _s(("contact_id", LONG), ("profile_id", LONG), ("job_id", STR), ("name", STR), ("company", STR),
              ("role", STR), ("contact_url", STR), ("notes", STR), ("created_at", TS))

AGENT_ACTION_LOG = _s(("action_id", LONG), ("profile_id", LONG), ("tool_name", STR), ("arguments", STR),
                      ("result", STR), ("created_at", TS))

#: Input tables by file name.
TABLES = {
    "feed_pages": FEED_PAGES,
    "feed_requests": FEED_REQUESTS,
    "feed_responses": FEED_RESPONSES,
    "job_postings": JOB_POSTINGS,
    "job_vectors": JOB_VECTORS,
    "search_requests": SEARCH_REQUESTS,
    "profiles": PROFILES,
    "profile_skills": PROFILE_SKILLS,
    "profile_updates": PROFILE_UPDATES,
    "tracker_actions": TRACKER_ACTIONS,
    "saved_jobs": SAVED_JOBS,
    "applications": APPLICATIONS,
    "interview_notes": INTERVIEW_NOTES,
    "contacts": CONTACTS,
    "agent_action_log": AGENT_ACTION_LOG,
    "queued_searches": SEARCH_REQUESTS,
    "queued_profile_updates": PROFILE_UPDATES,
}

BRONZE_COLUMNS = ["job_id", "source", "source_native_id", "source_url", "apply_url", "company", "title",
                  "location", "salary_min", "salary_max", "tags", "description_html", "description_text",
                  "pipeline_run_id", "ingested_at_ts", "published_at_ts"]

SILVER_COLUMNS = BRONZE_COLUMNS + ["quality_score", "relevance_score", "quality_flags", "extracted_skills",
                                   "dedup_key", "is_high_quality", "is_data_ai_role"]

GOLD_COLUMNS = ["job_id", "source", "source_native_id", "source_url", "apply_url", "company", "title",
                "location", "salary_min", "salary_max", "tags", "description_text", "published_at",
                "ingested_at", "pipeline_run_id", "quality_score", "relevance_score", "quality_flags",
                "extracted_skills", "dedup_key", "is_data_ai_role"]
