"""Declared constraints of the state tables, as a data-quality report, and cascading purge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..rules import STAGES, VECTOR_DIM
from ..session import cut_lineage

NOT_NULL = {
    "profiles": ["display_name", "target_roles", "preferred_locations", "remote_only", "created_at", "updated_at"],
    "profile_skills": ["profile_id", "skill_name", "normalized_skill", "created_at"],
    "saved_jobs": ["profile_id", "job_id", "saved_at"],
    "applications": ["profile_id", "job_id", "stage", "created_at", "updated_at"],
    "interview_notes": ["application_id", "note_text", "created_at"],
    "job_vectors": ["embedding_id", "job_id", "chunk_index", "chunk_text", "embedding", "model_name", "created_at"],
}
UNIQUE = {
    "profile_skills": ["profile_id", "normalized_skill"],
    "saved_jobs": ["profile_id", "job_id"],
    "applications": ["profile_id", "job_id"],
    "job_vectors": ["job_id", "chunk_index", "model_name"],
}
ROW_ID = {"profiles": "profile_id", "profile_skills": "skill_id", "saved_jobs": "saved_job_id",
          "applications": "application_id", "interview_notes": "note_id", "job_vectors": "embedding_id"}


#: The parent table and key that each table's rows refer to, parents first.
PARENTS = {"profiles": None, "profile_skills": ("profiles", "profile_id"), "saved_jobs": ("profiles", "profile_id"),
           "applications": ("profiles", "profile_id"), "interview_notes": ("applications", "application_id")}


def _rows(df: DataFrame, table: str, rule: str, cond) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                 F.col(ROW_ID[table]).cast("bigint").alias("row_id"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating row and rule (not null, unique, foreign key, check)."""
    parts = []
    for table, cols in NOT_NULL.items():
        df = tables[table]
        parts += [_rows(df, table, f"not_null:{c}", F.col(c).isNull()) for c in cols]
    for table, key in UNIQUE.items():
        df = tables[table].where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
        # Repeated keys via a grouped count (combined map-side), then a semi join back.
        repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key)
        parts.append(_rows(df.join(repeated, key, "left_semi"), table, "unique:" + ",".join(key), F.lit(True)))
    profile_ids = tables["profiles"].select(F.col("profile_id").alias("_pid")).distinct()
    for table in ("profile_skills", "saved_jobs", "applications"):
        df = tables[table].where(F.col("profile_id").isNotNull())
        orphans = df.join(profile_ids, df["profile_id"] == profile_ids["_pid"], "left_anti")
        parts.append(_rows(orphans, table, "foreign_key:profile_id", F.lit(True)))
    app_ids = tables["applications"].select(F.col("application_id").alias("_aid")).distinct()
    notes = tables["interview_notes"].where(F.col("application_id").isNotNull())
    parts.append(_rows(notes.join(app_ids, notes["application_id"] == app_ids["_aid"], "left_anti"),
                       "interview_notes", "foreign_key:application_id", F.lit(True)))
    apps = tables["applications"]
    parts.append(_rows(apps, "applications", "check:stage", F.col("stage").isNotNull() & ~F.col("stage").isin(*STAGES)))
    vec = tables["job_vectors"]
    parts.append(_rows(vec, "job_vectors", "check:chunk_index", F.col("chunk_index") < 0))
    parts.append(_rows(vec, "job_vectors", "check:dimension",
                       F.col("embedding").isNotNull() & (F.size("embedding") != VECTOR_DIM)))
    return reduce(DataFrame.unionByName, parts)


def repair_state(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame], dict[str, DataFrame]]:
    """Make the tables named in ``PARENTS`` meet their constraints; returns (report, repaired tables, rows set aside).

    Rows that break a not-null or check rule, or whose parent is missing or set aside, are set aside with their
    ``reason``.  Of rows that share a unique key, the one with the smallest id stays; notes of a removed application
    move to the one that stays.  The report has one row per row set aside, merged or moved.
    """
    found: dict[str, DataFrame] = {}
    for table, parent in PARENTS.items():
        row_id = ROW_ID[table]
        broken = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL[table]])
        reason = F.when(broken, F.lit("not_null"))
        if table == "applications":
            reason = reason.when(~F.col("stage").isin(*STAGES), F.lit("check"))
        rows = tables[table].withColumn("_kept", F.lit(None).cast("bigint"))
        if parent:
            parent_table, key = parent
            standing = found[parent_table].where(F.col("_reason").isNull()).groupBy(key).agg(
                F.lit(True).alias("_parent"), F.min("_kept").alias("_moved"))
            rows = rows.drop("_kept").join(standing, key, "left").withColumnRenamed("_moved", "_kept")
            reason = reason.when(F.col("_parent").isNull(), F.lit("foreign_key"))
        rows = rows.withColumn("_reason", reason)
        if table in UNIQUE:
            # Only repeated keys are joined back, each as one row.
            repeated = rows.where(F.col("_reason").isNull()).groupBy(*UNIQUE[table]).agg(
                F.min(row_id).alias("_first"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
            rows = rows.drop("_kept").join(repeated, UNIQUE[table], "left").withColumn(
                "_kept", F.when(F.col("_reason").isNull() & (F.col("_first") != F.col(row_id)), F.col("_first")))
        found[table] = cut_lineage(rows.select(*tables[table].columns, "_reason", F.when(F.col("_reason").isNull(), F.col("_kept")).alias("_kept")))

    reports, repaired, aside = [], {}, {}
    for table, rows in found.items():
        columns, moves = tables[table].columns, table == "interview_notes"
        reports.append(rows.where(F.col("_reason").isNotNull() | F.col("_kept").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(ROW_ID[table]).cast("bigint").alias("row_id"),
            F.when(F.col("_reason").isNotNull(), F.lit("set_aside")).otherwise(F.lit("moved" if moves else "merged")).alias("action"),
            F.coalesce("_reason", F.lit("unique")).alias("reason"), F.col("_kept").alias("kept_id")))
        aside[table] = rows.where(F.col("_reason").isNotNull()).select(*columns, F.col("_reason").alias("reason"))
        good = rows.where(F.col("_reason").isNull())
        if moves:
            good = good.withColumn("application_id", F.coalesce("_kept", "application_id"))
        else:
            good = good.where(F.col("_kept").isNull())
        repaired[table] = good.select(*columns)
    return reduce(DataFrame.unionByName, reports), repaired, aside


def purge_profiles(tables: dict[str, DataFrame], ids: list[int]):
    """Remove profiles and their skills, saves, applications and those applications' notes.

    Returns (report, next tables).  An audit log in ``tables`` keeps its rows with the
    profile id blanked; contacts of purged profiles are removed.
    """
    spark = tables["profiles"].sparkSession
    gone = spark.createDataFrame([(int(i),) for i in ids], "profile_id bigint")
    nxt = {"profiles": tables["profiles"].join(gone, "profile_id", "left_anti")}
    for t in ("profile_skills", "saved_jobs", "applications"):
        nxt[t] = tables[t].join(gone, "profile_id", "left_anti")
    removed_apps = tables["applications"].join(gone, "profile_id", "left_semi").select("application_id")
    nxt["interview_notes"] = tables["interview_notes"].join(removed_apps, "application_id", "left_anti")
    if "contacts" in tables:
        nxt["contacts"] = tables["contacts"].join(gone, "profile_id", "left_anti")
    if "agent_action_log" in tables:
        log = tables["agent_action_log"]
        hit = gone.withColumn("_gone", F.lit(True))
        nxt["agent_action_log"] = log.join(hit, "profile_id", "left").withColumn(
            "profile_id", F.when(F.col("_gone").isNull(), F.col("profile_id"))).select(*log.columns)
    rows = []
    for t in ("profiles", "profile_skills", "saved_jobs", "applications", "interview_notes"):
        before, after = tables[t].count(), nxt[t].count()
        rows.append((t, before - after, after))
    report = spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_kept bigint")
    return report, nxt
