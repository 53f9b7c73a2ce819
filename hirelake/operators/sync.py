"""Serving copy of Gold: JSON export, keyed snapshot publication and row-level changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import VersionedTable
from .curation import gold_by_job

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
# Columns that change on every run and so never count as an update.
RUN_COLUMNS = ("pipeline_run_id", "ingested_at")


def export_json(gold: DataFrame, folder: str | None = None) -> DataFrame:
    """One JSON document per Gold row (all 21 columns, ISO-8601 UTC timestamps).

    With ``folder`` the documents are written as JSON-lines files and the result is read
    back from them, so the Gold plan runs once.
    """
    docs = gold.select("dedup_key", F.to_json(F.struct(*gold.columns), JSON_OPTIONS).alias("json"))
    if not folder:
        return docs
    docs.select("json").write.mode("errorifexists").text(folder)
    lines = gold.sparkSession.read.text(folder)
    return lines.select(F.get_json_object("value", "$.dedup_key").alias("dedup_key"), F.col("value").alias("json"))


class DuplicateKeyError(RuntimeError):
    """Raised when Gold holds a job_id more than once; nothing is published."""


def duplicate_ids(gold: DataFrame) -> DataFrame:
    return gold.groupBy("job_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def publish_snapshot(gold: DataFrame, table: VersionedTable | None,
                     raise_on_duplicates: bool = False) -> tuple[DataFrame, bool]:
    """Publish Gold as a new serving version keyed by ``job_id``, or refuse on duplicates.

    Returns (report, published).  The key check runs before any write; the new version
    becomes current only after it is completely written.  On duplicate ids nothing is
    written and the report lists each repeated id with its count (or, with
    ``raise_on_duplicates``, ``DuplicateKeyError`` is raised).
    """
    dups = duplicate_ids(gold)
    if not dups.isEmpty():
        if raise_on_duplicates:
            raise DuplicateKeyError(f"{dups.count()} job ids occur more than once; nothing published")
        return dups.select("job_id", F.lit("duplicate_key").alias("status"), F.col("n").cast("bigint")), False
    if table is not None:
        table.commit(gold)
        gold = table.read()
    return gold.select("job_id", F.lit("published").alias("status"), F.lit(1).cast("bigint").alias("n")), True


def gold_changes(old: DataFrame, new: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Insert, update and delete rows between two Gold versions, per ``job_id``.

    Each side is first reduced to one row per job id (higher quality, smaller dedup key).
    """
    old1, new1 = gold_by_job(old), gold_by_job(new)
    compare = [c for c in new1.columns if c not in RUN_COLUMNS and c != "job_id"]
    o = old1.select("job_id", *[F.col(c).alias(f"o_{c}") for c in compare], F.lit(True).alias("_in_old"))
    n = new1.select("job_id", *[F.col(c).alias(f"n_{c}") for c in compare], F.lit(True).alias("_in_new"))
    j = o.join(n, "job_id", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in compare])
    change = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
              .when(F.col("_in_new").isNull(), F.lit("delete"))
              .when(~same, F.lit("update")))
    out_cols = columns or ["dedup_key", "title", "company", "location", "quality_score", "description_text"]
    pick = [F.when(F.col("_in_new").isNull(), F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c) for c in out_cols]
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select("job_id", "change", *pick)


def apply_changes(serving: DataFrame, changes: DataFrame, key: str = "job_id") -> DataFrame:
    """Merge change rows into a serving table: insert, replace and delete by key."""
    cols = serving.columns
    kept = serving.join(changes.select(key), key, "left_anti")
    upserts = changes.where(F.col("change") != "delete").select(*cols)
    return kept.unionByName(upserts)
