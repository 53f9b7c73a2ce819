"""A numbered log of everything that changed in Gold, day by day, from which any copy can catch up.

A version is Gold as it stood when a day's postings had been fetched.  All versions are found at once: each
posting that ever was the best of its identity is current for a span of versions, and each ``job_id`` shows
the best of the spans that hold at a version.  So no version of Gold is built to be compared with the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import GOLD_COLUMNS
from ..session import cut_lineage
from ..sources.storage import BatchLog
from .curation import bronze_jobs, score_postings, silver_order, to_gold
from .sync import JSON_OPTIONS, RUN_COLUMNS, apply_changes


def _content() -> Column:
    """A digest of a Gold row without the columns that differ on every run."""
    return F.sha2(F.to_json(F.struct(*[c for c in GOLD_COLUMNS if c not in RUN_COLUMNS]), JSON_OPTIONS), 256)


def _spans(scored: DataFrame) -> DataFrame:
    """Gold rows with the versions ``since`` (inclusive) and ``until`` (exclusive, null: still) that hold them.

    The best row per identity and version goes first, which Spark limits before the shuffle, so that an identity
    posted very often brings at most one row per version to the windows after it.
    """
    identity = Window.partitionBy("dedup_key")
    best = scored.withColumn("_n", F.row_number().over(Window.partitionBy("dedup_key", "since").orderBy(*silver_order()))).where("_n = 1")
    placed = best.withColumn("_n", F.row_number().over(identity.orderBy(*silver_order())))
    leading = placed.where("is_high_quality").withColumn("_best", F.min("_n").over(identity.orderBy("since"))).where("_n = _best")
    return to_gold(leading.withColumn("until", F.lead("since").over(identity.orderBy("since"))), extra=("since", "until"))


def changes_between(spans: DataFrame) -> DataFrame:
    """``version``, ``change`` and the whole Gold row of every ``job_id`` that differs from the version before."""
    order = F.struct(-F.col("quality_score"), "dedup_key")
    # Of rows that hold for the same versions, only the one that a job_id shows matters.
    shown = spans.withColumn("content", _content()).groupBy("job_id", "since", "until").agg(
        F.min(F.struct((-F.col("quality_score")).alias("worse"), "dedup_key", "since", "content")).alias("row"))
    turns = shown.select("job_id", F.explode(F.array("since", "until")).alias("version")).where("version IS NOT NULL").distinct()
    holds = (F.col("t.job_id") == F.col("s.job_id")) & (F.col("since") <= F.col("version")) & (
        F.col("until").isNull() | (F.col("version") < F.col("until")))
    states = turns.alias("t").join(shown.alias("s"), holds, "left").groupBy("t.job_id", "version").agg(F.min("row").alias("now"))
    before = F.lag("now").over(Window.partitionBy("job_id").orderBy("version"))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    changed = states.withColumn("before", before).where(~F.col("now.content").eqNullSafe(F.col("before.content"))).select(
        "version", change.alias("change"), F.coalesce("now", "before").alias("row")).select(
        "version", "change", F.col("row.dedup_key").alias("dedup_key"), F.col("row.since").alias("since"))
    return changed.join(spans, ["dedup_key", "since"]).select("version", "change", *GOLD_COLUMNS)


class GoldChangeLog:
    """The stored log: each run adds the days that were fetched since the last one, in one commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)

    def _rows(self) -> DataFrame | None:
        return self.log.read() if self.log.exists() else None

    def changes(self) -> DataFrame:
        """``version``, ``fetched_on``, ``change`` and the whole Gold row (a deleted one as it last was)."""
        return self._rows().where("change IS NOT NULL")

    def update(self, postings: DataFrame, run_id: str) -> None:
        """Add a version for every day of ``postings`` after the last one stored.

        ``postings`` holds all postings so far.  Those without a readable fetch time, and those that came late
        for a stored day, count from the first version added.  Without a new day nothing is added.
        """
        stored = self._rows()
        last, day = stored.agg(F.max("version"), F.max("fetched_on")).first() if stored else (0, None)
        bronze = bronze_jobs(postings, run_id).withColumn("fetched_on", F.to_date("ingested_at_ts"))
        days = bronze.select("fetched_on").distinct()
        if stored is None:
            # Only a table without any readable time has a version without a day.
            known = days.where("fetched_on IS NOT NULL")
            days = days if known.isEmpty() else known
        else:
            days = days.where(F.col("fetched_on") > F.lit(day)) if day else days.where("fetched_on IS NOT NULL")
        # One row per day: small enough for one task however many postings there are.
        days = cut_lineage(days.withColumn("version", F.row_number().over(Window.orderBy("fetched_on")) + last))
        if days.isEmpty():
            return
        scored = score_postings(bronze.drop("fetched_on")).withColumn("fetched_on", F.to_date("ingested_at_ts")).join(
            days, "fetched_on", "left").withColumn("since", F.coalesce("version", F.lit(last + 1))).drop("version", "fetched_on")
        spans = _spans(scored)
        if stored is not None:
            held = self.catch_up(self.spark.createDataFrame([], spans.select(*GOLD_COLUMNS).schema), 0)
            spans = spans.unionByName(held.withColumn("since", F.lit(0)).withColumn("until", F.lit(last + 1)))
        changed = changes_between(cut_lineage(spans)).where(F.col("version") > last)
        # A row without a change keeps the number of a day on which nothing changed.
        numbered = days.join(changed, "version", "left").unionByName(days, allowMissingColumns=True)
        self.log.add(last + 1, numbered.select("version", "fetched_on", "change", *GOLD_COLUMNS))

    def catch_up(self, copy: DataFrame, version: int) -> DataFrame:
        """Bring ``copy``, which holds Gold by ``job_id`` at ``version``, to the latest version."""
        newest = Window.partitionBy("job_id").orderBy(F.desc("version"))
        later = self.changes().where(F.col("version") > version).withColumn("_n", F.row_number().over(newest)).where("_n = 1")
        return apply_changes(copy, later.drop("_n", "version", "fetched_on"))
