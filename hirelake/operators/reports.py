"""Reports: catalog and activity summaries, application lists, the stage board, ANN recall."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import with_group_position
from ..rules import ACTIVE_STAGES, BOARD_STAGES


def catalog_stats(gold_builder) -> DataFrame:
    """Gold count, count with quality >= 80, mean quality (half up, 1 decimal), last ingest.

    ``gold_builder`` returns Gold; when it cannot be read the row holds 0, 0, null, null.
    """
    try:
        gold = gold_builder()
        row = gold.agg(
            F.count(F.lit(1)).alias("total_jobs"),
            F.count_if(F.col("quality_score") >= 80).cast("bigint").alias("high_quality_jobs"),
            (F.expr("(20 * sum(quality_score) + count(quality_score)) div (2 * count(quality_score))") / 10.0)
             .alias("avg_quality"),
            F.max("ingested_at").alias("last_ingested_at"))
        row.first()
        return row
    except AnalysisException:  # Gold unreadable: the documented zero row
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([(0, 0, None, None)], "total_jobs bigint, high_quality_jobs bigint, "
                                                           "avg_quality double, last_ingested_at timestamp")


def activity_stats(profiles: DataFrame, saved: DataFrame, applications: DataFrame,
                   current_vectors: DataFrame) -> DataFrame:
    """Per profile: saves and applications; chunk and posting counts over all vectors.

    The two vector counts are scalar subqueries, evaluated once and attached to every row.
    """
    s = saved.groupBy("profile_id").agg(F.count(F.lit(1)).alias("saved_jobs"))
    a = applications.groupBy("profile_id").agg(F.count(F.lit(1)).alias("applications"))
    chunks = current_vectors.select(F.count(F.lit(1))).scalar()
    jobs = current_vectors.select(F.count_distinct("job_id")).scalar()
    return profiles.select("profile_id").join(s, "profile_id", "left").join(a, "profile_id", "left").select(
        "profile_id", F.coalesce("saved_jobs", F.lit(0)).cast("bigint").alias("saved_jobs"),
        F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
        chunks.cast("bigint").alias("embedded_chunks"), jobs.cast("bigint").alias("embedded_jobs"))


def list_applications(applications: DataFrame) -> DataFrame:
    """Every application with snapshots shown as company and title, newest first per profile.

    Positions are numbered without a per-profile window, so a very heavy profile is split
    across tasks (see ``with_group_position``).
    """
    rows = applications.select(
        "application_id", "profile_id", "job_id", F.col("company_snapshot").alias("company"),
        F.col("title_snapshot").alias("title"), "stage", "follow_up_at", "created_at", "updated_at")
    return with_group_position(rows, ["profile_id"], [F.col("updated_at").desc(), F.col("application_id").asc()]) \
        .select(*rows.columns, "pos")


def stale_applications(applications: DataFrame, as_of: str = "2026-01-01T00:00:00Z", days: int = 7) -> DataFrame:
    """Active applications untouched for more than ``days`` (clamped 1..90) before ``as_of``."""
    days = max(1, min(90, int(days)))
    now = F.to_timestamp(F.lit(as_of))
    cutoff = now - F.make_dt_interval(F.lit(days))
    stale = applications.where(F.col("stage").isin(*ACTIVE_STAGES) & (F.col("updated_at") < cutoff))
    age_days = F.floor((F.unix_micros(now) - F.unix_micros(F.col("updated_at"))) / F.lit(86_400_000_000))
    rows = stale.select("application_id", "profile_id", "job_id", F.col("company_snapshot").alias("company"),
                        F.col("title_snapshot").alias("title"), "stage", "updated_at",
                        age_days.cast("int").alias("days_stale"))
    return with_group_position(rows, ["profile_id"], [F.col("updated_at").asc(), F.col("application_id").asc()]) \
        .select(*rows.columns, "pos")


def stage_board(profiles: DataFrame, applications: DataFrame) -> DataFrame:
    """Per profile, count and ids of the four board stages (empty stages show 0 and [])."""
    board = applications.where(F.col("stage").isin(*BOARD_STAGES)).groupBy("profile_id", "stage").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct((-F.unix_micros("updated_at")).alias("k"),
                                             F.col("application_id").alias("id")))).alias("_items"))
    grid = profiles.select("profile_id", F.explode(F.array(*[F.lit(s) for s in BOARD_STAGES])).alias("stage"))
    return grid.join(board, ["profile_id", "stage"], "left").select(
        "profile_id", "stage", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.transform("_items", lambda x: x["id"]), F.array().cast("array<bigint>")).alias("items"))


def recall(exact: DataFrame, approx: DataFrame, queries: DataFrame) -> DataFrame:
    """Per model: queries with exact candidates and mean share of exact rows found approximately."""
    hits = exact.select("query_id", "embedding_id").join(
        approx.select("query_id", "embedding_id", F.lit(1).alias("_hit")), ["query_id", "embedding_id"], "left")
    per_query = hits.groupBy("query_id").agg((F.count("_hit") / F.count(F.lit(1))).alias("r"))
    return per_query.join(queries.select("query_id", "model_name"), "query_id").groupBy("model_name").agg(
        F.count(F.lit(1)).alias("queries"), F.avg("r").alias("mean_recall"))


def skill_demand(gold: DataFrame, profile_skills: DataFrame) -> DataFrame:
    """Per skill: the Gold postings that ask for it, their share, and the profiles that have it.

    ``profile_skills`` holds each profile's normalized ``skills`` list.  A posting or profile
    counts once per skill; a skill that only one side knows has 0 on the other.
    """
    asked = gold.select(F.explode(F.array_distinct("extracted_skills")).alias("skill"), F.lit(1).alias("p"), F.lit(0).alias("c"))
    held = profile_skills.select(F.explode(F.array_distinct("skills")).alias("skill"), F.lit(0).alias("p"), F.lit(1).alias("c"))
    total = gold.count()
    counts = asked.unionByName(held).groupBy("skill").agg(F.sum("p").alias("postings"), F.sum("c").alias("profiles"))
    return counts.select("skill", "postings", (F.col("postings") / max(1, total)).alias("posting_share"), "profiles")


def search_outcomes(results: DataFrame, requests: DataFrame, actions: DataFrame) -> DataFrame:
    """Per rank: the search results shown there, and how many of them the candidate later saved or applied to.

    ``results`` holds ``query_id``, ``rank`` and ``job_id``; ``actions`` the accepted tracker actions with ``stage_norm``.
    The latest action of a pair tells whether any came after the search.
    """
    latest = actions.groupBy("profile_id", "job_id").agg(
        F.max(F.when(F.col("action") == "save", F.col("ts"))).alias("_saved"),
        F.max(F.when((F.col("action") == "stage") & (F.col("stage_norm") == "applied"), F.col("ts"))).alias("_applied"))
    shown = results.select("query_id", "rank", "job_id").join(requests.select("query_id", "profile_id", "requested_at"), "query_id")
    counts = shown.join(latest, ["profile_id", "job_id"], "left").groupBy("rank").agg(
        F.count("*").alias("results"), F.count_if(F.col("_saved") > F.col("requested_at")).alias("saved"),
        F.count_if(F.col("_applied") > F.col("requested_at")).alias("applied"))
    return counts.select("*", (F.col("saved") / F.col("results")).alias("saved_share"), (F.col("applied") / F.col("results")).alias("applied_share"))


def application_funnel(stages: DataFrame) -> DataFrame:
    """How visits to a stage lead on to the next one: number, share of the stage's visits, median days.

    ``stages`` holds accepted stage actions (``profile_id``, ``job_id``, ``ts``, ``seq``, ``stage_norm``).
    Setting the same stage again continues a visit.  ``next_stage`` is null for visits not left yet.
    """
    pair = Window.partitionBy("profile_id", "job_id").orderBy("ts", "seq")
    starts = stages.select("profile_id", "job_id", "ts", "seq", F.col("stage_norm").alias("stage")) \
        .withColumn("_before", F.lag("stage").over(pair)).where(F.col("_before").isNull() | (F.col("_before") != F.col("stage")))
    visits = starts.select("stage", F.lead("stage").over(pair).alias("next_stage"),
                           (F.unix_micros(F.lead("ts").over(pair)) - F.unix_micros("ts")).alias("_time"))
    # Places are given over sorted slices, so the median of a large group needs no task of its own.
    placed = with_group_position(visits.withColumn("_next", F.coalesce("next_stage", F.lit(""))), ["stage", "_next"], [F.col("_time").asc()])
    # At most one row for each two stages.
    sizes = placed.groupBy("stage", "_next").agg(F.count(F.lit(1)).alias("visits"))
    middle = placed.join(F.broadcast(sizes), ["stage", "_next"]).where(
        F.col("pos").isin(F.floor((F.col("visits") + 1) / 2), F.floor(F.col("visits") / 2) + 1))
    medians = middle.groupBy("stage", "_next").agg(F.avg(F.col("_time") / 86_400_000_000).alias("median_days"), F.first("visits").alias("visits"))
    return medians.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("stage"))).select(
        "stage", F.when(F.col("_next") != "", F.col("_next")).alias("next_stage"), "visits", "share", "median_days")


def candidate_standing(saved: DataFrame, applications: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per candidate and posting with a bookmark or an application, and the application's notes in order.

    Of several rows for one pair, the one with the smallest id counts.
    """
    first = lambda table, key, **columns: table.groupBy("profile_id", "job_id").agg(
        F.min_by(F.struct(key, *[F.col(c).alias(name) for name, c in columns.items()]), key).alias("r")).select("profile_id", "job_id", "r.*")
    texts = notes.groupBy("application_id").agg(F.array_sort(F.collect_list(F.struct("created_at", "note_text"))).alias("n")).select(
        "application_id", F.col("n.note_text").alias("interview_notes"))
    bookmarks = first(saved, "saved_job_id", saved_at="saved_at", saved_notes="notes")
    stages = first(applications, "application_id", stage="stage", follow_up_at="follow_up_at", company="company_snapshot",
                   title="title_snapshot", updated_at="updated_at")
    return bookmarks.join(stages, ["profile_id", "job_id"], "full_outer").join(texts, "application_id", "left").select(
        "profile_id", "job_id", "saved_at", "saved_notes", "stage", "follow_up_at", "company", "title", "updated_at",
        F.coalesce("interview_notes", F.array().cast("array<string>")).alias("interview_notes"))
