"""Curation: Bronze stamping, quality and relevance scores, skill tags, dedup, Silver and Gold.

Every rule is a built-in Column expression, so the whole of Silver is one scan, one
projection and one shuffle (the dedup window on ``dedup_key``).  The window keeps only
the first row per key; Spark plans it with a partial ``WindowGroupLimit`` before the
exchange, so at most one row per key and map partition crosses the shuffle, even when a
single identity holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules as R
from ..functions.text import collapse_ascii_spaces, has_whole_word
from ..functions.time import parse_iso_timestamp
from ..schemas import BRONZE_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS


def collapse_description(df: DataFrame) -> DataFrame:
    """Replace each ASCII white-space run of ``description_text`` by one space, no trim."""
    return df.withColumn("description_text", collapse_ascii_spaces(F.col("description_text")))


def search_text_col(title: Column, company: Column, location: Column, description: Column,
                    tags: Column) -> Column:
    """Lower-cased title, company, location, description and tags joined by single spaces.

    A null part counts as '' and is still separated.
    """
    parts = [F.coalesce(c, F.lit("")) for c in (title, company, location, description)]
    parts.append(F.coalesce(F.array_join(tags, " "), F.lit("")))
    return F.lower(F.concat_ws(" ", *parts))


def with_search_text(df: DataFrame) -> DataFrame:
    """Add ``search_text``; expects ``description_text`` already collapsed."""
    return df.withColumn("search_text", search_text_col(F.col("title"), F.col("company"), F.col("location"),
                                                        F.col("description_text"), F.col("tags")))


def _placeholder_regex() -> str:
    anywhere = "|".join(R.PLACEHOLDERS_ANYWHERE)
    at_end = "|".join(R.PLACEHOLDERS_AT_END)
    return rf"(?i)(?:{anywhere})|(?:{at_end})\n?\z"


def quality_rule_columns(df: DataFrame, q: R.QualityRules = R.QualityRules()) -> DataFrame:
    """Project the six quality rules as boolean columns (null field = rule passes)."""
    placeholder = _placeholder_regex()
    d = F.col("description_text")
    return df.select(
        "*",
        F.coalesce(F.length(F.trim(d)) < q.short_description_chars, F.lit(False)).alias("_r_short_desc"),
        F.coalesce(F.col("title").rlike(placeholder), F.lit(False)).alias("_r_ph_title"),
        F.coalesce(d.rlike(placeholder), F.lit(False)).alias("_r_ph_desc"),
        F.coalesce(F.length(F.trim(F.col("title"))) < q.short_title_chars, F.lit(False)).alias("_r_short_title"),
        F.coalesce(F.length(F.trim(F.col("company"))) < q.short_company_chars, F.lit(False)).alias("_r_short_company"),
        F.coalesce(~F.col("source_url").rlike(r"(?i)^https?://"), F.lit(False)).alias("_r_bad_url"),
    )


def _quality_score(q: R.QualityRules) -> Column:
    penalty = (F.when(F.col("_r_short_desc"), q.short_description).otherwise(0)
               + F.when(F.col("_r_ph_title"), q.placeholder_title).otherwise(0)
               + F.when(F.col("_r_ph_desc"), q.placeholder_description).otherwise(0)
               + F.when(F.col("_r_short_title"), q.short_title).otherwise(0)
               + F.when(F.col("_r_short_company"), q.short_company).otherwise(0)
               + F.when(F.col("_r_bad_url"), q.missing_source_url).otherwise(0))
    return F.greatest(F.lit(0), F.lit(100) - penalty).cast("int")


def _quality_flags() -> Column:
    flags = [("_r_short_desc", "short_description"), ("_r_ph_title", "placeholder_title"),
             ("_r_ph_desc", "placeholder_description"), ("_r_bad_url", "missing_source_url")]
    return F.filter(F.array(*[F.when(F.col(c), F.lit(name)) for c, name in flags]),
                    lambda x: x.isNotNull())


def relevance_score_col(title: Column, search_text: Column) -> Column:
    """+55 for a Data/AI title phrase, then whole-word keyword bonuses on the lower-case
    search text; capped at 100."""
    title_regex = "(?i)(?:" + "|".join(R.DATA_AI_TITLE_PHRASES) + ")"
    total = F.when(F.coalesce(title.rlike(title_regex), F.lit(False)), R.TITLE_BONUS).otherwise(0)
    for points, words in R.RELEVANCE_KEYWORDS:
        total = total + F.when(has_whole_word(search_text, words), points).otherwise(0)
    return F.least(F.lit(100), total).cast("int")


def extracted_skills_col(search_text: Column) -> Column:
    """Canonical skills named in the (lower-case) search text, aliases included, in fixed order."""
    tagged = [F.when(has_whole_word(search_text, alts), F.lit(name)) for name, alts in R.SKILLS]
    return F.filter(F.array(*tagged), lambda x: x.isNotNull())


def _dedup_part(col: Column) -> Column:
    return F.lower(collapse_ascii_spaces(F.trim(col)))


def dedup_key_col(company: Column, title: Column, location: Column) -> Column:
    """SHA-256 of normalized company, title and location joined by '||' (nulls skipped)."""
    return F.sha2(F.concat_ws("||", _dedup_part(company), _dedup_part(title), _dedup_part(location)), 256)


def score_postings(df: DataFrame, q: R.QualityRules = R.QualityRules()) -> DataFrame:
    """Add every Silver column to normalized or Bronze rows (description collapsed first)."""
    df = with_search_text(collapse_description(df))
    df = quality_rule_columns(df, q)
    df = df.select(
        "*",
        _quality_score(q).alias("quality_score"),
        relevance_score_col(F.col("title"), F.col("search_text")).alias("relevance_score"),
        _quality_flags().alias("quality_flags"),
        extracted_skills_col(F.col("search_text")).alias("extracted_skills"),
        dedup_key_col(F.col("company"), F.col("title"), F.col("location")).alias("dedup_key"),
    )
    df = df.withColumn("is_high_quality", F.col("quality_score") >= q.high_quality_min)
    df = df.withColumn("is_data_ai_role", F.col("relevance_score") >= q.data_ai_min)
    return df.drop(*[c for c in df.columns if c.startswith("_r_")], "search_text")


def bronze_jobs(normalized: DataFrame, run_id: str) -> DataFrame:
    """Stamp normalized postings with the run id and parse both time texts."""
    return normalized.select(
        *[c for c in BRONZE_COLUMNS[:13]],
        F.lit(run_id).cast("string").alias("pipeline_run_id"),
        parse_iso_timestamp(F.col("ingested_at")).alias("ingested_at_ts"),
        parse_iso_timestamp(F.col("published_at")).alias("published_at_ts"),
    )


def silver_order() -> list[Column]:
    """Best row of one identity: quality, then newest published, then job id, then newest fetch.

    A hash of the remaining columns makes the pick deterministic among exact ties.
    """
    return [F.col("quality_score").desc(), F.col("published_at_ts").desc_nulls_last(),
            F.col("job_id").asc(), F.col("ingested_at_ts").desc_nulls_last(),
            F.xxhash64("description_text", "source_url", "apply_url", "source", "source_native_id",
                       "salary_min", "salary_max", "description_html").asc()]


def keep_best_per_key(df: DataFrame, key: str = "dedup_key") -> DataFrame:
    """One row per key by the Silver order (a top-1 window, partially applied map-side)."""
    w = Window.partitionBy(key).orderBy(*silver_order())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def silver_jobs(bronze: DataFrame, q: R.QualityRules = R.QualityRules()) -> DataFrame:
    """Scored, tagged Bronze rows with one row per ``dedup_key``."""
    return keep_best_per_key(score_postings(bronze, q)).select(*SILVER_COLUMNS)


def to_gold(silver: DataFrame, require_relevant: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """High-quality Silver rows projected to the 21 serving columns, and any ``extra`` ones."""
    rows = silver.where(F.col("is_high_quality"))
    if require_relevant:
        rows = rows.where(F.col("is_data_ai_role"))
    return rows.withColumnRenamed("published_at_ts", "published_at") \
               .withColumnRenamed("ingested_at_ts", "ingested_at").select(*GOLD_COLUMNS, *extra)


def gold_jobs(bronze: DataFrame, q: R.QualityRules = R.QualityRules(), require_relevant: bool = False) -> DataFrame:
    """Gold straight from Bronze when Silver is not needed.

    Quality is the leading key of the dedup order, so dropping low-quality rows before
    the dedup window gives the same Gold while shuffling fewer rows.
    """
    scored = score_postings(bronze, q).where(F.col("is_high_quality"))
    return to_gold(keep_best_per_key(scored).select(*SILVER_COLUMNS), require_relevant)


def gold_by_job(gold: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One Gold row per ``job_id``: higher quality, then smaller ``dedup_key``."""
    w = Window.partitionBy("job_id").orderBy(F.col("quality_score").desc(), F.col("dedup_key").asc())
    out = gold.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return out.select(*columns) if columns else out
