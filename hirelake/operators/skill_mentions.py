"""Candidates' skills in the texts of postings, beside the skills that tagging credits.

A skill is mentioned where its text stands with no letter, digit or underscore next to it.  Each of its
words is then a whole word of the posting, so postings and skills meet on one word of the skill, its longest,
and only the pairs that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import collapse_unicode_spaces
from .curation import with_search_text

WORD_CHARACTER = r"\p{L}\p{Nd}_"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTER}]+"), F.lit(0))


def _anchor(skill: Column) -> Column:
    """The longest word of a skill, or the first character of a skill without words."""
    longest = F.array_max(F.transform(_words(skill), lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    return F.coalesce(longest["word"], F.substring(skill, 1, 1))


def _anchors(text: Column) -> Column:
    """Every word and every other visible character of a text, once each."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTER}]+|[^{WORD_CHARACTER} ]"), F.lit(0)))


def mentions(gold: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per Gold posting (``dedup_key``) and ``skill`` that its search text mentions, and whether it is ``credited``."""
    texts = with_search_text(gold).select("dedup_key", "extracted_skills", collapse_unicode_spaces(F.col("search_text")).alias("text"))
    met = texts.select("dedup_key", F.explode(_anchors(F.col("text"))).alias("anchor")).join(
        skills.select("skill", _anchor(F.col("skill")).alias("anchor")), "anchor").select("dedup_key", "skill")
    # A skill is lower-case, so it can't hold the mark that ends a quotation.
    pattern = F.concat(F.lit(rf"(?<![{WORD_CHARACTER}])\Q"), "skill", F.lit(rf"\E(?![{WORD_CHARACTER}])"))
    return met.join(texts, "dedup_key").where(F.contains("text", "skill") & F.regexp_like("text", pattern)).select(
        "dedup_key", "skill", F.array_contains("extracted_skills", F.col("skill")).alias("credited"))


def untagged_skills(gold: DataFrame, profile_skills: DataFrame) -> DataFrame:
    """Skills that postings mention without being credited: ``mentions``, those ``missed``, and the ``profiles`` that have the skill.

    ``profile_skills`` holds each profile's normalized ``skills`` list.
    """
    held = profile_skills.select(F.explode("skills").alias("skill")).groupBy("skill").agg(F.count("*").alias("profiles"))
    counts = mentions(gold, held).groupBy("skill").agg(F.count("*").alias("mentions"), F.count_if(~F.col("credited")).alias("missed"))
    return counts.where(F.col("missed") > 0).join(held, "skill").select("skill", "mentions", "missed", "profiles")
