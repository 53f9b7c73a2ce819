"""Candidate profiles: write requests, skill sets and the demo profile.

Write requests are JSON bodies parsed on the executors into VARIANTs.  Every accepted
request replaces all fields of its profile, so the next table needs only the last
accepted request per profile (a grouped ``max_by``) and the first (for creation time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_unicode
from ..rules import DemoProfile
from ..session import cut_lineage
from ..sources.feeds import as_array, as_object, parse_whole, truthy, vtext, vtype

NEW_PROFILE_BASE = 1_000_000_000_000
INT_TEXT = r"(?U)^\s*[+-]?[0-9]+\s*$"


def _text_list(v: Column) -> Column:
    """A JSON list as text items, a bare string as one item, anything else as []."""
    t = vtype(v)
    return (F.when(t.startswith("ARRAY"), F.transform(as_array(v), lambda e: vtext(e)))
            .when(t == "STRING", F.array(F.try_variant_get(v, "$", "string")))
            .otherwise(F.array().cast("array<string>")))


def _min_salary(v: Column) -> tuple[Column, Column]:
    """(value, ok): null/absent -> (null, ok); integer or integer text -> value; else not ok."""
    t = vtype(v)
    text = F.try_variant_get(v, "$", "string")
    from_text = strip_unicode(text).try_cast("int")
    is_int_type = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    value = (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("int"))
             .when(is_int_type, F.try_variant_get(v, "$", "bigint").try_cast("int"))
             .when((t == "STRING") & text.rlike(INT_TEXT), from_text))
    ok = v.isNull() | F.is_variant_null(v) | value.isNotNull()
    return value, ok


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse each request body; add its fields, ``reason`` (null when accepted) and order key."""
    body, valid = parse_whole(F.col("body"), "variant")
    m = F.when(valid, as_object(body))
    parsed = updates.withColumn("_m", m)

    def f(name):
        return F.col("_m")[name]

    salary, salary_ok = _min_salary(f("min_salary"))
    name = f("display_name")
    out = parsed.select(
        "update_id", "profile_id", "ts", "_m",
        F.when((vtype(name) == "STRING") & (F.try_variant_get(name, "$", "string") != ""),
               F.try_variant_get(name, "$", "string")).otherwise(F.lit("Candidate")).alias("display_name"),
        vtext(f("headline")).alias("headline"),
        _text_list(f("target_roles")).alias("target_roles"),
        _text_list(f("preferred_locations")).alias("preferred_locations"),
        F.when(~F.coalesce(F.map_contains_key("_m", "remote_only"), F.lit(False)), F.lit(True))
         .otherwise(truthy(f("remote_only"))).alias("remote_only"),
        salary.alias("min_salary"),
        vtext(f("resume_text")).alias("resume_text"),
        _text_list(f("skills")).alias("skills"),
        F.when(F.col("_m").isNull(), F.lit("not_an_object")).when(~salary_ok, F.lit("bad_min_salary")).alias("reason"))
    return out.drop("_m")


PROFILE_FIELDS = ["display_name", "headline", "target_roles", "preferred_locations", "remote_only", "min_salary",
                  "resume_text"]


def _naming_created_profiles(candidates: DataFrame) -> DataFrame:
    """Ids of the requests that write a profile which an earlier request created.

    A request may name the id that an earlier request would give to a new profile.  That
    profile exists only if the earlier request did insert it, which may depend on a still
    earlier one: along such a chain, inserts and updates alternate.  The chains' lengths are
    found by doubling the links.
    """
    c = candidates.select("update_id", "profile_id", "ts")
    earlier = c.select(F.col("update_id").alias("named"), F.col("ts").alias("_ts"))
    before = F.struct("_ts", "named") < F.struct("ts", "update_id")
    links = cut_lineage(c.where(F.col("profile_id") > NEW_PROFILE_BASE).join(
        earlier, (F.col("profile_id") - NEW_PROFILE_BASE == F.col("named")) & before)
        .select("update_id", "named", F.lit(1).cast("bigint").alias("steps")))
    while True:
        onward = links.select(F.col("update_id").alias("named"), F.col("named").alias("_next"), F.col("steps").alias("_more"))
        joined = links.join(onward, "named", "left")
        if joined.where(F.col("_next").isNotNull()).isEmpty():
            return links.where(F.col("steps") % 2 == 1).select("update_id")
        links = cut_lineage(joined.select("update_id", F.coalesce("_next", "named").alias("named"),
                                          (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps")))


def accepted_with_targets(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Accepted requests with the profile id they write (known id, or a new id)."""
    parsed = parse_updates(updates).where(F.col("reason").isNull())
    known = profiles.select(F.col("profile_id").alias("_known")).distinct()
    with_known = parsed.join(known, parsed["profile_id"] == known["_known"], "left")
    created = _naming_created_profiles(with_known.where(F.col("_known").isNull())).withColumn("_created", F.lit(True))
    target = (F.when(F.col("_known").isNotNull() | F.col("_created"), F.col("profile_id"))
              .otherwise(F.lit(NEW_PROFILE_BASE) + F.col("update_id")))
    return with_known.join(created, "update_id", "left").withColumn("_target", target).drop("_known", "_created")


def rejected_updates(updates: DataFrame) -> DataFrame:
    """Requests without effect, each once: the body is no JSON object, or its salary no 32-bit integer."""
    return parse_updates(updates).where(F.col("reason").isNotNull()).select(
        "update_id", "profile_id", "ts", "reason").distinct()


def upsert_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """The next profiles table after applying every accepted request in (ts, update_id) order."""
    acc = accepted_with_targets(profiles, updates)
    order = F.struct("ts", "update_id")
    last = acc.groupBy("_target").agg(
        F.max_by(F.struct(*PROFILE_FIELDS, F.col("ts").alias("_ts")), order).alias("_l"),
        F.min("ts").alias("_first_ts"))
    cols = profiles.columns
    cur = profiles.join(last, profiles["profile_id"] == last["_target"], "full_outer")
    touched = cur.where(F.col("_target").isNotNull()).select(
        F.coalesce("profile_id", "_target").alias("profile_id"),
        *[F.col(f"_l.{c}").alias(c) for c in PROFILE_FIELDS],
        F.coalesce("created_at", "_first_ts").alias("created_at"), F.col("_l._ts").alias("updated_at"))
    untouched = cur.where(F.col("_target").isNull()).select(*cols)
    return untouched.unionByName(touched.select(*cols))


def replace_skills(profiles: DataFrame, skills: DataFrame, updates: DataFrame) -> DataFrame:
    """The next skills table: each touched profile's set comes from its last accepted request."""
    acc = accepted_with_targets(profiles, updates)
    last = acc.groupBy("_target").agg(F.max_by(F.struct("skills", "ts"), F.struct("ts", "update_id")).alias("_l"))
    items = last.select(F.col("_target").alias("profile_id"), F.col("_l.ts").alias("created_at"),
                        F.posexplode_outer("_l.skills").alias("pos", "raw"))
    items = items.withColumn("skill_name", strip_unicode(F.col("raw"))) \
                 .where(F.col("skill_name").isNotNull() & (F.length("skill_name") > 0)) \
                 .withColumn("normalized_skill", F.lower(F.col("skill_name")))
    firsts = items.groupBy("profile_id", "normalized_skill").agg(
        F.min_by(F.struct("skill_name", "created_at"), F.col("pos")).alias("_f"))
    new_rows = firsts.select("profile_id", F.col("_f.skill_name").alias("skill_name"), "normalized_skill",
                             F.col("_f.created_at").alias("created_at"))
    touched = last.select(F.col("_target").alias("profile_id"))
    kept = skills.join(touched, "profile_id", "left_anti").select("profile_id", "skill_name", "normalized_skill",
                                                                   "created_at")
    return kept.unionByName(new_rows)


def profiles_with_skills(profiles: DataFrame, skills: DataFrame) -> DataFrame:
    """Profiles with sorted skill names (repeats kept) and their distinct normalized skills."""
    agg = skills.groupBy("profile_id").agg(F.array_sort(F.collect_list("skill_name")).alias("skills"),
                                           F.array_sort(F.collect_set("normalized_skill")).alias("normalized_skills"))
    empty = F.array().cast("array<string>")
    return profiles.join(agg, "profile_id", "left").select(
        "profile_id", "display_name", "headline", "target_roles", "preferred_locations", "remote_only",
        "min_salary", F.coalesce("skills", empty).alias("skills"),
        F.coalesce("normalized_skills", empty).alias("normalized_skills"))


def seed_profile(spark: SparkSession, profiles: DataFrame, skills: DataFrame, demo: DemoProfile = DemoProfile(),
                 now=None):
    """Return (result row, next profiles, next skills): the demo profile's id, created or found."""
    found = profiles.where(F.col("display_name") == F.lit(demo.display_name)).agg(F.min("profile_id")).first()[0]
    if found is not None:
        return spark.createDataFrame([(int(found), False)], "profile_id bigint, created boolean"), profiles, skills
    top = profiles.agg(F.max("profile_id")).first()[0]
    new_id = 1 if top is None else int(top) + 1
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    row = spark.range(1).select(
        F.lit(new_id).cast("bigint").alias("profile_id"), F.lit(demo.display_name).alias("display_name"),
        F.lit(demo.headline).alias("headline"), F.array(*[F.lit(x) for x in demo.target_roles]).alias("target_roles"),
        F.array(*[F.lit(x) for x in demo.preferred_locations]).alias("preferred_locations"),
        F.lit(demo.remote_only).alias("remote_only"), F.lit(demo.min_salary).cast("int").alias("min_salary"),
        F.lit(demo.resume_text).alias("resume_text"), ts.alias("created_at"), ts.alias("updated_at"))
    demo_skills = spark.createDataFrame([(new_id * 100 + i, new_id, s, s.lower()) for i, s in enumerate(demo.skills)],
                                        "skill_id bigint, profile_id bigint, skill_name string, normalized_skill string") \
        .withColumn("created_at", ts)
    return (spark.createDataFrame([(new_id, True)], "profile_id bigint, created boolean"),
            profiles.unionByName(row.select(*profiles.columns)), skills.unionByName(demo_skills.select(*skills.columns)))
