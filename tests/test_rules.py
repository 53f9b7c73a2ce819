"""Rule-level cases on small tables built here: scoring, cleaning, feeds, chunking, matching."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirelake.functions.text import clean_html
from hirelake.operators import curation as C
from hirelake.operators.chunking import chunk_text
from hirelake.rules import  ChunkSettings
from hirelake.schemas import FEED_PAGES, JOB_POSTINGS
from hirelake.sources import feeds as FD

SOUND_TEXT = "A sound description of a data role with enough words to pass the length rule. " * 4


def posting(job_id="remoteok:1", title="Data Engineer", company="Acme", location="Remote",
            text=SOUND_TEXT, url="https://example.test/1", published="2025-07-01T00:00:00Z",
            ingested="2025-07-02T00:00:00+00:00", tags=()):
    return (job_id, "remoteok", job_id.split(":")[1], url, url, company, title, location, 0, 0, list(tags),
            f"<p>{text}</p>" if text is not None else None, text, published, ingested)


def postings(spark, *rows):
    return spark.createDataFrame(list(rows), JOB_POSTINGS)


def scored(spark, *rows):
    return {r["job_id"]: r for r in C.score_postings(postings(spark, *rows)).collect()}


# ---------------------------------------------------------------- quality, relevance, skills

def test_description_length_threshold(spark):
    s = scored(spark, posting("remoteok:1", text="x" * 179), posting("remoteok:2", text="x" * 180))
    assert s["remoteok:1"]["quality_score"] == 60
    assert s["remoteok:1"]["quality_flags"] == ["short_description"]
    assert s["remoteok:2"]["quality_score"] == 100


def test_placeholder_title_alone_reaches_gold(spark):
    rows = [posting("remoteok:1", title="Job Title")]
    s = scored(spark, *rows)
    assert s["remoteok:1"]["quality_score"] == 65
    assert s["remoteok:1"]["quality_flags"] == ["placeholder_title"]
    gold = C.to_gold(C.silver_jobs(C.bronze_jobs(postings(spark, *rows), "r"))).collect()
    assert [g["job_id"] for g in gold] == ["remoteok:1"]


def test_short_title_and_company_have_no_flag(spark):
    rows = [posting("remoteok:1", title="QA", company="X")]
    s = scored(spark, *rows)
    assert s["remoteok:1"]["quality_score"] == 60
    assert s["remoteok:1"]["quality_flags"] == []
    assert C.to_gold(C.silver_jobs(C.bronze_jobs(postings(spark, *rows), "r"))).count() == 0


def test_empty_and_null_fields(spark):
    empty = ("remoteok:1", "remoteok", "1", "", "", "", "", "", 0, 0, [], "", "", "", "")
    null = ("remoteok:2", "remoteok", "2", None, None, None, None, None, 0, 0, [], None, None, None, "")
    s = {r["job_id"]: r for r in C.score_postings(spark.createDataFrame([empty, null], JOB_POSTINGS)).collect()}
    assert s["remoteok:1"]["quality_score"] == 10
    assert s["remoteok:2"]["quality_score"] == 100
    assert s["remoteok:2"]["quality_flags"] == []


def test_placeholder_phrases(spark):
    s = scored(spark, posting("remoteok:1", text=SOUND_TEXT + " lorem ipsum dolor"),
               posting("remoteok:2", title="Senior How Apply"),
               posting("remoteok:3", title="Job Title Senior"))
    assert "placeholder_description" in s["remoteok:1"]["quality_flags"]
    assert s["remoteok:2"]["quality_flags"] == ["placeholder_title"]
    assert s["remoteok:3"]["quality_flags"] == []


def test_title_phrase_without_word_boundary(spark):
    s = scored(spark, posting("remoteok:1", title="HTML Engineer", text="x " * 100))
    assert s["remoteok:1"]["relevance_score"] == 55


def test_pyspark_tags_spark_but_earns_no_points(spark):
    s = scored(spark, posting("remoteok:1", title="Designer", company="Studio", location="Berlin",
                              text="We use PySpark and PostgreSQL daily. " * 6))
    assert s["remoteok:1"]["relevance_score"] == 0
    assert s["remoteok:1"]["extracted_skills"] == ["spark", "postgres"]


def test_whole_words_and_aliases(spark):
    s = scored(spark, posting("remoteok:1", text="pythonic code on Amazon Web Services, apache   spark, K8s. " * 4),
               posting("remoteok:2", text="python, sql, spark, databricks and etl " * 5))
    assert s["remoteok:1"]["extracted_skills"] == ["spark", "aws", "kubernetes"]
    assert s["remoteok:2"]["relevance_score"] == 100


def test_dedup_key_ignores_case_and_spacing(spark):
    s = scored(spark, posting("remoteok:1", company="Acme  Corp", title="Data Engineer", location="Remote"),
               posting("adzuna:2", company="ACME CORP", title=" data   engineer", location="remote"))
    assert s["remoteok:1"]["dedup_key"] == s["adzuna:2"]["dedup_key"]


def test_silver_keeps_best_quality_before_newest(spark):
    older = posting("remoteok:1", published="2025-07-01T00:00:00Z")
    newer = posting("remoteok:2", published="2025-09-01T00:00:00Z", url="example.test/2")
    silver = C.silver_jobs(C.bronze_jobs(postings(spark, older, newer), "r")).collect()
    assert [(r["job_id"], r["quality_score"]) for r in silver] == [("remoteok:1", 100)]


def test_published_times(spark):
    rows = [posting(f"remoteok:{i}", published=p) for i, p in enumerate(
        ["", "recently", "2025-07-21T22:12:49+02:00", "2025-07-21 22:12", "2025-07-21", None])]
    got = {r["job_id"]: r["published_at_ts"] for r in C.bronze_jobs(postings(spark, *rows), "r").collect()}
    assert got["remoteok:0"] is None and got["remoteok:1"] is None and got["remoteok:4"] is None
    assert got["remoteok:5"] is None
    assert got["remoteok:2"] == dt.datetime(2025, 7, 21, 20, 12, 49)
    assert got["remoteok:3"] == dt.datetime(2025, 7, 21, 22, 12)


# ---------------------------------------------------------------- html and feeds

def test_clean_html(spark):
    df = spark.createDataFrame([("<p>Python &amp; SQL</p><br><b>Remote</b>",), ("a &lt;b&gt; c",), ("&amp;lt;",),
                                (None,), ("x<BR />y",)], "h string")
    out = [r[0] for r in df.select(clean_html(F.col("h"))).collect()]
    assert out == ["Python & SQL \n Remote", "a c", "&lt;", "", "x\ny"]


def _pages(spark, *pages):
    rows = [(i + 1, src, None, 1, payload, dt.datetime(2025, 7, 1)) for i, (src, payload) in enumerate(pages)]
    return FD.read_feed_pages(spark.createDataFrame(rows, FEED_PAGES))


def test_remoteok_items_dropped_and_kept(spark):
    items = [{"legal": "terms"}, {"legal": None, "id": 1}, 5, {"id": 0}, {"id": " "}, {"id": "0", "position": "X"},
             {"id": 7, "position": "A"}, {"id": 8, "location": ""}, {"id": 9, "location": "  "}]
    rows = FD.normalize_remoteok(_pages(spark, ("remoteok", json.dumps(items)))).collect()
    by_id = {r["source_native_id"]: r for r in rows}
    assert sorted(by_id) == ["0", "7", "8", "9"]
    assert by_id["7"]["location"] == "Remote"
    assert by_id["8"]["location"] == "Remote"
    assert by_id["9"]["location"] == ""
    assert by_id["7"]["job_id"] == "remoteok:7"


def test_salary_coercion(spark):
    values = ["1234.9", "-7.9", "1e3", "1,000", "NaN", None, "", "1_000", True, 1234.9, [1], " 12 "]
    items = [{"id": i + 1, "salary_min": v, "salary_max": 0} for i, v in enumerate(values)]
    rows = FD.salaries(_pages(spark, ("remoteok", json.dumps(items)))).orderBy("item_pos").collect()
    assert [r["salary_min"] for r in rows] == [1234, -7, 1000, 0, 0, 0, 0, 1000, 1, 1234, 0, 12]


def test_tag_cleaning(spark):
    items = [{"id": 1, "tags": [" a ", None, "", "b", "a", 3]}, {"id": 2, "tags": "solo"}, {"id": 3}]
    rows = FD.remoteok_tags(_pages(spark, ("remoteok", json.dumps(items)))).orderBy("item_pos").collect()
    assert [r["tags"] for r in rows] == [["a", "b", "a", "3"], [], []]


def test_page_reasons(spark):
    # The truncated payload below is made up for the test.
    rep = FD.page_report(_pages(spark, ("remoteok", "[1, 2"), ("adzuna", '{"results": 5}'), ("other", "[]"),
                                ("adzuna", '{"results": [{"id": "9"}]}'))).orderBy("page_id").collect()
    assert [(r["status"], r["reason"], r["n_elements"]) for r in rep] == [
        ("rejected", "bad_json", None), ("rejected", "bad_shape", None), ("rejected", "unknown_source", None),
        ("ok", None, 1)]


def test_adzuna_nested_fields(spark):
    page = {"results": [{"id": " 42 ", "title": " T ", "company": {"display_name": " Co "},
                         "location": {"display_name": "Berlin"}, "redirect_url": "https://x.test/42",
                         "description": " <b>plain</b> ", "created": "2025-07-01T00:00:00Z"},
                        {"id": "", "title": "blank id"}, {"id": "43"}]}
    rows = {r["job_id"]: r for r in FD.normalize_adzuna(_pages(spark, ("adzuna", json.dumps(page)))).collect()}
    assert sorted(rows) == ["adzuna:42", "adzuna:43"]
    r = rows["adzuna:42"]
    assert (r["title"], r["company"], r["location"], r["source_url"], r["tags"]) == \
        ("T", "Co", "Berlin", "https://x.test/42", [])
    assert r["description_text"] == "<b>plain</b>"
    assert rows["adzuna:43"]["company"] == ""


def test_empty_union_fails(spark):
    empty = _pages(spark, ("remoteok", "[]"))
    with pytest.raises(FD.EmptyFeedError):
        FD.union_sources(FD.normalize_remoteok(empty), FD.normalize_adzuna(empty))


# ---------------------------------------------------------------- chunking

def test_chunk_windows(spark):
    df = spark.createDataFrame([("k", "j", "abcdefghij")], "dedup_key string, job_id string, semantic_text string")
    out = [r["chunk_text"] for r in chunk_text(df, settings=ChunkSettings(4, 1)).orderBy("chunk_index").collect()]
    assert out == ["abcd", "defg", "ghij"]


@pytest.mark.parametrize("length,expected", [(0, 0), (1200, 1), (1201, 2), (2250, 2), (2251, 3)])
def test_chunk_counts(spark, length, expected):
    df = spark.createDataFrame([("k", "j", "x" * length)], "dedup_key string, job_id string, semantic_text string")
    assert chunk_text(df).count() == expected


def test_chunk_settings_are_checked():
    with pytest.raises(ValueError):
        ChunkSettings(100, 100)


# ---------------------------------------------------------------- matching


def test_group_positions_split_a_hot_group(spark):
    from pyspark.sql import Window

    from hirelake.functions.ordering import with_group_position
    # One group holds most rows, with ties on the first order key.
    rows = [(1, i, i % 7) for i in range(2000)] + [(g, i, i % 3) for g in range(2, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "g bigint, id bigint, k int")
    got = with_group_position(df, ["g"], [F.col("k").desc(), F.col("id").asc()], partitions=8)
    want = df.withColumn("pos", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("k").desc(), F.col("id").asc())).cast("int"))
    assert sorted(tuple(r) for r in got.select("g", "id", "k", "pos").collect()) == \
        sorted(tuple(r) for r in want.select("g", "id", "k", "pos").collect())
