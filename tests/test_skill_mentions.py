"""Skills are found in posting texts exactly where they stand as words of their own."""

import re

from hirelake.operators.skill_mentions import mentions, untagged_skills

# Postings and skills are made up for this test.
TEXTS = {"a": "Go, Rust and C++ on .NET", "b": "google cloud", "c": "Machine  learning (ML) / node.js", "d": "naïve étude", "e": "x++y ++ z", "f": None}
SKILLS = ["go", "rust", "c++", ".net", "net", "google", "cloud", "machine learning", "learning", "ml", "node.js", "node", "na", "étude", "tude", "++",
          "c", r"a\e", "machine  learning"]


def _gold(spark):
    rows = [(key, text, None, None, None, [], ["rust"]) for key, text in TEXTS.items()]
    return spark.createDataFrame(rows, "dedup_key string, title string, company string, location string, description_text string, "
                                       "tags array<string>, extracted_skills array<string>")


def test_mentions_equal_a_search_for_every_skill_in_every_text(spark):
    wanted = set()
    for key, text in TEXTS.items():
        plain = re.sub(r"\s+", " ", (text or "").lower())
        wanted |= {(key, s) for s in SKILLS if re.search(rf"(?<!\w){re.escape(s)}(?!\w)", plain)}
    found = mentions(_gold(spark), spark.createDataFrame([(s,) for s in SKILLS], "skill string")).collect()
    assert {(r.dedup_key, r.skill) for r in found} == wanted and len(found) == len(wanted)
    assert {r.skill for r in found if r.credited} == {"rust"}


def test_credited_skills_are_not_reported(spark):
    held = spark.createDataFrame([(1, ["go", "rust"]), (2, ["go"]), (3, [])], "profile_id bigint, skills array<string>")
    assert [tuple(r) for r in untagged_skills(_gold(spark), held).collect()] == [("go", 1, 1, 2)]
