import random
import re

import pytest

from hirelake.llm.license_templates import PHRASES
from hirelake.llm.licenses import compile_template, license_matches, license_report

SCHEMA = "n_words string, doc_id long, text string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["CC", "by", "BY-NC", "General Public", "license.", "all", "Rights", "reserved", "été", "x1", "a" * 50]
    texts = [None, "", " .,", "cc by", "cc by cc by", "©cc by", "all rights  reserved all rights\nreserved"]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    rows = [("x", i, t) for i, t in enumerate(texts)] + [("x", None, "cc by"), ("x", 3, "cc by")]
    found = license_report(license_matches(spark.createDataFrame(rows, SCHEMA))).collect()
    expected = []
    for _, i, t in rows:
        w = words_of(t)
        hits = [(at, label) for phrase, label in PHRASES.items() for at in range(len(w)) if w[at:at + len(p := phrase.split())] == p]
        starts = [at for at, _ in hits]
        expected.append((i, len(w), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in found)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in found)


def test_standard_gpl_notice(spark):
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
              " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    docs = spark.createDataFrame([("x", n, notice.format(n)) for n in (2, 3)], SCHEMA)
    found = {r.doc_id: r.labels.split(",") for r in license_report(license_matches(docs)).collect()}
    assert "gpl-2.0" in found[2] and "gpl-3.0" in found[3]


@pytest.mark.parametrize(("template", "text", "end"), [
    ("under the [[terms of the]] mit license", "under the mit license", 4),
    ("under the [[terms of the]] mit license", "under the terms of the mit license now", 7),
    ("under the [[terms of the]] mit license", "under the terms of mit license", None),
    ("copyright [[c]] {{1-3}} all rights", "copyright c a b c all rights", 7),
    ("copyright {{1-3}} all rights", "copyright a b c d all rights", None),
    ("copyright {{0-2}} all rights", "copyright all rights", 3),
    ("a [[b [[c]] d]] e", "a b d e", 4),
    ("a [[b [[c]] d]] e", "a c e", None)])
def test_regions(template, text, end):
    assert compile_template(template).longest(text.split(), 0) == end


def test_notices_and_changed_wording(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions:\nThe above copyright "
           "notice and this permission notice shall be included in all copies or substantial portions of the Software.")
    rows = [("", 1, "pad " * 70_000 + mit), ("", 2, mit.replace("deal in", "deal with")), ("", 3, "Released under the MIT License."),
            ("", 4, "Copyright (c) 2020 Jo Doe. All rights reserved")]
    got = {r.doc_id: r for r in license_report(license_matches(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert {i: r.labels for i, r in got.items()} == {1: "mit", 2: "", 3: "mit", 4: "copyright-notice,reserved"}
    assert got[1].score > got[4].score > got[2].score == 0


def test_templates_need_mandatory_words():
    for bad in ("[[a]]", "a [[b", "{{1-2}}"):
        with pytest.raises(ValueError):
            compile_template(bad)
    assert compile_template("[[x]] a {{0-2}} b c").anchor == ["b", "c"]
