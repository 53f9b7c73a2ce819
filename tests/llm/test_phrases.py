import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hirelake.llm import phrases
from hirelake.llm.phrases import PhraseTrie, collocations, score


def expected(rows, top=2000):
    """The same result from plain counts of every phrase."""
    counts, total = {}, Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= 10}
        kept = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            lowest = min((1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            k = lowest[1]
            kept.append((-lowest[0], -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (low, less, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out[lang, rank] = (phrase.decode(), -less, left, right, total[lang], -low)
    return out


def found(docs, **options):
    return {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in collocations(docs, **options).collect()}


def made_up(rng, size):
    """Rows of made-up words, frequent and rare, with marks, capitals and other scripts between them."""
    words = [*"abcde", "New", "York", "city", "é", "日本", "ÀB", "x\xa0y"]
    joints = [" "] * 12 + ["\t", "  ", ", ", ".", "\r\n", "!? "]
    return [(rng.choice(["en", "en", "fr", None]), "".join(
        rng.choice(words) + rng.choice(joints) + ("New York city " if rng.random() < .1 else "") for _ in range(size))) for _ in range(60)]


def test_equals_plain_counts(spark):
    rows = made_up(random.Random(4), 120)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert found(docs) == expected(rows)
    assert found(docs, top=7) == expected(rows, top=7)


def test_full_tries_lose_nothing():
    rng = np.random.default_rng(8)
    for length in (2, 3):
        trie, wanted, total, burst = PhraseTrie(length), Counter(), Counter(), False
        for _ in range(30):
            rows, counts = np.unique(rng.zipf(1.3, (4000, length)).clip(max=300), axis=0, return_counts=True)
            trie.add(rows, counts)
            wanted.update({tuple(r): n for r, n in zip(rows.tolist(), counts.tolist(), strict=True)})
            burst |= bool(trie.burst)
            if trie.held > 20000:
                run = trie.spill(5000).tolist()
                assert run == sorted(run) and trie.held <= 5000
                total.update({tuple(r[:-1]): r[-1] for r in run})
        assert burst == (length == 3)
        run = trie.spill(0).tolist()
        total.update({tuple(r[:-1]): r[-1] for r in run})
        assert total == wanted and trie.held == 0


def test_many_distinct_words():
    columns = [np.array([1, 5, 1, 7]), np.array([2, 2, 2, 0]), np.array([3, 9, 3, 4])]
    for size in (10, 2**22):
        rows, counts = phrases._distinct(columns, size)
        assert rows.tolist() == [[1, 2, 3], [5, 2, 9], [7, 0, 4]] and counts.tolist() == [2, 1, 1]


def test_scores_are_exact(spark):
    values = [(3, 7, 11), (10**11 + 7, 10**11 + 9, 10**12 + 3), (999999999999, 999999999999, 999999999999), (10, 10, 10)]
    rows = spark.createDataFrame(values, "a long, l long, r long").select("*", score(F.col("a"), F.col("l"), F.col("r")).alias("s")).collect()
    assert all(r.s == 1000000 * r.a * r.a // (r.l * r.r) for r in rows)


def test_real_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text")
    result = found(docs)
    assert result == expected([tuple(r) for r in docs.collect()]) and result


def test_odd_rows(spark):
    schema = "a string, lang string, text string"
    given = [("x", None, "same words here"), ("x", "en", None), ("x", "en", ""), ("x", "und", "same words. " * 5)] * 6
    assert found(spark.createDataFrame(given, schema)) == expected([r[1:] for r in given])
    assert collocations(spark.createDataFrame([], schema)).collect() == []
