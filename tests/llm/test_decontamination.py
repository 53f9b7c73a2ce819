import random
from itertools import combinations

import pytest

from hirelake.llm import decontamination
from hirelake.llm.decontamination import benchmark_overlaps

DOCS, ITEMS = "doc_id long, text string, item_id string, at int", "item_id long, text string, codes int"


def invented(rng, count):
    return ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(count)]


@pytest.mark.parametrize(("hits", "seeds"), [(100_000, 1_000_000), (0, 300)])
def test_planted_passages(spark, monkeypatch, hits, seeds):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits)
    monkeypatch.setattr(decontamination, "SEEDS_AT_ONCE", seeds)
    rng = random.Random(6)
    items = [invented(rng, n) for n in (15, 40, 60, 12, 30)]
    docs, expected = [], {}
    for i in range(60):
        text = invented(rng, rng.randint(0, 80))
        if i % 3 == 0:
            k = i // 3 % len(items)
            passage = list(items[k])
            if len(passage) > 20:
                for at in range(rng.randrange(9), len(passage), 9):
                    passage[at] = "changed"
            expected[i] = (k, len(text), len(text) + len(passage) - 1)
            text = text + [w.upper() + "," for w in passage] + invented(rng, 5)
        elif i % 3 == 1:
            text += items[1][:6] + invented(rng, 5) + items[2][10:17]  # too little to be a leak
        docs.append((i, " \n".join(text), "", 0))
    docs += [(900, None, "", 0), (901, "", "", 0), (None, docs[0][1], "", 0), docs[3]]
    table = spark.createDataFrame([(k, " ".join(t), 0) for k, t in enumerate(items)] + [(90, None, 0), (91, "a b", 0)], ITEMS)
    found = benchmark_overlaps(spark.createDataFrame(docs, DOCS), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, k) for i, (k, _, _) in expected.items()}
    assert len(found) == len(expected)
    for r in found:
        _, first, last = expected[r.doc_id]
        assert first <= r.first_word <= first + 9 and last - 9 <= r.last_word <= last


def test_any_two_replaced_words(spark):
    item = invented(random.Random(3), 13)
    docs = [(i, " ".join("changed" if at in pair else w for at, w in enumerate(item)), "", 0) for i, pair in enumerate(combinations(range(13), 2))]
    found = benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, " ".join(item), 0)], ITEMS)).collect()
    assert sorted((r.doc_id, r.same_words) for r in found) == [(i, 11) for i in range(78)]


def test_short_items_are_found_as_a_whole(spark):
    rng = random.Random(4)
    items = [invented(rng, n) for n in (1, 4, 9, 12)]
    docs = [(k, " ".join(["before", *t, "between", *t]), "", 0) for k, t in enumerate(items)]
    docs += [(10, " ".join(items[2][:-1]), "", 0), (11, "", "", 0), (12, " ".join(items[1]), "", 0)]
    table = spark.createDataFrame([(k, " ".join(t), 0) for k, t in enumerate(items)], ITEMS)
    found = benchmark_overlaps(spark.createDataFrame(docs, DOCS), table).collect()
    assert sorted(tuple(r) for r in found) == [(k, k, 1, 2 * len(t) + 1, len(t)) for k, t in enumerate(items)] + [(12, 1, 0, 3, 4)]


def test_long_repetitive_text(spark):
    words = 20_000
    docs = spark.createDataFrame([(1, "again " * words, "", 0), (2, "again " * 12, "", 0)], DOCS)
    found = benchmark_overlaps(docs, spark.createDataFrame([(5, "again " * 20, 0)], ITEMS)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 5, 0, words - 1, 13), (2, 5, 0, 11, 12)]


def test_empty_tables(spark):
    none, item = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a " * 20, 0)], ITEMS)
    assert benchmark_overlaps(none, item).collect() == []
    assert benchmark_overlaps(spark.createDataFrame([(1, "a " * 20, "", 0)], DOCS), item.limit(0)).collect() == []
