import random
import re

import numpy as np
import pytest
import xxhash

from hirelake.llm import queries, simhash
from hirelake.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint int"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, max_bits):
    """Component of each (id, fingerprint) by comparing every pair."""
    root = {i: i for i, _ in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in values:
        for j, b in values:
            if (a ^ b).bit_count() <= max_bits:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i, _ in values}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = ["Été", "a", "BIG", "cat", "sat", "on", "mats", "x" * 70, "naïve", "end."]
    texts = [None, "", " \t\n", "one", "two words", "One"]
    base = [rng.choice(words) for _ in range(300)]
    for _ in range(40):
        edited = list(base)
        for _ in range(rng.randint(0, 3)):
            edited[rng.randrange(300)] = rng.choice(words)
        texts.append(rng.choice([" ", "\n", "  \t"]).join(edited))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(5, "One", 7)]
    found = simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    expected = plain_groups(list(prints.items()), 4)
    assert len(found) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert len(set(expected.values())) < len(rows) - 20


@pytest.mark.parametrize("chunk", [4096, 50])
def test_trie_walk_finds_every_link(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(200)}
    for v in list(values)[:60]:
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(3)}
    hub = rng.getrandbits(64)
    values |= {hub ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(200)}
    rows = list(enumerate(sorted(values)))
    table = spark.createDataFrame([(i, int(np.uint64(v).astype(np.int64))) for i, v in rows], "id long, fingerprint long")
    got = {r.id: r.component_id for r in connected_components(simhash.fingerprint_links(table)).collect()}
    expected = plain_groups(rows, 4)
    assert {i: got.get(i, i) for i, _ in rows} == expected


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, 5), (None, 3), (3, 2), (2, 3)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {2: 2, 3: 2}


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_keeps_every_document(spark, tmp_path):
    spark.createDataFrame([(1, "a b", 0), (2, "A  b", 0), (3, None, 0)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.simhash_near_duplicates(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [1, 1, 3]
