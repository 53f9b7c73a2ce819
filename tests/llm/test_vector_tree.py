import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import vector_tree
from hirelake.llm.vector_tree import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, k):
    """Neighbours by comparing everything: {query: [(vec_id, score)]}."""
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    out = {}
    for i, v in zip(ids, vectors, strict=True):
        if i % 20 == 0:
            score = (vectors * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out[i] = [(ids[j], score[j]) for j in order]
    return out


def found(spark, rows, k=20):
    table = spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], "") for i, v in rows], SCHEMA)
    out = {}
    for r in nearest_vectors(table, lambda c: F.col(c) % 20 == 0, k).orderBy("query_id", "rank").collect():
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("block", [4096, 100])
def test_recall_and_order(spark, monkeypatch, block):
    monkeypatch.setattr(vector_tree, "BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * 0.4).astype(np.float32)) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 3500)]  # many copies of one vector
    truth, got = exact(rows, 20), found(spark, rows)
    assert got.keys() == truth.keys()
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in truth[q]}) / 20 for q in truth])
    assert recall >= 0.9
    scores = {(q, i): s for q in truth for i, s in truth[q]}
    assert all(scores.get((q, i), s) == pytest.approx(s, abs=1e-12) for q in got for i, s in got[q])
    assert [i for i, _ in got[3000]] == [i for i, _ in truth[3000]]


def test_few_and_unusable_rows(spark):
    good = [(0, [1, 0]), (1, [1, 0]), (2, [0.5, 1]), (20, [3, 0])]
    bad = [(40, None), (60, [0, 0]), (80, [1, None]), (3, [float("nan"), 1]), (4, [float("inf"), 1]), (5, []), (6, [1, 2, 3]), (None, [1, 1])]
    assert found(spark, good + bad + good[:1]) == {0: [(20, 3.0), (1, 1.0), (2, 0.5)], 20: [(0, 3.0), (1, 3.0), (2, 1.5)]}
    assert found(spark, [(1, [1, 0])]) == {} == found(spark, [])


def test_recall_without_clusters(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=16).astype(np.float32)) for i in range(4000)]
    truth, got = exact(rows, 20), found(spark, rows)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in truth[q]}) / 20 for q in truth]) >= 0.97
