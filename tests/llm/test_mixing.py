import numpy as np
import pytest

from hirelake.llm.mixing import mixed, rake

SCHEMA = "doc_id long, text string, source string, lang string, tokens int, weight string"


def test_raking_equals_numpy(spark):
    rng = np.random.default_rng(2)
    table = rng.integers(1, 1000, (4, 3)).astype(float)
    rows, columns = np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.5, 0.25, 0.25])
    cells = spark.createDataFrame([(i, j, int(table[i, j])) for i in range(4) for j in range(3)], "a int, b int, tokens long")
    targets = {n: spark.createDataFrame([(i, float(x)) for i, x in enumerate(t)], f"{n} int, target double") for n, t in (("a", rows), ("b", columns))}
    got = np.zeros((4, 3))
    for r in rake(cells, targets, 1e-6).collect():
        got[r.a, r.b] = r.weight
    for _ in range(200):
        table *= (rows / table.sum(axis=1))[:, None]
        table *= columns / table.sum(axis=0)
    assert got == pytest.approx(table, abs=1e-6)


def test_contradicting_targets_end(spark):
    cells = spark.createDataFrame([(0, 0, 5), (1, 1, 5)], "a int, b int, tokens long")
    targets = {n: spark.createDataFrame([(0, t), (1, 1 - t)], f"{n} int, target double") for n, t in (("a", 0.9), ("b", 0.2))}
    assert len(rake(cells, targets).collect()) == 2


def test_shares_and_odd_rows(spark):
    docs = [(i, "word " * (i % 7 + 1) + ("a | b | c" if i % 5 == 0 else ""), "big" if i % 10 else f"small{i % 3}", "en" if i % 4 else "de", 0, "")
            for i in range(20_000)]
    odd = [(50_000, None, None, None, 0, ""), (50_001, "", "big", "en", 0, ""), (None, "x", "big", "en", 0, ""), docs[0]]
    found = mixed(spark.createDataFrame(docs + odd, SCHEMA), keep=0.6, temper={"source": 0.7, "lang": 0.5, "topic": 1.0}).toPandas()
    assert len(found) == len(docs) + len(odd)
    assert found["probability"].between(0, 1).all() and found["selected"].notna().all()
    assert found[found["n_tokens"] == 0]["selected"].all()
    kept = found[found["selected"]]
    assert kept["n_tokens"].sum() / found["n_tokens"].sum() == pytest.approx(0.6, abs=0.02)
    expected = found.groupby("lang")["n_tokens"].sum() ** 0.5
    expected /= expected.sum()
    if found["probability"].max() < 1:
        share = kept.groupby("lang")["n_tokens"].sum() / kept["n_tokens"].sum()
        assert share["de"] == pytest.approx(expected["de"], abs=0.02)
    assert mixed(spark.createDataFrame([], SCHEMA)).collect() == []
