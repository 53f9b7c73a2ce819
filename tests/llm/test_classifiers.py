"""Classifiers on texts made up for the tests: invented words, marks and insults."""

import random
import zlib

import numpy as np
import pytest

from hirelake.llm import quality, toxicity
from hirelake.llm.labelled import training_rows

SYLLABLES = "ba ce di fo gu ha le mi no pu ra se ti vo zu".split()
INSULTS = ["blockhead", "scoundrel", "nitwit", "knave"]


def made_up(count, seed):
    """(doc_id, text, toxic, quality): toxic texts hold an insult, poor ones end their words in marks."""
    rng = random.Random(seed)
    out = []
    for i in range(count):
        words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(10, 60))]
        toxic, good = rng.random() < 0.3, rng.random() < 0.8
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        if not good:
            words = [w + rng.choice(["!!", "$$$"]) for w in words]
        out.append((i, " ".join(words), int(toxic), int(good)))
    return out


CASES = [(toxicity.toxicity_scores, 2), (quality.quality_scores, 3)]


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_up(1500, 1)
    docs = [(i, t, "x") for i, t, _, _ in rows] + [(5000, None, "x"), (5001, "", "x"), (None, "", "x"), (3, rows[3][1], "x"),
                                                   (5002, rows[3][1] + " " + "la " * 200_000, "x")]
    # Held-out labels are turned round: a model that learned from them would do worse.
    flip = lambda i, v: 1 - v if zlib.crc32(str(i).encode()) % 5 == 0 else v
    labels = [(i, flip(i, q), flip(i, t), 0.0) for i, _, t, q in rows] + [(1, None, None, 0.0), (None, 1, 1, 0.0)]
    return (rows, spark.createDataFrame(docs, "doc_id long, text string, label string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int, score double"))


@pytest.mark.parametrize(("score", "column"), CASES)
def test_held_out_accuracy_and_odd_rows(tables, score, column):
    rows, docs, labels = tables
    found = score(docs, labels).collect()
    assert len(found) == len(rows) + 5
    by_id = {r.doc_id: r for r in found}
    assert all(0 <= r.score <= 1 for r in found)
    assert by_id[5000].score == by_id[5001].score == by_id[None].score
    held = [(by_id[r[0]].predicted, r[column]) for r in rows if by_id[r[0]].held_out]
    assert {r[0] for r in rows if by_id[r[0]].held_out} == {r[0] for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0}
    assert np.mean([a == b for a, b in held]) > 0.93


@pytest.mark.parametrize(("score", "column"), CASES)
def test_without_rows_or_labels(spark, tables, score, column):
    _, docs, labels = tables
    assert score(docs.limit(0), labels).collect() == []
    assert len({r.score for r in score(docs.limit(20), labels.limit(0)).collect()}) == 1


def test_interactions_equal_the_sum_over_pairs():
    coded = quality._encode([t.encode() for _, t, _, _ in made_up(30, 2)])
    model = quality.fit(coded, np.arange(30) % 2)
    entry, amount, starts = model.rows(*quality.features([b"one two two THREE"]))
    pairs = sum(float(model.factors[entry[i]] @ model.factors[entry[j]]) * amount[i] * amount[j]
                for i in range(len(entry)) for j in range(i))
    expected = model.bias + float(model.weights[entry] @ amount) + pairs
    assert model.logits(entry, amount, starts)[0][0] == pytest.approx(expected, abs=1e-4)


def test_filters_stop_at_the_end_of_a_text():
    model = toxicity.fit(toxicity._encode([t.encode() for _, t, _, _ in made_up(400, 3)]),
                         np.array([t for _, _, t, _ in made_up(400, 3)], dtype=np.float32))
    texts = [b"ba ce", b"nitwit", b"", b"di fo gu"]
    assert model.score(texts) == pytest.approx(np.concatenate([model.score([t]) for t in texts]), abs=1e-6)


def test_long_texts_are_learned_from_in_bounded_size(spark):
    # Invented words, far more of them than are learned from one text.
    long = " ".join("".join(SYLLABLES[int(d, 16) % 15] for d in f"{i:05x}") for i in range(30_000)) + " la" * 300_000 + " blockhead"
    for module, size in ((quality, 8 * len(quality.STATISTICS) + 8 * quality.LEARNED_WORDS), (toxicity, 8 * toxicity.LEARNED_WORDS)):
        assert len(module._encode([long.encode()])[0]) == size
    short = "la " * 9_000 + "blockhead"
    insult = toxicity._buckets([b"blockhead"])[0][0].tobytes()
    assert insult in toxicity._encode([short.encode()])[0]
    docs = spark.createDataFrame([(i, long) for i in range(1, 4)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(1, 4)], "doc_id long, toxic int")
    assert len(training_rows(docs, labels, "toxic", 10, toxicity._encode)[0]) == sum(zlib.crc32(str(i).encode()) % 5 != 0 for i in range(1, 4))
