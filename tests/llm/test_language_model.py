import itertools
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm.attention import CLASSES, HALF, ROWS, AttentionModel, Vocabulary
from hirelake.llm.language_model import Subwords, _start_model, _word_logs, document_scores, held_out, subwords, train, with_subwords, word_counts
from hirelake.llm.words import saved

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
#: Of 400 tokens, every third begins a word, as does the closing one.
BEGINS = np.arange(400) % 3 == 0
SCHEMA = "doc_id long, text string, score string, count int"


def small_model(seed=0):
    rng = np.random.default_rng(seed)
    words = Vocabulary(rng.integers(0, 50, 400).astype(float), BEGINS)
    follow = rng.integers(0, 4, (ROWS, 400))
    after = np.stack([np.bincount(words.group, f, CLASSES) for f in follow])
    pairs = np.flatnonzero(follow.ravel() > 1)
    model = AttentionModel(words, after, pairs, follow.ravel()[pairs])
    model.weights["out"] = rng.normal(0, 0.5, model.weights["out"].shape).astype(np.float32)
    return model


def test_every_token_is_scored_once_and_alone_or_together_alike():
    model, rng = small_model(), np.random.default_rng(1)
    texts = [np.r_[rng.integers(0, 399, n), 399].astype(np.int32) for n in (0, 1, HALF - 1, HALF, 100, 333)]
    places = [p for _, token, place in model.windows(texts) for p in place[token >= 0].tolist()]
    assert sorted(places) == list(range(sum(map(len, texts))))
    for together, alone in zip(model.log_chances(texts), zip(*(model.log_chances([t]) for t in texts), strict=True), strict=True):
        assert together == pytest.approx(np.concatenate(alone), rel=1e-4)


def test_chances_of_all_next_tokens_add_up_to_one():
    model = small_model()
    start = np.arange(20, dtype=np.int32)
    found = [model.log_chances([np.r_[start, t].astype(np.int32)]) for t in range(400)]
    chances = np.exp([c[-1] for c, _ in found])
    assert chances.sum() == pytest.approx(1, abs=1e-3)
    assert np.exp(found[0][1][-1]) == pytest.approx(chances[BEGINS].sum(), abs=1e-3)


def test_chances_of_all_next_words_add_up_to_one():
    """Of six tokens, 0, 3 and the closing 5 begin a word: all words of up to nine tokens nearly fill the whole."""
    counts = np.array([9.0, 1, 2, 8, 1, 30])
    words = Vocabulary(counts, np.array([True, False, False, True, False, True]))
    after = np.zeros((ROWS, CLASSES))
    after[:, words.group] = 50 * counts
    model = AttentionModel(words, after, np.empty(0, np.int64), np.empty(0))
    model.weights["out"] = np.random.default_rng(5).normal(0, 0.3, model.weights["out"].shape).astype(np.float32)
    inside = [w for n in range(7) for w in itertools.product((1, 2, 4), repeat=n)]
    texts = [np.array([0, 1, first, *w, 5], dtype=np.int32) for first in (0, 3) for w in inside] + [np.array([0, 1, 5], dtype=np.int32)]
    sizes = np.array([n for t in texts[:-1] for n in (2, len(t) - 3, 1)] + [2, 1])
    logs = _word_logs(model, texts, sizes)
    second = np.r_[np.arange(1, len(logs) - 2, 3), len(logs) - 1]
    assert 0.99 < np.exp(logs[second]).sum() < 1.001


def test_gradients_equal_differences():
    model = small_model()
    rows, token, _ = next(model.windows([np.random.default_rng(2).integers(0, 399, 70).astype(np.int32)]))
    token = token.ravel()
    real = np.flatnonzero(token >= 0)
    for name, step in model.gradients(rows, token).items():
        at = np.unravel_index(np.abs(step).argmax(), step.shape)
        loss = []
        for move in (-1e-2, 1e-2):
            model.weights[name][at] += move
            f = model.forward(rows)
            loss.append((f["total"][real, 0] - f["logits"][real, model.words.group[token[real]]]).mean())
            model.weights[name][at] -= move
        assert (loss[1] - loss[0]) / 2e-2 == pytest.approx(step[at], rel=0.05, abs=1e-4), name


def test_base_scores(spark):
    rng = random.Random(8)
    parts = "ba ce di fo gu".split()
    rows = [(i, " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 80))), "", 0) for i in range(300)]
    rows += [(400, None, "", 0), (401, "", "", 0), (None, "BA \n\tÉ", "", 0), rows[0], (402, "new\x0bwords é" + " ba" * 30_000, "", 0)]
    found = document_scores(spark.createDataFrame(rows, SCHEMA), VOCABULARY).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    counts = Counter(w for i, t, _, _ in rows if not held(i) for w in split(t))
    total = counts.total()
    expected = sorted((i or 0, held(i), len(w := split(t)), sum(x in counts for x in w), total,
                       round(sum(log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6)) for i, t, _, _ in rows)
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_counted_words_are_looked_up_in_memory_if_they_fit(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr("hirelake.llm.language_model.saved", lambda df, name, **options: stored.setdefault(name, saved(df, name, **options)))
    docs = spark.createDataFrame([(0, "the " * 250_000 + " ".join(f"w{i}" for i in range(3000))), (1, "the w1 unseen words")], "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, r.n_known, r.score) for r in document_scores(docs, VOCABULARY).collect()}
    assert found[0][:2] == (253_001, 253_001) and found[1][:2] == (5, 3)
    rare = {r.doc_id: sorted(w.word for w in r.rare) for r in stored.pop("scored-texts").collect()}
    assert rare == {0: [], 1: ["unseen", "words"]}
    # Words that do not fit, here all but the first, are joined with the same result; so is the closing token.
    stored.clear()
    monkeypatch.setattr("hirelake.llm.language_model.COMMON_WORDS", 2)
    joined = {r.doc_id: (r.n_tokens, r.n_known, r.score) for r in document_scores(docs, VOCABULARY).collect()}
    assert {r.doc_id: len(r.rare) for r in stored["scored-texts"].collect()} == {0: 3001, 1: 4}
    assert all(joined[i] == pytest.approx(found[i], rel=1e-5) for i in found)


def test_training_beats_the_counts_it_starts_from(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    training = docs.filter(~held_out())
    counts = word_counts(training)
    texts, _ = subwords(VOCABULARY).texts([(r.text or "").lower().encode().split() for r in docs.filter(held_out()).collect()])
    start, trained = _start_model(training, counts, VOCABULARY), train(training, counts, VOCABULARY)
    assert trained.log_chances(texts)[0].mean() > start.log_chances(texts)[0].mean() + 0.01


def test_held_out_documents_are_likelier_than_by_word_frequencies(spark, data_root):
    scores = document_scores(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"), VOCABULARY).filter("held_out")
    found = scores.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert found.score > found.base


def test_short_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(0, "red green blue"), (1, "one two three")], "doc_id long, text string").coalesce(1)
    counts = word_counts(docs)
    first, both = train(docs.filter("doc_id = 0"), counts, VOCABULARY), train(docs, counts, VOCABULARY)
    assert not np.array_equal(first.flat(), both.flat())


def test_words_split_together_have_the_subwords_of_each_alone():
    library, words = Subwords(VOCABULARY), ["red", "\u00a0blue", "x\u00a0", "it's", "12,5", "\u00e9t\u00e9", "\u2003", "<|endoftext|>"]
    ids, sizes = library.split(words)
    alone = [library.library.encode(" " + w, add_special_tokens=False).ids for w in words]
    assert (ids.tolist(), sizes.tolist()) == ([i for w in alone for i in w], [len(w) for w in alone])


def test_stored_subwords_are_not_split_again(spark, monkeypatch):
    docs = with_subwords(spark.createDataFrame([(0, "red green blue"), (1, None)], "doc_id long, text string"), VOCABULARY)
    monkeypatch.setattr("hirelake.llm.language_model.with_subwords", None)
    assert [len(r.ids) > 1 for r in docs.orderBy("doc_id").collect()] == [True, False]
    assert np.any(train(docs, word_counts(docs), VOCABULARY).weights["out"])


def test_empty_table(spark):
    assert document_scores(spark.createDataFrame([], SCHEMA), VOCABULARY).collect() == []
