"""Text quality by a factorisation machine over hashed words, structure and size.

Every text becomes a sparse vector: its words, weighted and scaled to length one, and one entry for
the range that each structure statistic falls into.  The machine adds a weight per entry and a
low-rank interaction for each pair of entries; the sum over all pairs is half the square of the
entries' summed factors less the sum of their squares, so a text costs time in proportion to its words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hirelake.llm.labelled import log_odds, scored, sigmoid, training_rows
from hirelake.llm.words import find_words, hash_words, sum_by_text

#: Labelled rows used for training, and the different words learned from each: a text with more gives its heaviest.
TRAINING_ROWS = 12_000
LEARNED_WORDS = 8_192

BUCKETS = 1 << 17
FACTORS = 8
#: Ranges each statistic is cut into; one more holds texts without words.
RANGES = 16
STATISTICS = ("bytes", "words", "word length", "distinct words", "capitals", "digits", "marks", "lines",
              "repeats of the word before", "most frequent word")

_SHAPE = np.zeros(256, dtype=np.int64)
_SHAPE[65:91], _SHAPE[48:58], _SHAPE[10] = 1, 2, 4
for _low, _high in ((33, 48), (58, 65), (91, 97), (123, 127)):
    _SHAPE[_low:_high] = 3


def features(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of each text with their weights, where each text starts, and its statistics."""
    words = find_words(block)
    codes = hash_words(words) & np.uint64(BUCKETS - 1)
    count = np.diff(words.first)
    text_of = np.repeat(np.arange(len(block)), count)
    keys, times = np.unique(text_of.astype(np.uint64) * np.uint64(BUCKETS) + codes, return_counts=True)
    owner = (keys // np.uint64(BUCKETS)).astype(np.int64)
    first = np.searchsorted(owner, np.arange(len(block) + 1))
    weight = 1 + np.log(times)
    weight = (weight / np.sqrt(sum_by_text(weight ** 2, first))[owner]).astype(np.float32)

    size = np.array([len(t) for t in block], dtype=np.float64)
    shapes = np.stack([np.bincount(_SHAPE[np.frombuffer(t, dtype=np.uint8)], minlength=5) for t in block])
    again = np.zeros(len(codes))
    again[1:] = (codes[1:] == codes[:-1]) & (text_of[1:] == text_of[:-1])
    most = np.zeros(len(block))
    np.maximum.at(most, owner, times)
    n, b = np.maximum(count, 1), np.maximum(size, 1)
    values = np.stack([np.log1p(size), np.log1p(count), size / n, np.diff(first) / n ** 0.8, shapes[:, 1] / b, shapes[:, 2] / b,
                       shapes[:, 3] / b, shapes[:, 4] / n, sum_by_text(again, words.first) / n, most / n], axis=1)
    values[count == 0] = np.nan
    return (keys % np.uint64(BUCKETS)).astype(np.int64), weight, first, values


def _encode(block: list[bytes]) -> list[bytes]:
    ids, weight, first, values = features(block)
    coded = []
    for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
        # Words stand in the order of their hashes, so equal weights don't favour the start of a text.
        chosen = a + np.sort(np.argsort(-weight[a:b], kind="stable")[:LEARNED_WORDS])
        coded.append(values[i].tobytes() + ids[chosen].astype(np.int32).tobytes() + weight[chosen].tobytes())
    return coded


def _decode(coded: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    head = 8 * len(STATISTICS)
    n = (len(coded) - head) // 8
    return (np.frombuffer(coded, np.int32, n, head), np.frombuffer(coded, np.float32, n, head + 4 * n),
            np.frombuffer(coded, np.float64, len(STATISTICS)))


class QualityModel:
    """Weights and factors of every entry; ``edges`` cuts the statistics into ranges."""

    def __init__(self, edges: np.ndarray, seed: int = 1) -> None:
        entries = BUCKETS + len(STATISTICS) * (RANGES + 1)
        self.edges = edges
        self.weights = np.zeros(entries, dtype=np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (entries, FACTORS)).astype(np.float32)
        self.bias = 0.0

    def rows(self, ids: np.ndarray, weight: np.ndarray, first: np.ndarray,
             values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Put each text's statistics before its words as entries of their own."""
        k = len(STATISTICS)
        ranges = np.stack([np.searchsorted(self.edges[:, j], values[:, j]) for j in range(k)], axis=1)
        ranges[np.isnan(values)] = RANGES
        starts = first + k * np.arange(len(first))
        entry = np.empty(len(ids) + k * len(values), dtype=np.int64)
        amount = np.full(len(entry), 0.5, dtype=np.float32)
        place = (starts[:-1, None] + np.arange(k)).ravel()
        entry[place] = (BUCKETS + np.arange(k) * (RANGES + 1) + ranges).ravel()
        rest = np.ones(len(entry), dtype=bool)
        rest[place] = False
        entry[rest], amount[rest] = ids, weight
        return entry, amount, starts

    def logits(self, entry: np.ndarray, amount: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, each text's summed factors, and every entry's weighted factors."""
        pushed = self.factors[entry] * amount[:, None]
        total = np.add.reduceat(pushed, starts[:-1], axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", pushed, pushed), starts[:-1])
        linear = np.add.reduceat(self.weights[entry] * amount, starts[:-1])
        return self.bias + linear + ((total ** 2).sum(axis=1) - squares) / 2, total, pushed

    def score(self, block: list[bytes]) -> np.ndarray:
        return sigmoid(self.logits(*self.rows(*features(block)))[0])


def fit(coded: list[bytes], labels: np.ndarray, steps: int = 300, batch: int = 128, rate: float = 0.1) -> QualityModel:
    """Train on encoded texts by at least ``steps`` steps of AdaGrad; one class alone, or no rows, gives a constant score."""
    rng = np.random.default_rng(1)
    texts = [_decode(c) for c in coded]
    values = np.array([t[2] for t in texts]).reshape(-1, len(STATISTICS))
    seen = values[~np.isnan(values).any(axis=1)]
    model = QualityModel(np.quantile(seen, np.arange(1, RANGES) / RANGES, axis=0) if len(seen)
                         else np.zeros((RANGES - 1, len(STATISTICS))))
    share = float(labels.mean()) if len(labels) else 0.0
    model.bias = log_odds(share)
    if not 0 < share < 1:
        model.factors[:] = 0
        return model
    square_w, square_f = np.full(len(model.weights), 1e-2), np.full(len(model.weights), 1e-2)
    order = np.arange(len(texts))
    for _ in range(-(-steps * batch // len(order))):
        rng.shuffle(order)
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            first = np.r_[0, np.cumsum([len(texts[i][0]) for i in chosen])]
            entry, amount, starts = model.rows(np.concatenate([texts[i][0] for i in chosen]),
                                               np.concatenate([texts[i][1] for i in chosen]), first, values[chosen])
            logit, total, pushed = model.logits(entry, amount, starts)
            error = (sigmoid(logit) - labels[chosen]) / len(chosen)
            push = np.repeat(error, np.diff(starts)) * amount
            step = push[:, None] * (np.repeat(total, np.diff(starts), axis=0) - pushed)
            own, back = np.unique(entry, return_inverse=True)
            step_w = np.bincount(back, push)
            step_f = np.stack([np.bincount(back, step[:, f]) for f in range(FACTORS)], axis=1)
            square_w[own] += step_w ** 2
            square_f[own] += (step_f ** 2).mean(axis=1)
            model.weights[own] -= rate * step_w / np.sqrt(square_w[own])
            model.factors[own] -= rate * step_f / np.sqrt(square_f[own])[:, None]
            model.bias -= rate * float(error.sum())
    return model


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model to labelled documents outside the held-out fold; ``labels`` holds ``doc_id`` and ``quality``."""
    return fit(*training_rows(docs, labels, "quality", limit, _encode))


def quality_scores(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (score >= threshold).

    ``labels`` holds ``doc_id`` and ``quality``; only texts are inputs of a score.  Null and empty texts share
    the score of a text without words, repeated rows get equal scores, and extra columns are ignored.
    """
    return scored(docs, train(docs, labels, limit), threshold)
