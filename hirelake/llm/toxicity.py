"""Toxic documents by a small convolutional network over hashed word embeddings.

Filters one, two and three words wide slide over the whole text; the strongest answer of each
filter anywhere in the text decides.  The network is trained in NumPy on a bounded sample of
labelled rows.  The language is read off common function words, and each language has a
threshold of its own, set on rows kept aside from training; scores are shifted so that every
threshold lies at 0.5.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hirelake.llm.labelled import log_odds, scored, sigmoid, training_rows
from hirelake.llm.words import ALPHANUMERIC, find_words, hash_words

#: Labelled rows used for training, and the words learned from each: a longer text gives those that it repeats least.
TRAINING_ROWS = 12_000
LEARNED_WORDS = 8_192

BUCKETS = 1 << 20
#: A word that training has not seen is read by its first bytes.
STEM_BYTES = 5
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Words convolved at once.
BATCH_WORDS = 200_000

#: Frequent function words that are rarely shared between languages.
FUNCTION_WORDS = {
    "en": "the of and to that is was for with this are by it",
    "de": "der die und das ist nicht ein eine den von mit sich auch",
    "fr": "le les et des une du que dans est pour qui sur au",
    "es": "el los las y una por con para del se su como lo",
}


def _buckets(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of every word (first column) and of its stem (second column)."""
    words = find_words(block, ALPHANUMERIC)
    codes = np.stack([hash_words(words), hash_words(words, STEM_BYTES) * np.uint64(3)], axis=1)
    return (codes >> np.uint64(20) & np.uint64(BUCKETS - 1)).astype(np.uint32), words.first


def _encode(block: list[bytes]) -> list[bytes]:
    ids, first = _buckets(block)
    return [_least_repeated(ids[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]


def _least_repeated(ids: np.ndarray) -> np.ndarray:
    """At most ``LEARNED_WORDS`` words of a text, in their order; ties go by hash, not by place."""
    if len(ids) <= LEARNED_WORDS:
        return ids
    _, word, times = np.unique(ids[:, 0], return_inverse=True, return_counts=True)
    return ids[np.sort(np.lexsort((ids[:, 0], times[word]))[:LEARNED_WORDS])]


class ToxicityModel:
    """Weights of the network; ``rows`` maps hash buckets to embeddings, 0 for words not learned."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.rows = np.zeros(BUCKETS, dtype=np.int32)
        self.embeddings = np.zeros((1, SIZE), dtype=np.float32)
        self.filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        for f in self.filters:
            f[:, 0] = np.abs(f[:, 0]) + 0.3
        self.output = np.full(FILTERS * len(WIDTHS), 0.3, dtype=np.float32)
        self.bias = 0.0
        self.languages = np.zeros(BUCKETS, dtype=np.int8)
        for code, text in enumerate(FUNCTION_WORDS.values(), 1):
            self.languages[_buckets([text.encode()])[0][:, 0]] = code
        self.thresholds = np.zeros(len(FUNCTION_WORDS) + 1)

    def pooled(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer in every text, at least 0, and the word where it lies (-1: none)."""
        best = np.zeros((len(first) - 1, self.output.size), dtype=np.float32)
        where = np.full(best.shape, -1, dtype=np.int64)
        widest = max(WIDTHS)
        bank = np.zeros((widest, SIZE, self.output.size), dtype=np.float32)
        for k, f in enumerate(self.filters):
            bank[:len(f), :, k * FILTERS:(k + 1) * FILTERS] = f
        # Words beyond the end of a text answer nothing: each text is followed by rows of zeros.
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        padded = np.zeros(len(rows) + (widest - 1) * len(first), dtype=np.int32)
        padded[np.arange(len(rows)) + owner * (widest - 1)] = rows
        for at in range(0, len(padded), BATCH_WORDS):
            vectors = self.embeddings[padded[at:at + BATCH_WORDS + widest - 1]]
            size = len(vectors) - widest + 1
            if size <= 0:
                break
            windows = np.lib.stride_tricks.as_strided(vectors, (size, widest * SIZE), vectors.strides)
            answers = np.ascontiguousarray(windows) @ bank.reshape(-1, self.output.size)
            starts = first[:-1] + np.arange(len(first) - 1) * (widest - 1)
            low = np.clip(starts - at, 0, size)
            high = np.clip(starts + np.diff(first) - at, 0, size)
            texts = np.flatnonzero(high > low)
            for text, a, b in zip(texts, low[texts], high[texts], strict=True):
                top = answers[a:b].max(axis=0)
                if self.training:
                    place = answers[a:b].argmax(axis=0) + a + at - text * (widest - 1)
                    where[text] = np.where(top > best[text], place, where[text])
                np.maximum(best[text], top, out=best[text])
        return best, where

    training = False

    def language(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The language with most function words in each text, 0 where none occurs."""
        codes = self.languages[ids[:, 0]]
        at = np.flatnonzero(codes)
        text_of = np.searchsorted(first, at, side="right") - 1
        kinds = len(FUNCTION_WORDS) + 1
        counts = np.bincount(text_of * kinds + codes[at], minlength=(len(first) - 1) * kinds)
        return counts.reshape(-1, kinds).argmax(axis=1)

    def find_rows(self, ids: np.ndarray) -> np.ndarray:
        """Embedding row of every word, or else of its stem."""
        own = self.rows[ids[:, 0]]
        new = np.flatnonzero(own == 0)
        own[new] = self.rows[ids[new, 1]]
        return own

    def logits(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(self.find_rows(ids), first)[0] @ self.output + self.bias

    def score(self, block: list[bytes]) -> np.ndarray:
        ids, first = _buckets(block)
        return sigmoid(self.logits(ids, first) - self.thresholds[self.language(ids, first)])


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    first = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=first[1:])
    return np.concatenate([*texts, np.empty((0, 2), dtype=np.uint32)]), first


def _learn_words(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> None:
    """Give words and stems of four or more texts an embedding; its first number starts at the word's log odds."""
    own = [np.unique(t) for t in texts]
    words, at, seen = np.unique(np.concatenate([*own, np.empty(0, dtype=np.uint32)]), return_inverse=True, return_counts=True)
    toxic = np.bincount(at, weights=np.repeat(labels, [len(o) for o in own]), minlength=len(words))
    known = seen >= 4
    share = labels.mean()
    odds = np.log((toxic + 2 * share) / (seen - toxic + 2 * (1 - share))) - log_odds(share)
    model.rows[words[known]] = np.arange(1, known.sum() + 1)
    model.embeddings = np.zeros((known.sum() + 1, SIZE), dtype=np.float32)
    model.embeddings[1:] = rng.normal(0, 0.05, (known.sum(), SIZE))
    model.embeddings[1:, 0] = odds[known] / 2


def fit(coded: list[bytes], labels: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.05) -> ToxicityModel:
    """Train on encoded texts by at least ``steps`` steps of AdaGrad; one class alone, or no rows, gives a constant score."""
    rng = np.random.default_rng(1)
    model = ToxicityModel()
    share = float(labels.mean()) if len(labels) else 0.0
    model.bias = log_odds(share)
    if not 0 < share < 1:
        return model
    texts = [np.frombuffer(c, dtype=np.uint32).reshape(-1, 2) for c in coded]
    order = rng.permutation(len(texts))
    aside, order = order[:len(order) // 5], order[len(order) // 5:]
    _learn_words(model, [texts[i] for i in order], labels[order], rng)
    model.training = True
    weights = [model.embeddings, *model.filters, model.output]
    squares = [np.full(w.shape, 1e-2, dtype=np.float32) for w in weights]
    for _ in range(-(-steps * batch // len(order))):
        rng.shuffle(order)
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            ids, first = _joined([texts[i] for i in chosen])
            rows = model.find_rows(ids)
            best, where = model.pooled(rows, first)
            error = (sigmoid(best @ model.output + model.bias) - labels[chosen]) / len(chosen)
            back = error[:, None] * model.output * (where >= 0)
            change = [None, *[np.zeros_like(f) for f in model.filters], error @ best]
            touched, pushes = [], []
            for k, f in enumerate(model.filters):
                for j in range(FILTERS):
                    c = k * FILTERS + j
                    text = np.flatnonzero(where[:, c] >= 0)
                    for shift in range(len(f)):
                        place = where[text, c] + shift
                        inside = place < first[text + 1]
                        row, push = rows[place[inside]], back[text[inside], c]
                        change[k + 1][shift, :, j] = push @ model.embeddings[row]
                        touched.append(row)
                        pushes.append(push[:, None] * f[shift, :, j])
            row, at = np.unique(np.concatenate(touched), return_inverse=True)
            push = np.zeros((len(row), SIZE), dtype=np.float32)
            np.add.at(push, at, np.concatenate(pushes))
            push[row == 0] = 0
            squares[0][row] += push ** 2
            model.embeddings[row] -= rate * push / np.sqrt(squares[0][row])
            for w, s, step in zip(weights[1:], squares[1:], change[1:], strict=True):
                s += step ** 2
                w -= rate * step / np.sqrt(s)
            model.bias -= rate * float(error.sum())
    model.training = False
    ids, first = _joined([texts[i] for i in aside])
    _calibrate(model, model.logits(ids, first), model.language(ids, first), labels[aside])
    return model


def _calibrate(model: ToxicityModel, logits: np.ndarray, language: np.ndarray, labels: np.ndarray) -> None:
    """Set each language's threshold where fewest rows kept aside fall on the wrong side."""

    def best(values: np.ndarray, truth: np.ndarray) -> float:
        order = np.argsort(values)
        values, truth = values[order], truth[order]
        wrong = np.r_[0, np.cumsum(truth)] + np.r_[np.cumsum((1 - truth)[::-1])[::-1], 0]
        low = np.flatnonzero(wrong == wrong.min())
        edges = np.r_[values[0] - 1, (values[1:] + values[:-1]) / 2, values[-1] + 1]
        return float(edges[low[len(low) // 2]])

    if 0 < labels.sum() < len(labels):
        model.thresholds[:] = best(logits, labels)
    for code in range(1, len(model.thresholds)):
        own = language == code
        if own.any() and min(labels[own].sum(), (1 - labels[own]).sum()) >= 5:
            model.thresholds[code] = best(logits[own], labels[own])


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model to labelled documents outside the held-out fold; ``labels`` holds ``doc_id`` and ``toxic``."""
    return fit(*training_rows(docs, labels, "toxic", limit, _encode))


def toxicity_scores(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (score >= 0.5).

    ``labels`` holds ``doc_id`` and ``toxic``; only texts are inputs of a score.  Null and empty texts get the
    score of a text without any learned word, repeated rows equal scores, and extra columns are ignored.
    """
    return scored(docs, train(docs, labels, limit), 0.5)
