"""A small causal self-attention language model in NumPy.

The model predicts the next token's class; within a class, tokens have the shares that they had in the corpus after
the same token.  A class's score is a table entry for the token before, learned from counts, plus what attention
reads from the context.

Long texts are cut into overlapping windows of ``WINDOW`` tokens.  A window scores the tokens of its second half
only, so every token is scored once, and with at least half a window before it unless the text starts there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW = 32
HALF = WINDOW // 2
SIZE = 16
#: Frequent tokens with an embedding and table row of their own; all others share the last row.
ROWS = 2048
#: Classes of next tokens: the most frequent ones alone; of the rest, those that begin a word and those that
#: continue one each have half of the other classes, of about equal weight.
CLASSES, ALONE = 128, 112
#: Windows of one learning step; and of one scoring step, whose arrays stay in the processor's cache.
BATCH_WINDOWS, SCORED_WINDOWS = 128, 64
#: Weight of the shares in the whole corpus against those after one token, in occurrences.
PRIOR = 5

_CAUSAL = (np.arange(WINDOW) <= np.arange(HALF)[:, None] + HALF).astype(np.float32)
#: What is read from the context is kept within these bounds, so that sums of powers neither overflow nor vanish.
MOST = np.float32(40)
_ONES = np.ones((CLASSES, 1), dtype=np.float32)


class Vocabulary:
    """Rows, classes and in-class shares of tokens 0 to ``end``; ``end`` closes every text.

    ``begins`` marks the tokens that begin a word, ``end`` among them.
    """

    def __init__(self, counts: np.ndarray, begins: np.ndarray) -> None:
        order = np.argsort(-counts, kind="stable")
        self.end = len(counts) - 1
        self.row = np.full(len(counts), ROWS - 1, dtype=np.int16)
        self.row[order[:ROWS - 1]] = np.arange(len(order[:ROWS - 1]))
        self.group = np.empty(len(counts), dtype=np.int32)
        self.group[order[:ALONE]] = np.arange(len(order[:ALONE]))
        # One is added to every count, so that tokens never seen keep a chance.
        half = (CLASSES - ALONE) // 2
        for first, kind in ((ALONE, begins), (ALONE + half, ~begins)):
            tokens = order[ALONE:][kind[order[ALONE:]]]
            rest = np.cumsum(counts[tokens] + 1.0)
            if len(rest):
                self.group[tokens] = first + np.minimum(rest / rest[-1] * half, half - 1).astype(np.int32)
        self.opening = np.zeros(CLASSES, dtype=np.float32)
        self.opening[self.group[begins]] = 1
        self.weight = np.bincount(self.group, counts + 1.0, CLASSES)
        self.log_share = np.log((counts + 1.0) / self.weight[self.group]).astype(np.float32)


class AttentionModel:
    """Weights over a vocabulary; ``table[r]`` holds the log chances of every class after a token of row r.

    ``after[r, c]`` counts the tokens of class c after those of row r.  ``pairs`` names, in ascending order as
    r * number of tokens + token, those followers that occurred ``counts`` times; all others share what is left.
    """

    def __init__(self, words: Vocabulary, after: np.ndarray, pairs: np.ndarray, counts: np.ndarray) -> None:
        self.words = words
        row, token = np.divmod(pairs, len(words.row))
        several = words.group[token] >= ALONE
        self.pairs, counts, token = pairs[several], counts[several], token[several]
        cell = row[several] * CLASSES + words.group[token]
        left = after.ravel() - np.bincount(cell, counts, ROWS * CLASSES) + PRIOR
        self.pair_share = np.log((counts + left[cell] * np.exp(words.log_share[token])) / (after.ravel()[cell] + PRIOR)).astype(np.float32)
        self.left = np.log(left.reshape(ROWS, CLASSES) / (after + PRIOR)).astype(np.float32)
        chance = words.weight / words.weight.sum() + 1e-12
        self.table = np.log((after + 20 * chance) / (after.sum(axis=1, keepdims=True) + 20)).astype(np.float32)
        rng = np.random.default_rng(1)
        shapes = {"embed": (ROWS, SIZE), "place": (WINDOW, SIZE), "query": (SIZE, SIZE), "key": (SIZE, SIZE),
                  "value": (SIZE, SIZE), "out": (SIZE, CLASSES)}
        self.weights = {name: (rng.normal(0, 0.3, shape) if name != "out" else np.zeros(shape)).astype(np.float32)
                        for name, shape in shapes.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at:at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def windows(self, texts: list[np.ndarray], size: int = BATCH_WINDOWS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batches of input rows (-1: before or beyond the text), next tokens (-1: none) and the tokens' places among all.

        ``texts`` hold token ids with the closing one.
        """
        flat = np.concatenate(texts)
        lengths = np.array([len(t) for t in texts])
        begin = np.cumsum(lengths) - lengths
        rows = self.words.row[np.append(self.words.end, flat[:-1])]
        # A text opens as if another one had just ended.
        rows[begin] = self.words.row[self.words.end]
        # Half windows lie side by side, with an empty one before each text.
        halves = -(-lengths // HALF) + 1
        start = np.cumsum(halves) - halves
        slot = np.arange(len(flat)) + np.repeat((start + 1) * HALF - begin, lengths)
        filled = np.full((3, halves.sum() * HALF), -1, dtype=np.int32)
        filled[:, slot] = rows, flat, np.arange(len(flat))
        row, token, place = filled.reshape(3, -1, HALF)
        scored = np.delete(np.arange(len(row)), start)
        for at in range(0, len(scored), size):
            part = scored[at:at + size]
            yield np.concatenate([row[part - 1], row[part]], axis=1), token[part], place[part]

    def forward(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of all classes for the second half of every window, their powers and sums, and what led to them."""
        w = self.weights
        x = w["embed"].take(rows, axis=0, mode="clip")
        x += w["place"]
        k, v = ((x.reshape(-1, SIZE) @ w[name]).reshape(x.shape) for name in ("key", "value"))
        q = (x[:, HALF:].reshape(-1, SIZE) @ (w["query"] / np.float32(SIZE ** 0.5))).reshape(-1, HALF, SIZE)
        score = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(score, -MOST, MOST, out=score), out=score)
        score *= _CAUSAL
        outside = np.flatnonzero(rows.min(axis=1) < 0)
        score[outside] *= (rows[outside] >= 0)[:, None]
        score /= score @ _ONES[:WINDOW]
        read = score @ v
        logits = read.reshape(-1, SIZE) @ w["out"]
        np.clip(logits, -MOST, MOST, out=logits)
        logits += self.table.take(rows[:, HALF:].ravel(), axis=0, mode="clip")
        power = np.exp(logits)
        total = power @ _ONES
        return {"x": x, "q": q, "k": k, "v": v, "attention": score, "read": read, "logits": logits, "total": np.log(total), "power": power, "sum": total}

    def log_shares(self, rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural logs of the tokens' shares of their classes, each after a token of the given row."""
        out = self.words.log_share[tokens] + self.left[rows, self.words.group[tokens]]
        if len(self.pairs):
            several = np.flatnonzero(self.words.group[tokens] >= ALONE)
            pair = rows[several] * np.int64(len(self.words.row)) + tokens[several]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[at] == pair
            out[several[known]] = self.pair_share[at[known]]
        return out

    def log_chances(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Natural logs of every token's chance, and of the chance that a word begins at its place, text after text."""
        out = np.zeros(sum(map(len, texts)))
        begins = np.zeros(len(out))
        for rows, token, place in self.windows(texts, SCORED_WINDOWS):
            f, flat = self.forward(rows), token.ravel()
            real = np.flatnonzero(flat >= 0)
            out[place.ravel()[real]] = (f["logits"][real, self.words.group[flat[real]]] - f["total"][real, 0]
                                        + self.log_shares(rows[:, HALF:].ravel()[real], flat[real]))
            begins[place.ravel()[real]] = np.log((f["power"] @ self.words.opening)[real] / f["sum"][real, 0] + 1e-30)
        return out, begins

    def learn(self, texts: list[np.ndarray], squares: dict[str, np.ndarray], rate: float = 0.2) -> None:
        """AdaGrad steps on every window of each text; ``squares`` carries the steps' scale from call to call."""
        for rows, token, _ in self.windows(texts):
            for name, step in self.gradients(rows, token.ravel()).items():
                if name not in squares:
                    squares[name] = np.full_like(step, 1e-4)
                squares[name] += step * step
                step /= np.sqrt(squares[name])
                step *= np.float32(rate)
                self.weights[name] -= step

    def gradients(self, rows: np.ndarray, token: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over the tokens that are there."""
        w, f = self.weights, self.forward(rows)
        real = np.flatnonzero(token >= 0)
        share = np.zeros((len(token), 1), dtype=np.float32)
        share[real] = 1 / max(1, len(real))
        error = f["power"]
        error *= share / f["sum"]
        error[real, self.words.group[token[real]]] -= share[real, 0]
        read = (error @ w["out"].T).reshape(f["read"].shape)
        score = read @ f["v"].transpose(0, 2, 1)
        score -= (read * f["read"]).sum(axis=2, keepdims=True)
        score *= f["attention"]
        flat = lambda a: a.reshape(-1, a.shape[-1])
        q, k, v = flat(score @ f["k"]), flat(score.transpose(0, 2, 1) @ f["q"]), flat(f["attention"].transpose(0, 2, 1) @ read)
        q *= np.float32(SIZE ** -0.5)
        x = (k @ w["key"].T + v @ w["value"].T).reshape(f["x"].shape)
        x[:, HALF:] += (q @ w["query"].T).reshape(-1, HALF, SIZE)
        order = np.argsort(rows.astype(np.int16), axis=None, kind="stable")
        found, start = np.unique(rows.ravel()[order], return_index=True)
        embed = np.zeros_like(w["embed"])
        embed[found] = np.add.reduceat(flat(x)[order], start)
        return {"embed": embed, "place": x.sum(axis=0), "query": flat(f["x"][:, HALF:]).T @ q, "key": flat(f["x"]).T @ k,
                "value": flat(f["x"]).T @ v, "out": flat(f["read"]).T @ error}
