"""Token counts of whole texts under a byte-level BPE vocabulary file.

A text is cut at blanks that a word follows; no token spans such a place, so each piece is counted
once per task and then looked up.  New pieces are split into pre-tokens, whose bytes lie end to end in
one ragged array.  In every round each pre-token merges the pair of lowest rank that it holds, all
pre-tokens at the same time; what is left when none can merge are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.words import text_blocks

PIECE = regex.compile(r" (?=\S)")
OTHER_BLANK = regex.compile(r" (?:\s|\Z)")
#: Pieces whose counts a task remembers before it starts anew.
REMEMBERED = 600_000
NO_RANK = np.int32(2**31 - 1)


class TokenCounter:
    """Counts tokens as a byte-level BPE ``.json`` vocabulary defines them, special strings included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if config["model"]["type"] != "BPE" or config["normalizer"] or config["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} holds no byte-level BPE vocabulary")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in config["added_tokens"]):
            raise ValueError(f"{path} has special tokens that take neighbouring text")
        vocabulary = config["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]]
        # The library writes every byte as one letter of its own; each is a symbol to start from.
        letters = {ord(k): v for k, v in vocabulary.items() if len(k) == 1}
        self.symbol = np.zeros(max(letters) + 1, dtype=np.int64)
        self.symbol[list(letters)] = list(letters.values())
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        self.ranks = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        special = sorted((t["content"] for t in config["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def merge_all(self, pre_tokens: list[str]) -> np.ndarray:
        """Tokens in each non-empty pre-token, given as one letter per byte."""
        lengths = np.array([len(p) for p in pre_tokens])
        counts = lengths.copy()
        symbols = self.symbol[np.frombuffer("".join(pre_tokens).encode("utf-32-le"), dtype=np.uint32)]
        rows = np.arange(len(pre_tokens))
        while len(rows):
            starts = np.cumsum(lengths) - lengths
            keys = symbols.copy()
            keys[:-1] = symbols[:-1] * self.size + symbols[1:]
            keys[starts + lengths - 1] = -1
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == keys, self.ranks[at], NO_RANK)
            lowest = np.minimum.reduceat(rank, starts)
            hit = rank == np.repeat(lowest, lengths)
            hit &= rank != NO_RANK
            # In a run such as "aaaa" every second pair merges, from the left.
            place = np.flatnonzero(hit)
            fresh = np.r_[True, np.diff(place) > 1][:len(place)]
            run = place[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]] if len(place) else place
            place = place[(place - run) % 2 == 0]
            symbols[place] = self.merged[rank[place]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[place + 1] = False
            lengths = np.add.reduceat(keep.astype(np.int64), starts)
            counts[rows] = lengths
            active = (lowest != NO_RANK) & (lengths > 1)
            symbols = symbols[keep & np.repeat(active, np.diff(np.r_[starts, len(keep)]))]
            rows, lengths = rows[active], lengths[active]
        return counts

    def count_pieces(self, pieces: list[str]) -> list[int]:
        """Tokens of texts that are split into pre-tokens and merged here and now."""
        split = [[t for t, _ in self.split(p)] for p in pieces]
        distinct = {t: i for i, t in enumerate({t for s in split for t in s})}
        counts = self.merge_all(list(distinct)).tolist() if distinct else []
        return [sum(counts[distinct[t]] for t in tokens) for tokens in split]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string inside a text is one token."""
        opening, later, total = [], [], []
        for text in texts:
            parts = self.special.split(text) if self.special else [text]
            pieces = []
            for part in parts:
                own = PIECE.split(part) if OTHER_BLANK.search(part) else part.split(" ")
                opening.append((len(total), own[0]))
                pieces += own[1:]
            later.append(pieces)
            total.append(len(parts) - 1)
        for (i, _), n in zip(opening, self.count_pieces([p for _, p in opening]), strict=True):
            total[i] += n
        # All other pieces follow a blank, which belongs to their first token.
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*later).difference(self.known))
        self.known.update(zip(new, self.count_pieces([" " + p for p in new]), strict=True))
        look = self.known.__getitem__
        return [n + sum(map(look, pieces)) for n, pieces in zip(total, later, strict=True)]


@cache
def load_counter(path: str) -> TokenCounter:
    """One counter for all tasks that a worker process runs."""
    return TokenCounter(path)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Size of every whole text: ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` and ``over_limit``.

    ``vocabulary`` is the path of a byte-level BPE ``.json`` file that every executor can open.  No begin,
    end or other special tokens are added.  Null and empty texts have no tokens; repeated rows and null ids
    are kept, extra columns ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(vocabulary)
        for batch in batches:
            sizes, counts = [], []
            for block in text_blocks(batch.column("text")):
                sizes += [len(t) for t in block]
                counts += counter.count([t.decode("utf-8", "replace") for t in block])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    kept = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint").withColumn(
        "over_limit", F.col("n_tokens") > limit)
