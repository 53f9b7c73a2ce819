"""Packing documents into training sequences of fixed length.

Every document becomes a run of token ids; only a document longer than a sequence is cut.  How many
pieces there are of each length is all that a packing depends on, and that table has one row per
possible length however large the corpus is.  The packing is made from it on the driver, for whole
groups of equal sequences at once:

* pieces of over a third of a sequence pair at most twice in one, so each, from the longest on, is
  matched with the longest other one that still fits;
* smaller pieces, from the longest on, go where the gap that remains is smallest.

Every piece then finds its sequence by its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirelake.llm.words import saved

#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 600_000
#: Words that the vocabulary's normalization changes in case only, and no special string among them.
PLAIN = re.compile(rb"(?!.*<\|)[!-~]+")
PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Ids of texts under a lower-casing, blank-dropping BPE ``.json`` vocabulary.

    No token of such a vocabulary spans a blank, so every word is encoded once and then looked up.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)["pre_tokenizer"]["pretokenizers"]
        if rules[0].get("pattern", {}).get("Regex") != SPLIT_RULE:
            raise ValueError(f"{path} splits words in another way than this encoder")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        """Add ``words`` to the known ones; unusual ones are left to the library as a whole."""
        tokenize, parts, odd = self.library.model.tokenize, self.parts, []
        for word in words:
            if not PLAIN.fullmatch(word):
                odd.append(word)
                continue
            ids = b""
            for part in PRE_TOKEN.findall(word.lower().decode()):
                known = parts.get(part)
                if known is None:
                    known = parts[part] = np.array([t.id for t in tokenize(part)], "<u4").tobytes()
                ids += known
            self.words[word] = ids
        found = self.library.encode_batch_fast([w.decode("utf-8", "replace") for w in odd], add_special_tokens=False)
        self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(odd, found, strict=True))

    def encode(self, text: bytes) -> bytes:
        """The ids of ``text`` as little-endian 32-bit numbers."""
        if len(self.words) > REMEMBERED:
            self.words.clear()
            self.parts.clear()
        words = text.split()
        new = set(words).difference(self.words)
        if new:
            self._learn(list(new))
        return b"".join(map(self.words.__getitem__, words))


@cache
def load_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(path)


class Slots(NamedTuple):
    """Where pieces go: those of one ``length``, from rank ``first`` on, fill ``each`` places a sequence.

    The first of them starts at ``offset`` in sequence ``sequence``, later ones right behind it and in
    the sequences that follow.  Rows are ordered by length and rank.
    """

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def plan_packing(counts: dict[int, int], capacity: int) -> Slots:
    """Pack ``counts[n]`` pieces of each length n from 1 to ``capacity`` into few sequences of ``capacity``.

    Work and result are bounded by ``capacity``, not by the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    rank = dict.fromkeys(left, 0)
    groups: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence and number of equal sequences
    slots, sequences = [], 0

    def place(length: int, first: int, number: int, each: int, gap: int) -> None:
        slots.append((length, rank[length], first, each, capacity - gap))
        rank[length] += number * each
        left[length] -= number * each

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at == len(large) - 1 and left[longest] == 1:
            at -= 1
        if at < 0:
            number, gap = left[longest], capacity - longest
            place(longest, sequences, number, 1, capacity)
        elif large[at] == longest:
            number, gap = left[longest] // 2, capacity - 2 * longest
            place(longest, sequences, number, 2, capacity)
        else:
            number, gap = min(left[longest], left[large[at]]), capacity - longest - large[at]
            place(longest, sequences, number, 1, capacity)
            place(large[at], sequences, number, 1, capacity - longest)
        groups.setdefault(gap, []).append((sequences, number))
        sequences += number
        large = [n for n in large if left[n]]

    gaps = sorted(groups)
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                number = -(-left[length] // (capacity // length))
                groups[capacity] = [(sequences, number)]
                gaps.append(capacity)
                sequences += number
            gap = gaps[at]
            first, number = groups[gap].pop()
            each = min(gap // length, left[length])
            used = min(number, left[length] // each)
            place(length, first, used, each, gap)
            rest = gap - each * length
            if used < number:
                groups[gap].append((first + used, number - used))
            if not groups[gap]:
                del groups[gap], gaps[at]
            if rest not in groups:
                groups[rest] = []
                gaps.insert(bisect_left(gaps, rest), rest)
            groups[rest].append((first, used))
    return Slots(*np.array(sorted(slots), dtype=np.int64).reshape(-1, 5).T)


def find_places(slots: Slots, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, given its length and its rank among pieces of that length."""
    many = int(max(rank.max(initial=0), slots.first.max(initial=0))) + 1
    at = np.searchsorted(slots.length * many + slots.first, length * many + rank, side="right") - 1
    behind = rank - slots.first[at]
    return slots.sequence[at] + behind // slots.each[at], slots.offset[at] + behind % slots.each[at] * length


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end: int) -> DataFrame:
    """Pieces of every document with the checksum of their ids, their task and their place in it.

    ``nth`` numbers the pieces of each length within ``task``.
    """
    closing = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = load_encoder(vocabulary), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                ids = (encoder.encode(text.as_buffer().to_pybytes()) if text.is_valid else b"") + closing
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row, piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            row, *columns = np.array(rows, dtype=np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *map(pa.array, columns)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    kept = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "doc_id long, piece long, start long, length long, ids_crc32 long, task long, nth long")


def packed_sequences(docs: DataFrame, vocabulary: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens, in as few sequences as can be found.

    ``vocabulary`` is the path of a word-end BPE ``.json`` file that every executor can open; id ``end``
    closes each document.  Returns one row per piece: ``doc_id``, ``piece`` from 0, ``start`` in its document,
    ``length``, ``ids_crc32`` over its little-endian 32-bit ids, ``sequence_id`` and ``offset`` there, without
    gaps.  A null or empty text is the end id alone.  Repeated rows and null ids are packed like any others;
    extra columns are ignored; an empty table gives no rows.
    """
    pieces = saved(cut_documents(docs, vocabulary, capacity, end), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = saved(by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    totals = by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()
    slots = plan_packing({r["length"]: r["n"] for r in totals}, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            sequence, offset = find_places(slots, length, rank)
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns[1] = columns[1].cast(pa.int32())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], names=[
                "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(by_task.select("length", "task", "before"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
