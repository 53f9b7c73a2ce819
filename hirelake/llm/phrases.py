"""Collocations: phrases whose words stand together far more often than their parts would suggest.

Phrases are counted in tries.  The first word leads to a container, a hash table from the rest of the phrase
to its count; a container that grows too large bursts into one container per next word.  When a task's trie
is full, its largest subtrees leave it as sorted runs, which Spark merges by phrase.

A phrase can only be frequent if its parts are.  Words are counted first, then pairs of frequent words, then
triples of frequent pairs.  Tasks know the frequent parts from a bit table of fixed size: it lets every
frequent part through and, the more parts there are, a growing share of the others, which their counts
remove later.  Results never depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.llm.words import LOWER, saved, text_blocks

#: Bytes between words: blanks and tabs, and the marks and line ends that also part pieces of a text.
BETWEEN = b" \t"
PARTING = b".,;:!?\n\x0b\x0c\r"
#: Phrases a container holds before it bursts, and a task's trie before subtrees leave it.
BURST = 2_000
HELD = 300_000
#: Distinct words that a task remembers before it writes out its trie and starts anew.
REMEMBERED = 300_000
#: Bytes of text whose words are counted at once.
BLOCK = 4 << 20
#: Size of the table of frequent parts as a power of two, in bits.
TABLE_BITS = 26

_WORD = np.ones(256, dtype=bool)
_WORD[list(BETWEEN + PARTING)] = False
_PARTS = np.zeros(256, dtype=bool)
_PARTS[list(PARTING)] = True


class PhraseTrie:
    """Counts of phrases of two or three word ids.

    ``root`` leads from a first word to a container of the rest of its phrases or, once that has burst, to one
    container per second word.  The rest of a phrase is its last word id, with a second word above 32 bits.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.root: dict[int, dict] = {}
        self.sizes: dict[int, int] = {}
        self.burst: set[int] = set()
        self.held = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Count distinct ``phrases``, one row of word ids each, rows with one first word together."""
        rests = (phrases[:, 1] if self.length == 2 else phrases[:, 1] << 32 | phrases[:, 2]).tolist()
        starts = np.flatnonzero(np.diff(phrases[:, 0], prepend=-1))
        ends = np.append(starts, len(phrases))[1:].tolist()
        counts = counts.tolist()
        for first, start, end in zip(phrases[starts, 0].tolist(), starts.tolist(), ends, strict=True):
            node, grown = self.root.setdefault(first, {}), 0
            if first in self.burst:
                for rest, n in zip(rests[start:end], counts[start:end], strict=True):
                    container = node.setdefault(rest >> 32, {})
                    grown -= len(container)
                    container[rest] = container.get(rest, 0) + n
                    grown += len(container)
            else:
                grown -= len(node)
                for rest, n in zip(rests[start:end], counts[start:end], strict=True):
                    node[rest] = node.get(rest, 0) + n
                grown += len(node)
                if self.length > 2 and len(node) > BURST:
                    self.burst.add(first)
                    self.root[first] = deeper = {}
                    for rest, n in node.items():
                        deeper.setdefault(rest >> 32, {})[rest] = n
            self.held += grown
            self.sizes[first] = self.sizes.get(first, 0) + grown

    def spill(self, keep: int) -> np.ndarray:
        """Take out whole subtrees, the largest first, until at most ``keep`` phrases are left.

        Returns them as one sorted run: rows of word ids, with the count behind them.
        """
        firsts, sizes, containers = [], [], []
        for first in sorted(self.sizes, key=self.sizes.__getitem__, reverse=True):
            if self.held <= keep:
                break
            node = self.root.pop(first)
            containers += node.values() if first in self.burst else [node]
            firsts.append(first)
            sizes.append(self.sizes.pop(first))
            self.held -= sizes[-1]
            self.burst.discard(first)
        first = np.repeat(np.array(firsts, dtype=np.int64), np.array(sizes, dtype=np.int64))
        rest = np.fromiter(chain.from_iterable(containers), np.int64, len(first))
        n = np.fromiter(chain.from_iterable(c.values() for c in containers), np.int64, len(first))
        order = np.lexsort((rest, first))
        words = [first, rest] if self.length == 2 else [first, rest >> 32, rest & 0xFFFFFFFF]
        return np.stack([*words, n], axis=1)[order]


class Words(NamedTuple):
    """Words of a block of texts: ``ids`` into the distinct ``found`` ones, and the ``piece`` each stands in."""

    ids: np.ndarray
    found: list[bytes]
    piece: np.ndarray


def split_words(block: list[bytes]) -> Words:
    """The lower-cased words of every text of ``block``, in order."""
    raw = LOWER[np.frombuffer(b"\n".join(block) + b"\n", dtype=np.uint8)]
    word = _WORD[raw]
    before = np.r_[False, word[:-1]]
    starts = np.flatnonzero(word & ~before)
    piece = np.cumsum(_PARTS[raw], dtype=np.int32)[starts]
    # Every word keeps one byte of what follows it, so that words lie end to end.
    text = np.where(word, raw, np.uint8(32))[word | before]
    offsets = np.append(0, np.flatnonzero(text == 32) + 1)
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    coded = column.dictionary_encode()
    found = coded.dictionary.buffers()[2].to_pybytes() if len(starts) else b""
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), found.split(b" ")[:len(coded.dictionary)], piece)


def _slot(parts: list) -> Column:
    """Place of a phrase in the table of frequent parts, from its words' hashes."""
    mixed = parts[0]
    if len(parts) == 2:
        mixed = mixed.bitwiseXOR(F.shiftleft(parts[1], 31)).bitwiseXOR(F.shiftrightunsigned(parts[1], 33))
    return mixed.bitwiseAND(F.lit((1 << TABLE_BITS) - 1))


def frequent_table(counts: DataFrame, columns: list[str]) -> np.ndarray:
    """Bit table that holds every phrase of ``counts``; its size never depends on their number."""
    slot = _slot([F.xxhash64("lang", c) for c in columns])
    words = counts.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 31 AS INT))")).alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 5), dtype=np.uint32)
    table[words.column("at").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)
    return table


def _known(table: np.ndarray, first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Whether the table may hold the words, or pairs of words, with these hashes."""
    mixed = first if second is None else first ^ (second << np.uint64(31)) ^ (second >> np.uint64(33))
    slot = mixed & np.uint64((1 << TABLE_BITS) - 1)
    return (table[slot >> np.uint64(5)] >> (slot & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def _distinct(columns: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``columns``, whose values lie below ``size``, in order, and how often each occurs."""
    if len(columns) == 3 and size**3 >= 2**63:
        pairs, first = np.unique(columns[0] * size + columns[1], return_inverse=True)
        keys, counts = np.unique(first * size + columns[2], return_counts=True)
        pair = pairs[keys // size]
        return np.stack([pair // size, pair % size, keys % size], axis=1), counts
    key = columns[0]
    for column in columns[1:]:
        key = key * size + column
    keys, counts = np.unique(key, return_counts=True)
    split = []
    for _ in columns[1:]:
        split.append(keys % size)
        keys = keys // size
    return np.stack([keys, *reversed(split)], axis=1), counts


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language of a batch."""
    languages = batch.column("lang").dictionary_encode()
    codes = languages.indices.to_numpy(zero_copy_only=False)
    for code, language in enumerate(languages.dictionary.to_pylist()):
        yield language, batch.column("text").take(pa.array(np.flatnonzero(codes == code)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string").alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``a`` of every ``w1`` per ``lang``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[bytes, int]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for language, counts in totals.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(counts), pa.string()), pa.array(counts, pa.binary()).cast(pa.string(), safe=False), pa.array(counts.values(), pa.int64())],
                    names=["lang", "w1", "a"])
            totals.clear()

        for batch in batches:
            for language, texts in _by_language(batch):
                for block in text_blocks(texts, BLOCK):
                    words, counts = split_words(block), totals.setdefault(language, {})
                    for word, n in zip(words.found, np.bincount(words.ids, minlength=len(words.found)).tolist(), strict=True):
                        counts[word] = counts.get(word, 0) + n
                    if sum(map(len, totals.values())) > REMEMBERED:
                        yield from passed_on()
        yield from passed_on()

    return _texts(docs).mapInArrow(run, "lang string, w1 string, a long").groupBy("lang", "w1").agg(F.sum("a").alias("a"))


def count_phrases(docs: DataFrame, length: int, parts: DataFrame, min_count: int) -> DataFrame:
    """Occurrences ``a`` of every phrase of ``length`` words, ``w1`` and so on, that occurs ``min_count`` times.

    ``parts`` holds the phrases one word shorter that do.
    """
    columns = [f"w{i + 1}" for i in range(length)]
    table = docs.sparkSession.sparkContext.broadcast(frequent_table(parts, columns[:-1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, tuple[PhraseTrie, dict[bytes, int]]] = {}

        def passed_on(keep: int) -> Iterator[pa.RecordBatch]:
            for language, (trie, ids) in tries.items():
                rows = trie.spill(keep // len(tries))
                names = pa.array(ids, pa.binary()).cast(pa.string(), safe=False)
                for start in range(0, len(rows), 100_000):
                    part = rows[start:start + 100_000]
                    words = [names.take(pa.array(part[:, i])) for i in range(length)]
                    yield pa.RecordBatch.from_arrays(
                        [pc.binary_join_element_wise(*words, language, " "), pa.array(part[:, length])], names=["key", "a"])

        for batch in batches:
            for language, texts in _by_language(batch):
                start = xxhash.xxh64_intdigest(language.encode(), 42)
                for block in text_blocks(texts, BLOCK):
                    words = split_words(block)
                    if len(words.ids) < length:
                        continue
                    trie, ids = tries.setdefault(language, (PhraseTrie(length), {}))
                    hashes = np.array([xxhash.xxh64_intdigest(w, start) for w in words.found], dtype=np.uint64)
                    own = np.array([ids.setdefault(w, len(ids)) for w in words.found], dtype=np.int64)
                    h = hashes[words.ids]
                    known = _known(table.value, h) if length == 2 else _known(table.value, h[:-1], h[1:])
                    whole = (words.piece[length - 1:] == words.piece[:1 - length]) & known[1:] & known[:-1]
                    at = np.flatnonzero(whole)
                    trie.add(*_distinct([own[words.ids[at + i]] for i in range(length)], len(ids)))
                    if sum(len(ids) for _, ids in tries.values()) > REMEMBERED:
                        yield from passed_on(0)
                        tries.clear()
                    elif sum(trie.held for trie, _ in tries.values()) > HELD:
                        yield from passed_on(HELD // 2)
        yield from passed_on(0)

    # Runs hold each phrase once, so they are merged after the shuffle only.  Dealing them by whole phrases
    # spreads even a very frequent prefix over all partitions.  One text, the words and then the language,
    # takes less room there than a column for each.
    merged = _texts(docs).mapInArrow(run, "key string, a long").repartition("key").groupBy("key").agg(F.sum("a").alias("a"))
    split = F.split("key", " ", length + 1)
    return merged.where(F.col("a") >= min_count).select(
        split[length].alias("lang"), *[split[i].alias(c) for i, c in enumerate(columns)], "a")


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) without rounding, also where products pass 64 bits."""
    def wide(count: Column) -> Column:
        return count.cast("decimal(15,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000), wide(left) * wide(right))


def collocations(docs: DataFrame, min_count: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` strongest phrases of two and three words in each language.

    Texts are lower-cased (A-Z), parted at ``. , ; : ! ?`` and line ends, and split at blanks and tabs; phrases
    do not cross parts.  A phrase that occurs ``a`` >= ``min_count`` times is scored by the cut into two parts,
    of ``l`` and ``r`` occurrences, for which floor(1000000 * a * a / (l * r)) is smallest, the earlier cut on
    ties.  It is left out if a longer such phrase around it occurs at least ``inside_percent`` % as often.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``; ties rank by ``a``, then by phrase.  A null language is ``und``; null and empty texts have no
    words; repeated rows count each time; extra columns are ignored; an empty table gives no rows.
    """
    every_word = saved(count_words(docs), "word-counts")
    words = every_word.where(F.col("a") >= min_count)
    pairs = saved(count_phrases(docs, 2, words, min_count), "pair-counts")
    triples = saved(count_phrases(docs, 3, pairs, min_count), "triple-counts")

    def parts(counts: DataFrame, columns: list[str], count: str) -> DataFrame:
        return counts.toDF("lang", *columns, count)

    inner = triples.select("lang", "w1", "w2", "a").unionAll(triples.select("lang", "w2", "w3", "a"))
    longer = inner.groupBy("lang", "w1", "w2").agg(F.max("a").alias("around"))
    two = (pairs.join(longer, ["lang", "w1", "w2"], "left")
           .where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))
           .join(parts(words, ["w1"], "l"), ["lang", "w1"]).join(parts(words, ["w2"], "r"), ["lang", "w2"])
           .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r", score(F.col("a"), F.col("l"), F.col("r")).alias("score")))
    cuts = (triples.join(parts(words, ["w1"], "l1"), ["lang", "w1"]).join(parts(pairs, ["w2", "w3"], "r1"), ["lang", "w2", "w3"])
            .join(parts(pairs, ["w1", "w2"], "l2"), ["lang", "w1", "w2"]).join(parts(words, ["w3"], "r2"), ["lang", "w3"]))
    cut = F.least(*[F.struct(score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                             F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])
    three = cuts.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", cut.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(every_word.groupBy("lang").agg(F.sum("a").alias("n")), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
