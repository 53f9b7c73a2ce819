"""Near-duplicate texts by SimHash fingerprints and a self-join of binary tries.

A fingerprint's bit is set when it is set in more than half of the text's shingle hashes.
Texts are linked when their fingerprints differ in at most ``max_bits`` bits, and belong
together when a chain of links joins them.

Finding the links: the 64 bits are cut into blocks.  Two fingerprints within the bit budget
agree on all but ``max_bits`` blocks, so grouping by every choice of the other blocks puts each
linked pair into some group.  Within a group the fingerprints form a binary trie.  Pairs of its
nodes are walked down together; their differing bits add up, and a pair over the budget is
dropped with everything below it.  A group reports a spanning forest of its links, never all
pairs.  Groups above ``CHUNK`` fingerprints are dealt out as pairs of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components
from hirelake.llm.words import find_words, saved, text_blocks

#: Blocks the fingerprint is cut into; more blocks than this suit far more documents.
BLOCKS = 6
#: Fingerprints of one group walked in one task.
CHUNK = 4096
#: Rows and node pairs held at once while walking tries.
BATCH_ROWS = 200_000
BATCH_PAIRS = 1_000_000
#: Shingles hashed at once.
BATCH_SHINGLES = 500_000


def _bit_counts(text: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """How many of the shingles' hashes have each bit, the highest bit first."""
    digest = xxhash.xxh64_digest
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BATCH_SHINGLES):
        spans = zip(starts[at:at + BATCH_SHINGLES].tolist(), ends[at:at + BATCH_SHINGLES].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([digest(text[a:b], seed) for a, b in spans]), dtype=np.uint8)
        # One byte per bit, added eight at a time; 255 rows cannot overflow a byte.
        lanes = np.unpackbits(hashes).view(np.uint64).reshape(-1, 8)
        part = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        total += part.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return total


def simhash(block: list[bytes], shingle: int = 4, seed: int = 42) -> np.ndarray:
    """Fingerprints of texts; a text with fewer words than a shingle is one shingle, an empty one gives 0."""
    words = find_words(block)
    text = words.text.tobytes()
    out = np.zeros((len(block), 64), dtype=bool)
    for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        if high > low:
            last = min(low + shingle, high) - 1
            starts = words.starts[low:high - (last - low)]
            out[i] = _bit_counts(text, starts, words.ends[last:high], seed) * 2 > len(starts)
    return np.packbits(out, axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (BIGINT, the bits as they stand) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(block, shingle) for block in text_blocks(batch.column("text"))]
            bits = np.concatenate(found) if found else np.empty(0, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of a[i] and b[i]; ``label`` names every row's root and is returned renewed."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (root := label[label]).tobytes() != label.tobytes():
            label = root


def trie_links(bits: np.ndarray, roots: np.ndarray, max_bits: int) -> np.ndarray:
    """Walk pairs of tries and return each row's set label after joining all pairs within the budget.

    ``bits`` holds unsigned fingerprints sorted within each trie.  A row of ``roots`` is
    (start, end, start, end) of two tries, or twice the same range for a trie with itself.
    """
    label = np.arange(len(bits))
    stack = [(0, roots, np.zeros(len(roots), dtype=np.int8))]
    ones_at: dict[int, np.ndarray] = {}
    while stack:
        level, pairs, spent = stack.pop()
        # Two nodes that hold one fingerprint each are compared at once.
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        near = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
        label = _merge(label, a[near], b[near])
        pairs, spent = pairs[~single], spent[~single]
        if not len(pairs):
            continue
        if level == 64:
            # Equal fingerprints share a leaf; link every row of it to the first.
            for low, high, other, end in pairs:
                rows = np.r_[low:high, other:end]
                label = _merge(label, np.full(len(rows), low), rows)
            continue
        if len(pairs) > BATCH_PAIRS:
            half = len(pairs) // 2
            stack += [(level, pairs[:half], spent[:half]), (level, pairs[half:], spent[half:])]
            continue
        if level not in ones_at:
            ones = np.zeros(len(bits) + 1, dtype=np.int32)
            np.cumsum((bits >> np.uint64(63 - level)) & np.uint64(1), out=ones[1:])
            ones_at[level] = ones
        ones = ones_at[level]
        a0, a2, b0, b2 = pairs.T
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        own = a0 == b0
        below = np.concatenate([np.stack(x, axis=1) for x in (
            (a0, a1, b0, b1), (a1, a2, b1, b2), (a0, a1, b1, b2), (a1, a2, b0, b1))])
        cost = np.concatenate([spent, spent, spent + 1, spent + 1])
        keep = (below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (cost <= max_bits)
        keep[3 * len(own):] &= ~own  # the mirror image of the pair before it
        keep &= (below[:, 0] != below[:, 2]) | (below[:, 1] - below[:, 0] > 1)
        stack.append((level + 1, below[keep], cost[keep]))
    return label


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a stream sorted by ``keys`` into frames of about BATCH_ROWS rows that hold whole groups."""
    held: list[pd.DataFrame] = []
    rows = 0
    for frame in frames:
        held.append(frame)
        rows += len(frame)
        if rows >= BATCH_ROWS:
            joined = pd.concat(held, ignore_index=True)
            last = (joined[keys] == joined[keys].iloc[-1]).all(axis=1).to_numpy().argmax()
            if last:
                yield joined.iloc[:last]
            held, rows = [joined.iloc[last:]], len(joined) - last
    if rows:
        yield pd.concat(held, ignore_index=True)


def fingerprint_links(prints: DataFrame, max_bits: int = 4, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that join all ids whose distinct fingerprints are within ``max_bits``.

    ``prints`` has ``id`` and ``fingerprint``, each fingerprint once.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum(((1 << int(edges[i + 1] - edges[i])) - 1) << int(64 - edges[i + 1]) for i in kept)
             for kept in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("id", "fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("choice", "shared"))
    large = keyed.groupBy("choice", "shared").count().filter(F.col("count") > CHUNK).select(
        "choice", "shared", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    dealt = keyed.join(large, ["choice", "shared"], "left").withColumn(
        "chunks", F.coalesce("chunks", F.lit(1))).withColumn("own", own).select(
        "id", "fingerprint", "choice", "shared", "own",
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
    units = dealt.select("id", "fingerprint", "choice", "shared", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("second"))
    keys = ["choice", "shared", "low", "high"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_groups(frames, keys):
            bits = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            key = frame[keys].to_numpy(np.int64)
            new = np.r_[True, (key[1:] != key[:-1]).any(axis=1)]
            side = frame["second"].to_numpy(bool)
            order = np.lexsort((bits, side, np.cumsum(new)))
            starts = np.flatnonzero(new)
            ends = np.r_[starts[1:], len(frame)]
            second = np.add.reduceat(side.astype(np.int64), starts)
            middle = ends - second
            crossed = key[starts, 2] != key[starts, 3]
            roots = np.stack([starts, np.where(crossed, middle, ends),
                              np.where(crossed, middle, starts), ends], axis=1)
            full = (roots[:, 1] > roots[:, 0]) & (roots[:, 3] > roots[:, 2]) & (ends - starts > 1)
            label = trie_links(bits[order], roots[full], max_bits)
            ids = frame["id"].to_numpy(np.int64)[order]
            joined = label != np.arange(len(label))
            yield pd.DataFrame({"a": ids[joined], "b": ids[label[joined]]})

    return units.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest
    doc_id that links lead to.  A null text counts as empty, and empty texts share fingerprint 0; a row
    with a null doc_id joins no group of its own making and keeps the group of its fingerprint.  Repeated
    rows stay repeated; other columns of ``docs`` are ignored.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct.filter("id IS NOT NULL"), max_bits))
    named = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
