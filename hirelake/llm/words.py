"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Tasks receive Arrow batches of texts.  The helpers here lay the texts of a bounded block
end to end, lower-case A-Z and find every word without creating a Python string for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import new_work_dir

#: Bytes of text handled at once; one longer text makes a block of its own.
BLOCK_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to words when words are separated by blanks, tabs and line ends only.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to words made of letters and digits; all non-ASCII bytes count as letters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    ALPHANUMERIC[_low:_high] = True

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_CODES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """The words of a block: ``text[starts[i]:ends[i]]`` is word i, in single-spaced lower-case text.

    Words ``first[d]`` to ``first[d + 1]`` belong to text d of the block.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return the stored table; ``options`` are the writer's."""
    path = new_work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame, at_once: int = 500_000) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``ids``; rows with a null id stay.

    Up to ``at_once`` ids are sent to where the documents are read, so that no text is shuffled.
    """
    gone = saved(ids.select("doc_id").distinct(), "removed-ids")
    return docs.join(F.broadcast(gone) if gone.count() <= at_once else gone, "doc_id", "left_anti")


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts as UTF-8, about ``limit`` bytes at a time; a null text is empty."""
    block, size = [], 0
    for value in texts:
        text = value.as_buffer().to_pybytes() if value.is_valid else b""
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def find_words(block: list[bytes], inside: np.ndarray = NOT_SPACE) -> Words:
    """Locate the words of every text; ``inside`` marks the bytes that words are made of."""
    raw = np.frombuffer(b"\n".join(block) + b"\n", dtype=np.uint8)
    word = inside[raw]
    before = np.empty_like(word)
    before[0] = False
    before[1:] = word[:-1]
    starts = np.flatnonzero(word & ~before)
    stops = np.flatnonzero(before & ~word)
    text_starts = np.zeros(len(block) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in block], out=text_starts[1:])
    first = np.searchsorted(starts, text_starts)
    text = np.where(word, LOWER[raw], np.uint8(32))[word | before]
    ends = np.cumsum(stops - starts + 1) - 1
    return Words(text, ends - (stops - starts), ends, first)


def hash_words(words: Words, stem: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word's bytes and their places, or of its first ``stem`` bytes only."""
    if not len(words.starts):
        return np.empty(0, dtype=np.uint64)
    lengths = words.ends - words.starts + 1
    place = np.arange(len(words.text)) - np.repeat(words.starts, lengths)
    codes = _BYTE_CODES[words.text] * (_PLACE_CODES[place & 63] + (place >> 6).astype(np.uint64))
    codes ^= codes >> np.uint64(29)
    if stem is not None:
        codes *= place < stem
    value = np.add.reduceat(codes, words.starts)
    value *= np.uint64(0x9E3779B97F4A7C15)
    return value ^ (value >> np.uint64(32))


def sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` over each text's range of words; zero for a text without words."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), dtype=values.dtype)
    full = np.flatnonzero(first[1:] > first[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out
