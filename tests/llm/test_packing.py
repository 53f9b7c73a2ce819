import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirelake.llm.packing import WordEncoder, find_places, packed_sequences, plan_packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def sequences(lengths, capacity):
    """The packing of ``lengths`` as {sequence: [(offset, length)]}, checked for gaps."""
    counts = {n: lengths.count(n) for n in set(lengths)}
    slots, out = plan_packing(counts, capacity), {}
    for n, c in counts.items():
        for sequence, offset in zip(*find_places(slots, np.full(c, n), np.arange(c)), strict=True):
            out.setdefault(int(sequence), []).append((int(offset), n))
    for places in out.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= capacity
    return out


def fewest(lengths, capacity):
    """Smallest possible number of sequences, by trying every way to fill the first one."""
    if not lengths:
        return 0
    first, *others = lengths
    best = len(lengths)
    for size in range(len(others) + 1):
        for extra in combinations(range(len(others)), size):
            if first + sum(others[i] for i in extra) <= capacity:
                best = min(best, 1 + fewest([n for i, n in enumerate(others) if i not in extra], capacity))
    return best


def test_large_pieces_need_as_few_sequences_as_possible():
    rng = random.Random(5)
    for _ in range(150):
        lengths = [rng.randint(5, 12) for _ in range(rng.randint(1, 7))]
        assert len(sequences(lengths, 12)) == fewest(lengths, 12), lengths


def test_mixed_pieces_waste_little():
    rng = random.Random(6)
    for _ in range(60):
        capacity = rng.choice([7, 64, 2048])
        lengths = [min(capacity, int(rng.paretovariate(0.6))) for _ in range(rng.randint(1, 400))]
        assert sum(map(len, sequences(lengths, capacity).values())) == len(lengths)
    lengths = [min(2048, int(20 * rng.paretovariate(0.7))) for _ in range(20000)]
    assert len(sequences(lengths, 2048)) <= 1.001 * sum(lengths) / 2048 + 1


def test_ids_equal_the_library(library):
    rng = random.Random(7)
    # Made-up texts with blanks, marks, scripts and special strings in odd places.
    letters = ["a", "B", "c", "'s", "'LL", " ", "\n", "\x1c", "\x85", "\xa0", "\x00", "é", "é", "İ", "Σ", "ß", "日本", "👩‍👩", ".", "!?", "7",
               "<|endoftext|>", "<|", "|>", "_", " ", "ﬁ", "½"]
    texts = ["", " ", "the  QUICK brown\tfox's", "ΑΣ ΟΔΟΣ", "x" * 5000] + ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(4000)]
    encoder = WordEncoder(VOCABULARY)
    wrong = [t for t in texts if np.frombuffer(encoder.encode(t.encode()), "<u4").tolist() != library.encode(t, add_special_tokens=False).ids]
    assert wrong == []


def test_real_documents(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = packed_sequences(docs.repartition(5), VOCABULARY).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_document.keys() == texts.keys()
    for doc, parts in by_document.items():
        ids = np.array(library.encode(texts[doc], add_special_tokens=False).ids + [0], "<u4")
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(parts, key=lambda r: r.piece)] == [
            (i, s, len(ids[s:s + 2048]), zlib.crc32(ids[s:s + 2048].tobytes())) for i, s in enumerate(range(0, len(ids), 2048))]
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= 1.01 * total / 2048 + 1


def test_odd_rows(spark):
    schema = "length string, doc_id long, text string"
    given = [("x", 1, None), ("x", None, ""), ("x", 2, "same words"), ("x", 2, "same words"), ("x", 3, "word " * 9)]
    rows = packed_sequences(spark.createDataFrame(given, schema), VOCABULARY, capacity=4).collect()
    assert sorted((r.doc_id or 0, r.piece, r.length) for r in rows) == [
        (0, 0, 1), (1, 0, 1), (2, 0, 3), (2, 0, 3), (3, 0, 4), (3, 1, 4), (3, 2, 2)]
    assert len({r.sequence_id for r in rows}) == 5
    assert packed_sequences(spark.createDataFrame([], schema), VOCABULARY).collect() == []
