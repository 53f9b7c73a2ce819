import os
import random

import pytest
from tokenizers import Tokenizer

from hirelake.llm.tokens import TokenCounter, token_counts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

# Made-up texts with blanks, marks, scripts and special strings in odd places.
TEXTS = [
    "", " ", "a", " a", "a ", "a\n ", "a\n  b", "a \n b", "  a   b\t\tc \n", "\n\n", "I'm we'll 'tis it 's", "aaaaaaaaaaaaaaaaa aaaa",
    "naïve Éçole ß größe", "日本語 テキスト", "👩‍👩‍👧 ok", "x<|endoftext|>y", "<|endoftext|>", " <|endoftext|> <|endoftext|>z",
    "a  b  c  d", "1234567 89 x1y2", "!!??..--==== ===", "x" * 3000, "ab" * 500 + " ", "don't\r\nstop\x00now", "՘֋ a"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


def expected(library, text):
    return len(library.encode(text, add_special_tokens=False).ids)


def test_counts_equal_the_library(library):
    rng = random.Random(2)
    letters = "ab cE'st \n.,!1é<|endoftext|>\t "
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(2000)]
    counter = TokenCounter(VOCABULARY)
    found = counter.count(texts)
    assert [(t, n) for t, n in zip(texts, found, strict=True) if n != expected(library, t)] == []
    assert counter.count(texts) == found


def test_real_documents(spark, sf0001, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = token_counts(docs, VOCABULARY).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len(t.encode()), n := expected(library, t), n > 1024) for i, t in texts.items()}


def test_odd_rows(spark):
    schema = "n_tokens string, doc_id long, text string"
    rows = token_counts(spark.createDataFrame([("x", 1, None), ("x", None, "a b"), ("x", 1, None)], schema), VOCABULARY).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == [(0, 3, 2), (1, 0, 0), (1, 0, 0)]
    assert token_counts(spark.createDataFrame([], schema), VOCABULARY).collect() == []
