import random
import re
import zlib
from collections import Counter

from hirelake.llm.spelling import near_pairs, spelling_variants


def one_edit(a, b):
    """Whether exactly one insertion, deletion or replacement turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def edited(word, letters):
    """Every text one edit away from ``word``."""
    halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b[skip:] for a, b in halves for skip in (0, 1) for c in ["", *letters]} - {word}


def expected(rows, by_edits=False):
    """The same result by comparing all pairs of words, or by trying every edit of each word."""
    counts = Counter()
    for doc, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            if h % 31 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    letters = set("".join(counts)) if by_edits else ()
    near = {w: [v for v in (edited(w, letters) if by_edits else counts) if v in counts and one_edit(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(docs):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    # Made-up words of few letters, so that many are one edit apart, with accents and capitals.
    base = ["".join(rng.choices("abÀé", k=rng.randint(7, 12))) for _ in range(60)]
    text = ["cccccccc"] * 400 + ["cccccccd"] * 30 + ["ccccccdd"] * 2
    for word in base:
        text += [word] * rng.choice([1, 2, 30, 400])
        for _ in range(6):
            at = rng.randrange(len(word) + 1)
            text += [word[:at] + rng.choice(["", "a", "B", "é"]) + word[at + rng.randint(0, 1):]] * rng.choice([1, 2, 3, 25])
    rng.shuffle(text)
    rows = [(i, " ".join(text[i::50])) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    result = found(docs)
    assert result == expected(rows)
    assert any(root not in (word, form) for word, (form, root, *_) in result.items())


def test_each_pair_is_found_once(spark):
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaab", "baaaaaa", "aaabaaaa", "abababab", "babababab", "ababababa"]
    pairs = near_pairs(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in pairs) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_real_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    result, wanted = found(docs), expected([tuple(r) for r in docs.collect()], by_edits=True)
    assert result == wanted and result


def test_odd_rows(spark):
    schema = "word string, doc_id long, text string"
    given = [("x", None, "painting Painting"), ("x", 1, None), ("x", 1, ""), ("x", 7, "paintings×painting"), ("x", 7, "z" * 300000)] * 2
    rows = [(doc, text) for _, doc, text in given]
    assert found(spark.createDataFrame(given, schema)) == expected(rows)
    assert spelling_variants(spark.createDataFrame([], schema)).collect() == []
