"""Log probabilities of whole documents: a word-frequency baseline and a causal self-attention model.

Word counts cover all training text.  The attention model reads subword ids, which are found once and stored; its
tables count the subwords and their neighbours in all training text, and its weights come from every window of every
training document: each partition trains a copy, and the copies are averaged.  A word's chance is the product over
its subwords and of the word's end after them, interpolated with the word's own frequency.
Common words are looked up in memory, all others by a join with the word counts.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from hirelake.llm.attention import CLASSES, ROWS, AttentionModel, Vocabulary
from hirelake.llm.words import saved, text_blocks

#: A document is held out of training when crc32 of its id, as text, leaves this remainder.
FOLDS, HELD_OUT_FOLD = 7, 2
#: The closing token among the words; no word holds a line end.
END = "\n"
#: The most frequent words are looked up in memory: at most so many, each of at most COMMON_BYTES.
COMMON_WORDS, COMMON_BYTES = 250_000, 64
#: Weight of the word frequencies against the attention model.
MEMORY = 0.1
#: Pairs of neighbouring subwords with at least this share of all are kept: at most two million.
PAIR_SHARE = 5e-7
REMEMBERED = 400_000
COUNTED_AT_ONCE = 300_000
PAIRS_AT_ONCE = 4_000_000
#: Subwords handled at once, about; and words that the vocabulary splits in one call.
SUBWORDS_AT_ONCE, SPLIT_AT_ONCE = 500_000, 1000


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


class Subwords:
    """Subword ids of words, remembered within a worker process."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        self.end = self.library.get_vocab_size()
        # Byte-level vocabularies write the blank before a word as this letter.
        self.begins = np.array([*((self.library.id_to_token(i) or "").startswith("\u0120") for i in range(self.end)), True])
        self.forget()

    def forget(self) -> None:
        """Start with the closing token as word 0."""
        self.known: dict[bytes, int] = {}
        self.ids, self.starts = np.array([self.end], dtype=np.int32), np.array([0, 1])

    def split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, one after the other, and how many each has."""
        pieces: list[str] = []
        for at in range(0, len(words), SPLIT_AT_ONCE):
            some = words[at:at + SPLIT_AT_ONCE]
            line = " ".join(some)
            # Words that hold other kinds of blanks could be taken together with the blank between them.
            pieces += [line] if line.split() == some else some
        found = self.library.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(f.ids for f in found), dtype=np.int32)
        return ids, np.diff(np.append(np.flatnonzero(self.begins[ids]), len(ids)))

    def texts(self, block: list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray]:
        """Ids of each text's words and the closing id; and how many ids every word has, text after text."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = list(set().union(*block).difference(self.known))
        if new:
            ids, sizes = self.split([w.decode("utf-8", "replace") for w in new])
            self.known.update(zip(new, range(len(self.starts) - 1, len(self.starts) - 1 + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
        look = self.known.__getitem__
        word = np.fromiter(chain.from_iterable(chain(map(look, words), (0,)) for words in block), dtype=np.int64)
        sizes = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[word] - ends + sizes, sizes)]
        return np.split(ids, ends[np.cumsum([len(words) + 1 for words in block]) - 1][:-1]), sizes


@cache
def subwords(path: str) -> Subwords:
    return Subwords(path)


def _split(block: list[bytes]) -> list[list[bytes]]:
    """Lower-case words between blanks, tabs and line ends; bytes methods know ASCII only, as wanted."""
    return [text.lower().split() for text in block]


def with_subwords(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with the subword ids of each ``text``, the closing one included, stored as ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column("text")):
                texts, _ = subwords(path).texts(_split(block))
                ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, texts)], dtype=np.int32), np.concatenate(texts))
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(block)).columns, ids], names=[*batch.schema.names, "ids"])
                at += len(block)

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return saved(docs.mapInArrow(run, StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))])), "subwords", compression="zstd")


def _texts(ids: pa.ListArray) -> list[np.ndarray]:
    return np.split(ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())[:-1])


def _id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Ids of consecutive texts, about ``SUBWORDS_AT_ONCE`` at a time."""
    for batch in batches:
        if len(batch):
            texts = _texts(batch.column("ids"))
            ends = np.cumsum([len(t) for t in texts])
            cuts = [0, *(np.flatnonzero(np.diff(ends // SUBWORDS_AT_ONCE)) + 1).tolist(), len(texts)]
            for start, stop in zip(cuts, cuts[1:]):
                yield texts[start:stop]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its ``count`` over all texts, the closing token included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array([w.decode("utf-8", "replace") for w in seen], pa.string()),
                                                pa.array(seen.values(), pa.int64())], names=["word", "count"])
            seen.clear()
            return batch

        for batch in batches:
            for block in text_blocks(batch.column("text")):
                for words in _split(block):
                    seen.update(words)
                seen[END.encode()] += len(block)
                if len(seen) > COUNTED_AT_ONCE:
                    yield flush()
        yield flush()

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word string, count bigint").groupBy("word").agg(
        F.sum("count").alias("count"))


def common_words(counts: DataFrame) -> pa.Table:
    """``word`` and ``count`` of the most frequent words: all that occur so often, as long as they are ``COMMON_WORDS`` at most."""
    short = counts.filter(F.octet_length("word") <= COMMON_BYTES).withColumn("level", F.floor(F.log2("count") * 8))
    sizes = short.groupBy("level").agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect()
    levels = [level for (level, _), n in zip(sizes, accumulate(n for _, n in sizes)) if n <= COMMON_WORDS]
    return short.filter(F.col("level") >= levels[-1] if levels else F.lit(False)).select("word", "count").toArrow()


def _start_model(docs: DataFrame, counts: DataFrame, path: str) -> AttentionModel:
    """A model whose tables hold how often each subword occurs and what follows it, over all of ``docs``."""
    library = Subwords(path)
    docs = docs if "ids" in docs.columns else with_subwords(docs, path)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = subwords(path).split(batch.column("word").to_pylist())
            n = np.bincount(ids, np.repeat(batch.column("count").to_numpy(), sizes), library.end).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], names=["id", "n"])

    words = counts.filter(F.col("word") != END).select("word", "count")
    closed = counts.filter(F.col("word") == END).first()
    totals = np.zeros(library.end + 1)
    for token, n in words.mapInArrow(split, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect():
        totals[token] = n
    totals[-1] = closed["count"] if closed else 0
    vocabulary = Vocabulary(totals, library.begins)

    # Pairs of a row and a token, in the smaller type where it holds them: that one is sorted much faster.
    kind = np.int32 if ROWS * len(totals) < 2 ** 31 else np.int64

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate([np.empty(0, kind), *waiting]), return_counts=True)
            waiting.clear()
            row, token = np.divmod(pair.astype(np.int64), len(totals))
            return pa.RecordBatch.from_arrays([pa.array(row * CLASSES + vocabulary.group[token]), pa.array(pair, pa.int64()), pa.array(n)], names=["cell", "pair", "n"])

        for texts in _id_blocks(batches):
            # Every text ends with the closing token, after which the next one opens.
            ids = np.concatenate([[vocabulary.end], *texts]).astype(kind)
            waiting.append(vocabulary.row[ids[:-1]] * kind(len(totals)) + ids[1:])
            if sum(map(len, waiting)) > PAIRS_AT_ONCE:
                yield flush()
        yield flush()

    pairs = saved(docs.select("ids").mapInArrow(follow, "cell bigint, pair bigint, n bigint").groupBy("cell", "pair").agg(
        F.sum("n").alias("n")), "subword-pairs")
    cells = pairs.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    after = np.zeros(ROWS * CLASSES)
    after[cells["cell"].to_numpy(dtype=np.int64)] = cells["n"]
    common = pairs.filter(F.col("n") >= after.sum() * PAIR_SHARE).select("pair", "n").toPandas().sort_values("pair")
    return AttentionModel(vocabulary, after.reshape(ROWS, CLASSES), common["pair"].to_numpy(dtype=np.int64), common["n"].to_numpy(dtype=float))


def train(docs: DataFrame, counts: DataFrame, path: str) -> AttentionModel:
    """Train on every document of ``docs``, one model copy per partition, and average the copies.

    Documents without ``ids`` get them from ``with_subwords``.
    """
    docs = docs if "ids" in docs.columns else with_subwords(docs, path)
    model = _start_model(docs, counts, path)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = AttentionModel.__new__(AttentionModel)
        own.__dict__ = shared.value.__dict__ | {"weights": {n: w.copy() for n, w in shared.value.weights.items()}}
        squares: dict[str, np.ndarray] = {}
        seen = 0
        for texts in _id_blocks(batches):
            own.learn(texts, squares)
            seen += sum(map(len, texts))
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([own.flat()], pa.list_(pa.float32())), pa.array([float(seen)])], names=["weights", "seen"])

    copies = saved(docs.select("ids").mapInArrow(run, "weights array<float>, seen double"), "model-copies")
    mean = copies.select(F.posexplode("weights").alias("at", "w"), "seen").groupBy("at").agg(
        (F.sum(F.col("w") * F.col("seen")) / F.sum("seen")).alias("w")).toPandas().sort_values("at")
    if len(mean):
        model.load(mean["w"].to_numpy())
    return model


def _word_logs(model: AttentionModel, texts: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """The attention model's chance of every word after those before it, as natural logs.

    That a word begins is given; that it ends is the chance that another one begins after it.  So the chances of
    all words that could stand at a place add up to 1 at most.
    """
    chances, begins = model.log_chances(texts)
    first = np.cumsum(sizes) - sizes
    ends = np.append(begins[first[1:]], 0)
    ends[np.concatenate(texts)[first] == model.words.end] = 0
    return np.add.reduceat(chances, first) - begins[first] + ends


def document_scores(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Log10 probabilities of every whole text under both models.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with one added to each count) and ``score`` (attention model).
    ``vocabulary`` is the path of a subword vocabulary file that every executor can open.  Null and empty texts
    are an end alone; repeated rows and null ids are kept, extra columns ignored.  Without any training text the
    attention model knows no shares and takes all subwords for equally likely.
    """
    kept = with_subwords(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), vocabulary)
    training = kept.filter(~held_out())
    counts = saved(word_counts(training).filter("count > 0"), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    spark = docs.sparkSession
    common = common_words(counts)
    shared = spark.sparkContext.broadcast((train(training, counts, vocabulary), common["word"].combine_chunks().cast(pa.binary()),
                                           np.append(common["count"].to_numpy(), 0).astype(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known, often = shared.value
        library = subwords(vocabulary)
        library.forget()
        rare_type = pa.list_(pa.struct([("word", pa.string()), ("logs", pa.list_(pa.float32()))]))
        for batch in batches:
            ids = batch.column("doc_id")
            at = 0
            for block in text_blocks(batch.column("text")):
                split = _split(block)
                texts = _texts(batch.column("ids").slice(at, len(block)))
                flat_ids = np.concatenate(texts)
                parts = np.diff(np.append(np.flatnonzero(library.begins[flat_ids]), len(flat_ids)))
                for words in split:
                    words.append(END.encode())
                sizes = np.array([len(words) for words in split])
                first = np.cumsum(sizes) - sizes
                flat, owner = list(chain.from_iterable(split)), np.repeat(np.arange(len(split)), sizes)
                # Words that are not among the common ones get the last count, which is 0.
                count = often[pc.fill_null(pc.index_in(pa.array(flat, pa.binary()), value_set=known), -1).to_numpy()]
                logs = _word_logs(model, texts, parts) + np.log(1 - MEMORY)
                missing = np.flatnonzero(count == 0)
                rare = [defaultdict(list) for _ in split]
                for place, text, chance in zip(missing.tolist(), owner[missing].tolist(), logs[missing].tolist(), strict=True):
                    rare[text][flat[place]].append(chance)
                seen = np.flatnonzero(count)
                logs[seen] = np.logaddexp(logs[seen], np.log(MEMORY * count[seen] / total))
                score = np.add.reduceat(logs, first) / np.log(10)
                found = np.add.reduceat((count > 0).astype(np.int64), first)
                sums = np.add.reduceat(np.where(count > 0, np.log10(count + 1), 0), first)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(block)), pa.array(sizes, pa.int64()), pa.array(found, pa.int64()), pa.array(sums, pa.float64()),
                     pa.array([[{"word": w.decode("utf-8", "replace"), "logs": c} for w, c in r.items()] for r in rare], rare_type), pa.array(score, pa.float64())], names=["doc_id", "n_tokens", "found", "sum", "rare", "score"])
                at += len(block)

    scored = saved(kept.mapInArrow(run, "doc_id bigint, n_tokens bigint, found bigint, sum double, rare array<struct<word:string,logs:array<float>>>, "
                                        "score double").withColumn("row", F.monotonically_increasing_id()), "scored-texts", compression="zstd")
    # What a counted word's frequency adds to the attention model's part alone.
    gain = lambda x: F.log(F.exp(x) + F.col("count") * (MEMORY / max(1, total))) - x
    looked_up = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.logs").join(counts, "word").groupBy("row").agg(
        F.sum(F.size("logs")).alias("more_found"), F.sum(F.size("logs") * F.log10(F.col("count") + 1)).alias("more"),
        F.sum(F.aggregate("logs", F.lit(0.0), lambda all_, x: all_ + gain(x))).alias("gained"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", (F.col("found") + zero("more_found")).cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("sum") + zero("more") - F.col("n_tokens") * log10(total + distinct + 1)).alias("base_score"),
        (F.col("score") + zero("gained") / log(10)).alias("score"))
