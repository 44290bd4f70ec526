"""Toxicity from two language models, one of toxic and one of ordinary text.

Insults are rare, and inflected ones are rarer still, so the models predict the
letters of a word from the three before them.  Both follow Kneser and Ney: each
class keeps its own discounted counts, and what the discount frees goes to one
backoff distribution that the classes share.  Letters that neither class has
seen in their place thus say nothing about toxicity.

A word speaks against a text when the toxic model finds it likelier by more than
a margin; ordinary words near zero would drown the few that matter.  The sum
over the words, divided by their number, becomes a probability by logistic
regression on labelled texts that the scoring model has not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.tables import read, saved, text_pieces, text_slices

# Letters as numbers below 64: 0 ends a word, a-z are 1 to 26, others share the rest by code point.
# Four of them make a 24-bit number, which bounds every table of the models.
LETTERS = np.zeros(0x110000, np.uint8)
LETTERS[128:] = 27 + np.arange(128, 0x110000) % 37
LETTERS[97:123] = np.arange(1, 27)
DISCOUNT = 0.75
MARGIN = 2.0    # log-likelihood by which a word must favour the toxic model


class Letters:
    """Every letter of the texts' words with the letters before it, as one number each.

    ``grams`` also has the end of each word; ``word`` is where each word begins
    in it, and ``text`` the text that the word stands in.
    """

    def __init__(self, texts: list[bytes]):
        decoded = [f"\n{text.decode().lower()}\n".encode("utf-32-le") for text in texts]
        at = LETTERS[np.frombuffer(b"".join(decoded), np.uint32)].astype(np.uint32)
        before = np.concatenate([np.zeros(3, np.uint32), at])
        last = before[2:-1]
        second = np.where(last == 0, 0, before[1:-2])
        third = np.where(second == 0, 0, before[:-3])
        used = (last | at) > 0
        self.grams = (third << 18 | second << 12 | last << 6 | at)[used]
        first = np.flatnonzero((last == 0) & (at > 0))
        self.word = np.cumsum(used)[first] - 1
        self.text = np.searchsorted(np.cumsum([len(x) // 4 for x in decoded]), first, side="right")


def _letters(texts: pa.Array) -> Iterator[tuple[int, Letters]]:
    """Letters of the texts in slices, each with the row it begins at; a long text comes alone, in pieces."""
    begin = 0
    for batch in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        held = [x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column("text")]
        for part in [held] if len(held) > 1 else ([piece] for piece in text_pieces(held[0], 1 << 20)):
            yield begin, Letters(part)
        begin += len(held)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kind = batch.column("kind").to_numpy().astype(np.uint32) << 24
        for begin, letters in _letters(batch.column("text")):
            length = np.diff(np.append(letters.word, len(letters.grams)))
            keys, n = np.unique(letters.grams | np.repeat(kind[begin + letters.text], length), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(n)], ["key", "n"])


def _shared(grams: np.ndarray) -> np.ndarray:
    """Backoff probability of each letter after two others, from the distinct contexts that both classes show."""
    lower = np.full((1, 64), 1 / 64)
    counts = []
    for letters in (3, 2, 1):
        counts.append(np.bincount(grams & ((1 << 6 * letters) - 1), minlength=1 << 6 * letters))
        grams = np.flatnonzero(counts[-1])
    for seen in reversed(counts):
        seen = seen.reshape(-1, 64)
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        backoff = np.tile(lower, (len(seen) // len(lower), 1))
        own = (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * kinds * backoff) / np.maximum(total, 1)
        lower = np.where(total > 0, own, backoff)
    return lower.ravel()


def log_ratios(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of toxic over ordinary probability: for each counted gram, and for other letters after each context."""
    backoff = _shared(grams)[grams & 0x3FFFF]
    context = grams >> 6
    seen, unseen = [], []
    for n in (toxic, ordinary):
        total, kinds = np.bincount(context, n, 1 << 18), np.bincount(context, n > 0, 1 << 18)
        freed = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        seen.append(np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[context] + freed[context] * backoff)
        unseen.append(freed)
    return np.log(seen[0] / seen[1]).astype(np.float32), np.log(unseen[0] / unseen[1]).astype(np.float32)


def evidence(spark: SparkSession, models: list[tuple]) -> Callable[[Column, Column], Column]:
    """A function of a text and the number of a model: how far the text's words speak for toxicity."""
    shared = spark.sparkContext.broadcast(models)   # a model has at most 2**24 grams of eight bytes

    @F.arrow_udf("double")
    def weigh(texts: pa.Array, which: pa.Array) -> pa.Array:
        chosen = which.to_numpy(zero_copy_only=False)
        total, words = np.zeros(len(texts)), np.zeros(len(texts))
        tables = [np.repeat(unseen, 64) for _, _, unseen in shared.value]
        for table, (grams, seen, _) in zip(tables, shared.value):
            table[grams] = seen
        for begin, letters in _letters(texts):
            row = begin + letters.text
            words += np.bincount(row, minlength=len(texts))
            for k, table in enumerate(tables if len(row) else []):
                favour = np.add.reduceat(table[letters.grams], letters.word, dtype=np.float64) - MARGIN
                total += np.bincount(row, np.where(chosen[row] == k, np.maximum(favour, 0), 0), len(texts))
        return pa.array(np.sqrt(total / np.maximum(words, 1)))

    return weigh


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                   sample: int = 20_000) -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a text is toxic.

    ``labels`` has ``key`` and ``toxic`` (0 or 1).  The language models learn
    from every labelled text, the regression that follows them from at most
    ``sample``, chosen by hash.  Nothing but the text enters a score, so equal
    texts score alike.  Texts without words, null included, get the score of a
    text without any toxic word.  Labels that are null or have no text are
    ignored; of repeated ones the greatest holds.  While one of the classes has
    no text, every text gets the smoothed share of toxic labels.  A column named
    ``toxicity`` is replaced.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(f"`{key}`").alias("_key"), F.col("toxic").cast("int")).dropna().groupBy("_key").agg(
        F.max("toxic").alias("toxic")).withColumn("half", F.pmod(F.xxhash64("_key"), F.lit(2)).cast("int"))
    texts = docs.select(F.col(f"`{key}`").alias("_key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    # There can be as many labels as texts, so both are dealt by key, whatever their number.
    learned = texts.join(known.hint("merge"), "_key")
    # Counts by class and half of the texts: the two lowest bits above a gram.
    kinds = learned.select("text", F.expr("toxic * 2 + half").alias("kind")).mapInArrow(_count, "key int, n long").groupBy(
        F.expr("key & 16777215").alias("gram")).agg(*[
            F.sum(F.when(F.shiftright("key", 24) == k, F.col("n")).otherwise(0)).alias(str(k)) for k in range(4)]).toArrow()
    grams = kinds.column("gram").to_numpy().astype(np.int64)
    ordinary, toxic = (np.stack([kinds.column(str(k)).to_numpy() for k in pair]) for pair in ((0, 1), (2, 3)))

    def model(halves: list[int]) -> tuple:
        counted = [n[halves].sum(axis=0) for n in (toxic, ordinary)]
        present = (counted[0] + counted[1]) > 0
        return grams[present].astype(np.int32), *log_ratios(grams[present], *[n[present] for n in counted])

    kept = [F.col(f"`{c}`") for c in docs.columns if c != "toxicity"]
    if not (len(grams) and toxic.any() and ordinary.any()):
        n, positive = learned.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        return docs.select(*kept, F.lit((positive + 1) / (n + 2)).alias("toxicity"))
    # Each half is weighed by the model of the other one, as new texts will be.
    chosen = texts.join(F.broadcast(known.orderBy(F.xxhash64("_key", F.lit(1))).limit(sample)), "_key")
    weighed = saved(chosen.select(F.col("toxic").alias("label"), evidence(spark, [model([1]), model([0])])("text", "half").alias("e"))
                    .select("label", array_to_vector(F.array("e")).alias("features")), "weighed")
    fitted = LogisticRegression(lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0])).fit(weighed)
    found = evidence(spark, [model([0, 1])])(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(0))
    return docs.select(*kept, (1 / (1 + F.exp(-(found * float(fitted.coefficients[0]) + fitted.intercept)))).alias("toxicity"))


def score_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out, and never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read(spark, root, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
