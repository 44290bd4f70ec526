"""Document fingerprints that follow edit distance, by Order MinHash.

Plain MinHash sees a text as a set and misses moved passages.  Here each of the
hash functions selects the two least word pairs of the text, numbered so that
repeats differ, and keeps them in the order in which they stand.  Two texts
agree on a selection when they share the pairs and their order, so likeness
falls with every insertion, deletion and move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.llm.tables import read, saved, text_slices
from fieldsales.llm.words import Words, mix

SELECTIONS = 64
_SPREAD = mix(np.arange(1, SELECTIONS + 1, dtype=np.uint64)) | np.uint64(1)
_EDGES = mix(np.array([101, 102], np.uint64))   # stand before the first and after the last word
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _selections(words: np.ndarray) -> np.ndarray:
    """One 16-bit value for each selection from one text's word hashes."""
    around = np.concatenate([_EDGES[:1], words, _EDGES[1:]])
    pairs = mix(around[:-1] * _STEP + around[1:])
    order = np.argsort(pairs, kind="stable")
    ranked = pairs[order]
    new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    number = np.empty(len(pairs), np.uint64)
    number[order] = np.arange(len(pairs)) - np.repeat(new, np.diff(np.append(new, len(pairs))))
    numbered = mix(pairs + number * _STEP)
    least = np.full((2, SELECTIONS), 2**64 - 1, np.uint64)
    place = np.zeros((2, SELECTIONS), np.int64)
    columns = np.arange(SELECTIONS)
    for k in range(0, len(numbered), 1024):
        values = numbered[k:k + 1024, None] * _SPREAD
        for _ in range(min(2, len(values))):
            at = values.argmin(axis=0)
            value, here = values[at, columns].copy(), at + k
            values[at, columns] = 2**64 - 1
            # Keep the two least of all blocks so far, the least first.
            first, second = value < least[0], (value >= least[0]) & (value < least[1])
            least[1], place[1] = np.where(first, least[0], np.where(second, value, least[1])), \
                np.where(first, place[0], np.where(second, here, place[1]))
            least[0], place[0] = np.where(first, value, least[0]), np.where(first, here, place[0])
    if len(numbered) == 1:
        place[1] = place[0]
    low, high = np.minimum(*place), np.maximum(*place)
    return (mix(pairs[low] * _STEP + pairs[high]) >> np.uint64(48)).astype(">u2")


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """Selections of each text; a null counts as empty."""
    words = Words(texts)
    hashes = words.hashes()
    return [_selections(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of selections on which two fingerprints agree."""
    return float((a == b).mean())


def _print(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        prints = [x.tobytes().hex() for x in fingerprints(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hex) of each row; equal texts have equal fingerprints."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _print, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) dealt into ranges of ids, each closed by the row that follows it.

    Column ``range`` names the range and ``closing`` marks the extra row.  The
    last range is closed by the first row of all.  Rows of a range stand
    together, in order of id and text; rows without an id come first.
    """
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [k / count for k in range(1, count)] or [0.5], 10_000)).first()[0]
    bounds = sorted(set(bounds or []))
    # Ids at or above a bound lie beyond it; the sorted bounds are searched by halves.
    placed = docs.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(
        F.expr(_search(bounds, 0, len(bounds)))).cast("int"))
    order = F.struct(F.coalesce(F.col("doc_id"), F.lit(-2**63)).alias("id"), F.xxhash64("text").alias("text"))
    firsts = saved(placed.groupBy("range").agg(F.min(order).alias("first")), "ranges")
    # One row for each range: their number is that of the shuffle partitions.
    line = Window.orderBy("range")
    before = firsts.select(F.col("range").alias("own"), "first", F.coalesce(
        F.lag("range").over(line), F.max("range").over(Window.partitionBy())).alias("before"))
    closing = placed.join(F.broadcast(before), (F.col("range") == F.col("own")) & (order == F.col("first"))).select(
        "doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("closing"))
    both = placed.select("doc_id", "text", "range", F.lit(False).alias("closing")).union(closing)
    # A partition for each range, as hashing would put several into one.
    return both.repartitionById(count, "range").sortWithinPartitions("range", "closing", "doc_id", F.xxhash64("text"))


def _search(bounds: list, low: int, high: int) -> str:
    if low == high:
        return str(low)
    middle = (low + high) // 2
    return (f"if(doc_id < {bounds[middle]}, {_search(bounds, low, middle)}, {_search(bounds, middle + 1, high)})")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text against its edited form and the next text."""
    held: tuple | None = None
    for batch in text_slices(batches):
        texts = [x or "" for x in batch.column("text").to_pylist()]
        own = fingerprints(batch.column("text"))
        rows = list(zip(batch.column("doc_id").to_pylist(), texts, own,
                        batch.column("range").to_pylist(), batch.column("closing").to_pylist()))
        line = [held, *rows] if held else rows
        held = line[-1]
        pairs = [(a, b) for a, b in zip(line[:-1], line[1:]) if not a[4] and a[3] == b[3]]
        edited = []
        for (_, text, *_), (_, following, *_) in pairs:
            cut = len(text) // 4
            edited.append(text[:len(text) - cut] + following[:cut])
        prints = fingerprints(pa.array(edited, pa.large_string()))
        out = [(a[0], len(a[1]), hashlib.sha256(e.encode()).hexdigest(), a[2].tobytes().hex(), p.tobytes().hex(),
                likeness(a[2], p), likeness(a[2], b[2])) for (a, b), e, p in zip(pairs, edited, prints)]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        columns = zip(*out) if out else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell a text's edited form from an unrelated text.

    The edited form has the last quarter of the characters replaced by the
    beginning of the next document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_next(texts).mapInArrow(_compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


def compare_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and their edited forms, with their likeness."""
    return compare_with_edits(read(spark, root, "documents"))
