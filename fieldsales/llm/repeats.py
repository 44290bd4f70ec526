"""Removal of word sequences that another document holds already.

Every window of 13 words that also starts in a document with a smaller id is
repeated text, and the words it covers go.  Sending every window of a corpus
across the network would cost more than the corpus, so windows are first
thinned by recompression: rounds name runs of equal symbols and chosen pairs of
neighbours, always from the symbols alone, so equal passages get equal symbols
away from their ends.  Each window is then represented by one of the symbols
that its own words fix.  Only windows whose symbol occurs in two documents can
be repeats; these are compared as whole windows, by 128-bit hashes.

Each task sends a key once (see ``exchange``), so a passage shared by a third of
all documents costs one entry per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.exchange import PACKED, listed, meet, pack, part_count, with_ids
from fieldsales.llm.tables import read, text_slices
from fieldsales.llm.words import Words, mix, sequence_hashes, span_hashes

_BEYOND = np.int64(1) << 60  # context that reaches past the end of the text


class Symbols:
    """Names of neighbouring word groups, with the words that fix each name.

    ``low:high`` is the context of a symbol: any text that holds these words
    has the same symbol there.  A context outside the text means that other
    surroundings could give another symbol.
    """

    def __init__(self, words: np.ndarray, row: np.ndarray):
        at = np.arange(len(words))
        self.name, self.low, self.high, self.row = words, at, at + 1, row

    def _around(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        same = self.row[:-1] == self.row[1:]
        before = np.concatenate([[-1], np.where(same, self.low[:-1], -1)])
        after = np.concatenate([np.where(same, self.high[1:], _BEYOND), [_BEYOND]])
        return same, before, after

    def name_runs(self) -> None:
        """Replace each run of one symbol; its neighbours show where it ends."""
        same, before, after = self._around()
        first = np.flatnonzero(np.concatenate([[True], ~(same & (self.name[:-1] == self.name[1:]))]))
        last = np.concatenate([first[1:], [len(self.name)]]) - 1
        length = (last - first + 1).astype(np.uint64)
        name = self.name[first]
        self.name = np.where(length > 1, mix(name + length * np.uint64(0x9E3779B97F4A7C15)), name)
        self.low, self.high, self.row = before[first], after[last], self.row[first]

    def name_pairs(self, seed: int) -> None:
        """Replace each left symbol followed by a right one; a name's hash gives its side."""
        same, before, after = self._around()
        right = (mix(self.name ^ np.uint64(seed)) & np.uint64(1)).astype(bool)
        head = np.concatenate([~right[:-1] & right[1:] & same, [False]])
        tail = np.concatenate([[False], head[:-1]])
        following = np.concatenate([self.name[1:], np.zeros(1, np.uint64)])
        name = np.where(head, mix(self.name * np.uint64(0xD6E8FEB86659FD93) + following), self.name)
        low = np.where(right & ~tail, before, self.low)
        high = np.where(~right, after, self.high)
        self.name, self.low, self.high, self.row = (x[~tail] for x in (name, low, high, self.row))


class Windows:
    """All windows of ``size`` words in the texts, and the symbol that represents each."""

    def __init__(self, texts: pa.Array, size: int):
        self.words = Words(texts)
        first = self.words.first
        self.row = np.repeat(np.arange(len(texts)), np.diff(first))
        self.hash = self.words.hashes()
        self.size, n = size, len(self.row)
        self.full = np.arange(n) <= first[self.row + 1] - size if n else np.zeros(0, bool)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window start, the key of its symbol and whether it has one."""
        n = len(self.row)
        key, has = np.zeros(n, np.uint64), np.zeros(n, bool)
        if not n:
            return key, has
        symbols = Symbols(self.hash, self.row)
        symbols.name_runs()
        symbols.name_pairs(0x243F6A8885A308D3)
        symbols.name_pairs(0x13198A2E03707344)
        first = self.words.first
        low = np.maximum(symbols.high - self.size, first[symbols.row])
        high = np.minimum(symbols.low, first[symbols.row + 1] - self.size)
        fixed = (low <= high) & (symbols.low >= 0)
        low, high = low[fixed], high[fixed]
        named = span_hashes(self.hash, symbols.low[fixed], symbols.high[fixed])
        # Of the symbols inside a window the one with the least key is written last.
        order = np.argsort(named)[::-1]
        count = (high - low + 1)[order]
        at = np.repeat(low[order] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        key[at], has[at] = np.repeat(named[order], count), True
        return key, has

    def hashes(self) -> np.ndarray:
        out = np.zeros(len(self.row), np.uint64)
        whole = sequence_hashes(self.hash, self.size)
        out[:len(whole)] = whole
        return out

    def checks(self) -> np.ndarray:
        out = np.zeros(len(self.row), np.uint64)
        whole = sequence_hashes(self.words.hashes(1), self.size)
        out[:len(whole)] = whole
        return out


def _symbols(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in with_ids(batches):
        windows = Windows(batch.column("text"), size)
        key, has = windows.keys()
        ids = batch.column("doc_id").to_numpy()[windows.row]
        yield pack(key[has], None, ids[has], parts, only_later=False)


def _candidates(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in with_ids(batches):
        windows = Windows(batch.column("text"), size)
        key, has = windows.keys()
        # A window in which no symbol is fixed is compared in any case.
        chosen = windows.full & (~has | listed(batch.column("found"), windows.row, key))
        ids = batch.column("doc_id").to_numpy()[windows.row]
        yield pack(windows.hashes()[chosen], windows.checks()[chosen], ids[chosen], parts, only_later=True)


def _cut(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        windows = Windows(batch.column("text"), size)
        words, n = windows.words, len(windows.row)
        repeated = windows.full & listed(batch.column("_repeated_keys"), windows.row, windows.hashes())
        change = np.zeros(n + size + 1, np.int64)
        change[:n] += repeated
        change[size:size + n] -= repeated
        gone = np.cumsum(change)[:n] > 0
        texts = batch.column("text").to_pylist()
        removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) * (np.diff(words.first) > 0)
        # Kept runs keep their own spacing and are joined by a line feed.
        edge = np.ones(n, bool)
        edge[1:] = (gone[1:] != gone[:-1]) | (windows.row[1:] != windows.row[:-1])
        for d in np.flatnonzero(removed):
            a, b = words.first[d], words.first[d + 1]
            runs = np.append(np.flatnonzero(edge[a:b]) + a, b)
            texts[d] = b"\n".join(words.data[words.start[x]:words.end[y - 1]].tobytes()
                                  for x, y in zip(runs[:-1], runs[1:]) if not gone[x]).decode()
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()), pa.array(np.diff(words.first)), pa.array(removed), *[
                batch.column(c) for c in batch.schema.names if c not in ("text", "_repeated_keys")]],
            ["text", "n_words", "n_removed", *[c for c in batch.schema.names if c not in ("text", "_repeated_keys")]])


def without_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and the columns ``n_words`` and ``n_removed``.

    A word goes if it lies in a window of ``size`` words whose sequence also
    starts in a row with a smaller ``doc_id``; windows are judged on the input.
    Untouched texts stay as they are, null included.  Rows without an id are
    neither cut nor compared.  Rows that repeat an id do not remove each
    other's text.  Other columns pass through; ``n_words`` and ``n_removed``
    replace columns of those names.
    """
    docs = docs.drop("n_words", "n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    # Both joins below deal the same two columns by doc_id, so Spark shuffles the texts once.
    texts = docs.select("doc_id", "text")
    parts = part_count(texts)
    shared = meet(texts.mapInArrow(partial(_symbols, size=size, parts=parts), PACKED), parts, only_later=False).select("doc_id", "found")
    repeated = meet(texts.join(shared, "doc_id", "left").mapInArrow(
        partial(_candidates, size=size, parts=parts), PACKED), parts, only_later=True).select(
        "doc_id", F.col("found").alias("_repeated_keys"))
    rest = [f for f in docs.schema.fields if f.name != "text"]
    schema = "text string, n_words long, n_removed long, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in rest)
    return docs.join(repeated, "doc_id", "left").mapInArrow(partial(_cut, size=size), schema).select(
        *[f"`{c}`" for c in docs.columns], "n_words", "n_removed")


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document, how many were repeats, and a digest of the kept ones."""
    cut = without_repeats(read(spark, root, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))
