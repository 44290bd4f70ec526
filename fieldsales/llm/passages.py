"""Long passages that several documents share, by sparse suffix sorting.

A full suffix array would hold every word position of the corpus.  Here only
the suffixes that start at minimisers stay: of the places in the first part of
a passage, the one whose next words have the least hash.  The choice depends on
the passage alone, so all its copies keep the same suffix, about one word in
nine has one, and no passage is without.

1. Suffixes are sorted by a fingerprint of their first words.  Neighbours that
   begin alike are matches.
2. Matches are extended to the left and the right as far as a passage around
   the suffix can reach.  Inside long copies this settles all passages at once.
3. Where the surroundings differ, near the ends of a copy, or where no earlier
   document has all of them, the match is extended by part of the way: each
   passage that holds the suffix is compared.

A suffix is compared by equality alone, so fingerprints take the place of the
words, and a passage in a third of all documents costs one entry per task (see
``exchange``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.exchange import PACKED, listed, meet, pack, part_count, with_ids
from fieldsales.llm.tables import read
from fieldsales.llm.words import Words, mix, sequence_hashes, span_hashes

GRAM = 8    # words whose hash decides between places


def _covered(low: np.ndarray, high: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a span ``low:high``."""
    return np.cumsum(np.bincount(low, minlength=n + 1) - np.bincount(high, minlength=n + 1))[:n] > 0


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the first least value of the next ``width`` stands; shorter by ``width - 1``."""
    best, seen = np.arange(len(values)), 1
    while seen < width:
        step = min(seen, width - seen)
        here, there = best[:-step], best[step:]
        best, seen = np.where(values[there] < values[here], there, here), seen + step
    return best


class Suffixes:
    """The suffixes that stay of a batch of texts, and the passages that each stands for.

    ``at`` has the word where each suffix starts, ``full`` the start of each
    passage of ``size`` words, and ``of`` the place in ``at`` of its suffix.
    """

    def __init__(self, batch: pa.RecordBatch, size: int):
        self.batch, self.size, self.reach = batch, size, size // 3
        self.words = Words(batch.column("text"))
        first = self.words.first
        self.row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        self.ids = batch.column("doc_id").to_numpy()[self.row]
        self.hash = self.words.hashes()
        self.full = np.flatnonzero(np.arange(len(self.row)) <= first[self.row + 1] - size)
        grams = np.zeros(len(self.hash) + self.reach, np.uint64)
        own = sequence_hashes(self.hash, GRAM)
        grams[:len(own)] = own
        # The chosen place never moves back from one passage to the next, so equal choices stand together.
        chosen = _least(grams, self.reach + 1)[self.full]
        new = np.diff(chosen, prepend=-1) > 0
        self.at, self.of = chosen[new], np.cumsum(new) - 1

    def hashes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return span_hashes(self.hash, low, high)

    def packed(self, low: np.ndarray, high: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
        """The word sequences ``low:high`` for comparison with other documents, by 128 bits."""
        return pack(self.hashes(low, high), span_hashes(self.words.hashes(1), low, high), ids, parts, only_later=False)

    @cached_property
    def beginnings(self) -> np.ndarray:
        """Fingerprint of the words that every passage of a suffix has from its start on."""
        return self.hashes(self.at, self.at + self.size - self.reach)

    @cached_property
    def matched(self) -> np.ndarray:
        """Whether another document has a suffix that begins alike."""
        return listed(self.batch.column("begun"), self.row[self.at], self.beginnings)

    @cached_property
    def surroundings(self) -> tuple[np.ndarray, np.ndarray]:
        """All words that passages of a matched suffix can reach, where the text has them."""
        at, first = self.at[self.matched], self.words.first
        low, high = at - self.reach, at + self.size
        inside = (low >= first[self.row[at]]) & (high <= first[self.row[at] + 1])
        return low[inside], high[inside]

    @cached_property
    def _surrounding_hashes(self) -> np.ndarray:
        return self.hashes(*self.surroundings)

    def extended(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """The surroundings that ``column`` lists."""
        low, high = self.surroundings
        known = listed(self.batch.column(column), self.row[low], self._surrounding_hashes)
        return low[known], high[known]

    def within(self, column: str) -> np.ndarray:
        """For each word, whether the passage from there on lies in surroundings that ``column`` lists."""
        low, high = self.extended(column)
        return _covered(low, high - self.size + 1, len(self.row))

    def unsettled(self) -> np.ndarray:
        """Passages of matched suffixes that lie in no surroundings of an earlier document."""
        return self.full[self.matched[self.of] & ~self.within("all_later")[self.full]]


def _sort_suffixes(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in with_ids(batches):
        suffixes = Suffixes(batch, size)
        yield pack(suffixes.beginnings, None, suffixes.ids[suffixes.at], parts, only_later=False)


def _extend_fully(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in with_ids(batches):
        suffixes = Suffixes(batch, size)
        low, high = suffixes.surroundings
        yield suffixes.packed(low, high, suffixes.ids[low], parts)


def _extend_partly(batches: Iterable[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in with_ids(batches):
        suffixes = Suffixes(batch, size)
        start = suffixes.unsettled()
        # A later document whose passage is settled sends none.  Another row of this id may need it: the next id
        # stands in for that document.
        repeated = np.asarray(batch.column("repeated").is_valid())[suffixes.row[start]]
        also = start[repeated & suffixes.within("all_found")[start]]
        ids = np.concatenate([suffixes.ids[start], suffixes.ids[also] + 1])
        start = np.concatenate([start, also])
        yield suffixes.packed(start, start + size, ids, parts)


def _spans(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in with_ids(batches):
        suffixes = Suffixes(batch, size)
        row, first, n = suffixes.row, suffixes.words.first, len(suffixes.row)
        start = suffixes.unsettled()
        whole = suffixes.hashes(start, start + size)
        # A text can repeat a passage outside the surroundings that settle it.
        own = whole ^ mix(row[start].astype(np.uint64))
        again = np.isin(own, own[suffixes.within("all_found")[start]])

        def held(extended: str, alone: np.ndarray) -> np.ndarray:
            return _covered(*suffixes.extended(extended), n) | _covered(start[alone], start[alone] + size, n)

        shared = held("all_found", again | listed(batch.column("found"), row[start], whole))
        later = held("all_later", listed(batch.column("later"), row[start], whole))
        edge = np.ones(n + 1, bool)
        edge[1:-1] = (shared[1:] != shared[:-1]) | (row[1:] != row[:-1])
        bounds = np.flatnonzero(edge) if n else np.zeros(1, np.int64)
        low, high = bounds[:-1], bounds[1:]
        low, high = low[shared[low]], high[shared[low]]
        counted = np.concatenate([[0], np.cumsum(later)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(suffixes.ids[low]), pa.array(low - first[row[low]]), pa.array(high - low),
             pa.array(counted[high] - counted[low])],
            ["doc_id", "start_word", "n_words", "n_later_words"])


def shared_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Passages of ``size`` words or more that stand in another document too.

    One row for each longest stretch of such words: ``doc_id``, ``start_word``
    (words before it), ``n_words`` and ``n_later_words``, the words that a
    document with a smaller id holds already, which may be cut without losing
    the passage.  Rows without an id or with fewer words have no passages; rows
    that repeat an id are one document and share nothing with each other.
    ``size`` is at least 11, so that a suffix's first words cover its minimiser.
    """
    if size - size // 3 < GRAM:
        raise ValueError(f"passages of {size} words are too short for minimisers of {GRAM} words")
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    parts = part_count(texts)

    def compared(known: DataFrame, step) -> DataFrame:
        return meet(known.mapInArrow(partial(step, size=size, parts=parts), PACKED), parts, only_later=False)

    # Every step deals the same columns by doc_id, so Spark shuffles texts and earlier matches once.
    begun = compared(texts, _sort_suffixes).selectExpr("doc_id", "found begun")
    matched = texts.join(begun, "doc_id")
    extended = compared(matched, _extend_fully).selectExpr("doc_id", "found all_found", "later all_later")
    repeated = texts.groupBy("doc_id").agg(F.count("*").alias("repeated")).where("repeated > 1")
    matched = matched.join(extended, "doc_id", "left").join(repeated, "doc_id", "left")
    return matched.join(compared(matched, _extend_partly), "doc_id", "left").mapInArrow(
        partial(_spans, size=size), "doc_id long, start_word long, n_words long, n_later_words long")


def find_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return shared_passages(read(spark, root, "documents"))
