"""Packing tokenised documents into training sequences of one length.

Documents stay in the order in which they are read, one after another, and are
cut into windows.  A cut costs nothing between documents, a little at the end
of a sentence and more inside one; padding costs one for each token.  Dynamic
programming finds the cheapest cuts: the best window that ends at a cut starts
at the least cost within reach, which a monotone queue keeps at its head.

Each task packs the documents it reads, so nothing is shuffled, and only the
last sequence of a task can be left partly empty.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.tables import read, text_slices
from fieldsales.llm.tokens import word_encoder

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingRules:
    """Sequence length, the id that closes a document, and the costs of cuts in tokens of padding.

    Inside long sentences a cut is considered every ``stride`` tokens.
    ``stretch`` is how many tokens are planned at once.
    """

    length: int = 4096
    end_id: int = 2
    sentence_cut: float = 8.0
    word_cut: float = 48.0
    stride: int = 64
    stretch: int = 1 << 20


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The cheapest cuts of a stretch: increasing values of ``places``, its last one included.

    ``places`` are the allowed cuts, at most ``length`` apart, after the start at 0.
    """
    best, back = [0.0], [0]
    at = [0, *places.tolist()]
    queue = deque([(0.0, 0)])   # (cost of a cut plus its place, index), costs rising
    for i, (here, cost) in enumerate(zip(at[1:], costs.tolist()), 1):
        while at[queue[0][1]] < here - length:
            queue.popleft()
        least, start = queue[0]
        total = least + length - here + cost
        best.append(total)
        back.append(start)
        total += here
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = back[i]
    return cuts[::-1]


class _Stretch:
    """Documents, or their rest, that wait to be cut."""

    def __init__(self, rules: PackingRules, sentence_end: np.ndarray, first_sequence: int):
        self.rules, self.sentence_end, self.sequence = rules, sentence_end, first_sequence
        self.documents: list[tuple] = []   # id, ids left, start of these in the document, its tokens
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, ids, 0, len(ids)))
        self.tokens += len(ids)

    def cut(self, last: bool) -> pa.RecordBatch:
        """Pieces of all sequences but the last one, which waits for more unless ``last``."""
        rules = self.rules
        ids = np.concatenate([d[1] for d in self.documents])
        ends = np.cumsum([len(d[1]) for d in self.documents])
        cost = np.full(len(ids) + 1, np.inf)
        cost[rules.stride::rules.stride] = rules.word_cut
        cost[1:][self.sentence_end[ids]] = rules.sentence_cut
        cost[ends] = 0.0
        places = np.flatnonzero(cost < np.inf)
        places = places[places > 0]
        cuts = choose_cuts(places, cost[places], rules.length)
        if not last:
            cuts.pop()
        done = cuts[-1] if cuts else 0
        # A piece ends at a cut or at the end of a document.
        bounds = np.union1d(np.concatenate([[0], cuts]), ends[ends < done]).astype(np.int64)
        low, high = bounds[:-1], bounds[1:]
        document = np.searchsorted(ends, low, side="right")
        starts = ends - [len(d[1]) for d in self.documents]
        sequence = np.searchsorted(cuts, low, side="right") if cuts else np.zeros(0, np.int64)
        opens = np.concatenate([[0], cuts]).astype(np.int64)[sequence]
        before, tokens = (np.array([d[k] for d in self.documents], np.int64) for k in (2, 3))
        raw = ids.astype("<u4").tobytes()
        pieces = pa.RecordBatch.from_arrays([
            pa.array([self.documents[d][0] for d in document], pa.int64()),
            pa.array(before[document] + low - starts[document]), pa.array(high - low), pa.array(tokens[document]),
            pa.array(self.sequence + sequence), pa.array(low - opens),
            pa.array([raw[4 * a:4 * b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += len(cuts)
        rest = int(np.searchsorted(ends, done, side="right"))
        waiting = self.documents[rest:]
        if waiting:
            doc_id, left, start, total = waiting[0]
            used = done - int(starts[rest])
            waiting[0] = (doc_id, left[used:], start + used, total)
        self.documents, self.tokens = waiting, len(ids) - done
        return pieces


def _pieces(batches: Iterable[pa.RecordBatch], tokenizer: str, rules: PackingRules) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer)
    stretch = _Stretch(rules, encoder.sentence_end, TaskContext.get().partitionId() << 40)
    for batch in text_slices(batches):
        ids, first = encoder.encode(batch.column("text"))
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:]):
            stretch.add(doc_id, np.append(ids[a:b], np.uint32(rules.end_id)))
            if stretch.tokens >= rules.stretch:
                yield stretch.cut(last=False)
    if stretch.documents:
        yield stretch.cut(last=True)


def pack(docs: DataFrame, tokenizer: str | None = None, rules: PackingRules = PackingRules()) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) in the sequences that hold them.

    Each token of a document lies in exactly one piece.  A piece has its place
    in the document (``start``) and in its sequence (``offset``), and its token
    ``ids`` as little-endian unsigned 32-bit integers.  ``tokenizer`` is the
    path of a tokenizer file on the driver, by default the one for words in
    the folder ``TOKENIZER_DIR``.  A null or empty text is only its closing
    id.  Rows that repeat an id are packed as documents of their own.
    """
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_pieces, tokenizer=path.read_text(encoding="utf-8"), rules=rules), PIECES)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    return pack(read(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
