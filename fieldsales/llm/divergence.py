"""How far the wording of each source departs from that of the other sources.

Splitting every word of a corpus into terms is slow, yet most pieces of text
between white space occur again and again.  So documents are first counted in
such chunks.  All counts of a chunk meet in one part of the key range, where it is
split into terms once; its counts then move on to the parts of its terms.

A term can reach a document through several chunks (``word``, ``Word,``) and
still counts as one document.  Counts therefore name their documents while a
group has fewer than the wanted number of them, and from there on only say that
there are enough.  A chunk that a third of all documents hold thus costs one
count for each group and slice of text.  Counts travel as packed arrays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.llm.tables import read, saved, text_pieces, text_slices
from fieldsales.llm.words import Words

TERM = re.compile(rb"[a-z\x80-\xFF]+")   # letters and all that is not ASCII, in UTF-8
SLICE_BYTES = 4 << 20
PART_BYTES = 16 << 20                     # text whose chunks meet in one part
DOCUMENT_BITS = 48                        # an owner is a group's number, then a document's, or 0 for enough documents
DOCUMENT = (1 << DOCUMENT_BITS) - 1
PACKED = "part int, names binary, sizes binary, owners binary, which binary, n binary"

# A count's share of its group in parts of a billion, with one more occurrence for each kept term; and the distance
# of two shares.  Decimals keep the product exact for any count.
SHARE = "1 + cast(1000000000 as decimal(10, 0)) * ({} + 1) div ({} + n_terms)"
GAP = "(p - q) * (p - q) div q"


def _sums(keys: np.ndarray, owners: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct pairs of key and owner with their sums, from sorted ones."""
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    starts = np.flatnonzero(new)
    return keys[starts], owners[starts], np.add.reduceat(n, starts) if len(n) else n


def _merged(keys: np.ndarray, owners: np.ndarray, n: np.ndarray, enough: int) -> tuple[np.ndarray, ...]:
    """Counts by key and owner; groups that have ``enough`` documents of a key no longer name them."""
    order = np.lexsort((owners, keys))
    keys, owners, n = _sums(keys[order], owners[order], n[order])
    group = owners >> DOCUMENT_BITS
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
    cell, starts = np.cumsum(new) - 1, np.flatnonzero(new)
    many = (np.bincount(cell, minlength=len(starts)) >= enough) | (owners[starts] & DOCUMENT == 0)
    return _sums(keys, np.where(many[cell], group << DOCUMENT_BITS, owners), n)


def _packed(names: list[bytes], hashes: np.ndarray, counts: tuple[np.ndarray, ...], parts: int) -> pa.RecordBatch:
    """Counts by part of the key range; ``names`` has the text of each of the sorted ``hashes``."""
    keys, owners, n = counts
    bounds = np.array([-(-(k << 32) // parts) for k in range(parts + 1)], np.uint64)
    edges = np.searchsorted(hashes >> np.uint64(32), bounds)
    sizes = np.diff(np.append(np.searchsorted(keys, hashes), len(keys)))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    rows = []
    for part in np.flatnonzero(np.diff(edges)):
        a, b = edges[part], edges[part + 1]
        inside = slice(ends[a], ends[b])
        distinct, which = np.unique(owners[inside], return_inverse=True)
        rows.append({"part": int(part), "names": b"\n".join(names[a:b]), "sizes": sizes[a:b].astype(np.uint32).tobytes(),
                     "owners": distinct.tobytes(), "which": which.astype(np.uint32).tobytes(), "n": n[inside].tobytes()})
    return pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), *[
        (c, pa.binary()) for c in ("names", "sizes", "owners", "which", "n")]]))


def _unpacked(entries: pa.Table, enough: int) -> tuple[list[bytes], np.ndarray, tuple[np.ndarray, ...]]:
    """The texts and hashes of a part, and the counts of all tasks merged."""
    names, hashes, keys, owners, n = [], [], [], [], []
    for row in entries.to_pylist():
        own = Words(pa.array([row["names"]], pa.binary()).cast(pa.string())).hashes()
        names += row["names"].split(b"\n")
        hashes.append(own)
        keys.append(np.repeat(own, np.frombuffer(row["sizes"], np.uint32)))
        owners.append(np.frombuffer(row["owners"], np.int64)[np.frombuffer(row["which"], np.uint32)])
        n.append(np.frombuffer(row["n"], np.int64))
    distinct, example = np.unique(np.concatenate(hashes), return_index=True)
    return [names[i] for i in example], distinct, _merged(*map(np.concatenate, (keys, owners, n)), enough)


def _count_chunks(batches: Iterable[pa.RecordBatch], parts: int, enough: int) -> Iterator[pa.RecordBatch]:
    document = (TaskContext.get().partitionId() << 26) + 1
    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        owners = (batch.column("group").to_numpy() << DOCUMENT_BITS) + document + np.arange(len(batch))
        document += len(batch)
        texts = batch.column("text")
        for part in [texts] if len(batch) > 1 else (pa.array([p], pa.binary()).cast(pa.string())
                                                    for p in text_pieces(texts[0].as_buffer().to_pybytes(), SLICE_BYTES)):
            words = Words(part)
            keys = words.hashes()
            hashes, example = np.unique(keys, return_index=True)
            data = words.data.tobytes()
            names = [data[a:b] for a, b in zip(words.start[example].tolist(), words.end[example].tolist())]
            counts = _merged(keys, np.repeat(owners, np.diff(words.first)), np.ones(len(keys), np.int64), enough)
            yield _packed(names, hashes, counts, parts)


def _split_chunks(entries: pa.Table, parts: int, enough: int) -> pa.Table:
    """Split each chunk of a part once and pass its counts on to its terms."""
    chunks, hashes, (keys, owners, n) = _unpacked(entries, enough)
    found = [TERM.findall(chunk.lower()) for chunk in chunks]
    flat = [term for terms in found for term in terms]
    if not flat:
        return pa.Table.from_batches([_packed([], hashes[:0], (keys[:0], owners[:0], n[:0]), parts)])
    terms = Words(pa.array([b"\n".join(flat)], pa.binary()).cast(pa.string())).hashes()
    length = np.fromiter(map(len, found), np.int64, len(found))
    start, chunk = np.cumsum(length) - length, np.searchsorted(hashes, keys)
    copies = length[chunk]
    at = np.repeat(start[chunk] - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
    distinct, example = np.unique(terms, return_index=True)
    counts = _merged(terms[at], np.repeat(owners, copies), np.repeat(n, copies), enough)
    return pa.Table.from_batches([_packed([flat[i] for i in example], distinct, counts, parts)])


def _total_terms(entries: pa.Table, groups: list[tuple[str, str]], enough: int) -> pa.Table:
    """One row for each term and language with ``enough`` documents: its occurrences by source."""
    names, hashes, (keys, owners, n) = _unpacked(entries, enough)
    group, named = owners >> DOCUMENT_BITS, owners & DOCUMENT > 0
    langs, lang_of = np.unique([lang for lang, _ in groups], return_inverse=True)
    row = np.searchsorted(hashes, keys) * len(langs) + lang_of[group]
    rows, row = np.unique(row, return_inverse=True)
    kept = np.bincount(row, np.where(named, 1, enough), len(rows)) >= enough
    # Counts of single documents in a kept language still belong to one group.
    keys, group, n = _sums(*(x[kept[row]] for x in (row, group, n)))
    starts = np.searchsorted(keys, np.flatnonzero(kept))
    return pa.table({
        "lang": pa.array([str(langs[k]) for k in rows[kept] % len(langs)], pa.string()),
        "term": pa.array([names[k] for k in rows[kept] // len(langs)], pa.binary()).cast(pa.string()),
        "total": pa.array(np.add.reduceat(n, starts) if len(n) else n),
        "n": pa.MapArray.from_arrays(pa.array(np.append(starts, len(n)), pa.int32()),
                                     pa.array([groups[k][1] for k in group], pa.string()), pa.array(n))})


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of a ``lang``: ``total`` occurrences, and ``n`` of them by ``source``."""
    groups = sorted(map(tuple, docs.select("lang", "source").distinct().collect()))
    if len(groups) >= 1 << (63 - DOCUMENT_BITS):
        raise ValueError(f"{len(groups)} sources are too many to compare each with each")
    numbered = docs.select("text", F.struct("lang", "source").alias("named")).join(F.broadcast(
        docs.sparkSession.createDataFrame([(g, k) for k, g in enumerate(groups)], "named struct<lang: string, source: string>, group long")),
        "named").select("group", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)

    def split(entries: pa.Table) -> pa.Table:
        return _split_chunks(entries, parts, min_docs)

    def total(entries: pa.Table) -> pa.Table:
        return _total_terms(entries, groups, min_docs)

    return (numbered.mapInArrow(partial(_count_chunks, parts=parts, enough=min_docs), PACKED)
            .groupBy("part").applyInArrow(split, PACKED)
            .groupBy("part").applyInArrow(total, "lang string, term string, total long, n map<string, long>"))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Ranked distances between the sources of each language, and each source's most telling terms.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower
    case; each language keeps those in at least ``min_docs`` of its documents.
    A group's share of a term is ``p``, that of another source or of the whole
    language ``q``, both in parts of a billion after adding one occurrence for
    each kept term.  ``value`` is ``(p - q) ** 2 / q``, rounded down:

    * part ``pair``: summed over all kept terms, for each other source (``item``);
    * part ``term``: for the ``top_terms`` terms that a source has more of than its language.

    Equal values are ranked by ``item``.  A null text, language or source counts
    as empty, each repeated row as a document of its own.  A language without
    kept terms still has its pairs, with value 0.  Sources are taken to be few:
    the result holds a row for each pair of them.
    """
    docs = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                         for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    by_term = saved(common_terms(docs, min_docs), "terms")
    used = by_term.select("lang", F.explode("n").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0, ["total"])
    kept = by_term.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_total"))
    langs = saved(sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
                  .join(kept, "lang", "left"), "languages")
    # The shares of a term in all sources of its language, in the order of ``sources``.
    shares = by_term.join(langs, "lang").select(
        "lang", "term", "n", "sources", F.expr(SHARE.format("total", "lang_total")).alias("q"),
        F.expr(f"transform(sources, s -> {SHARE.format('coalesce(try_element_at(n, s.source), 0)', 's.total')})").alias("p"))
    gaps = (shares.select("lang", F.posexplode("p").alias("i", "p"), F.col("p").alias("others"))
            .select("lang", "i", "p", F.posexplode("others").alias("j", "q")).where("i <> j")
            .groupBy("lang", "i", "j").agg(F.sum(F.expr(GAP)).alias("value")))
    names = F.transform("sources", lambda s: s["source"])
    pairs = (langs.select("lang", names.alias("names"), F.posexplode(names).alias("i", "source"))
             .select("lang", "i", "source", F.posexplode("names").alias("j", "item")).where("i <> j")
             .join(gaps, ["lang", "i", "j"], "left").fillna(0, ["value"]))
    terms = (shares.select("lang", "n", "sources", "q", F.col("term").alias("item"), F.posexplode("p").alias("i", "p"))
             .select("lang", "n", "item", "p", "q", F.col("sources")[F.col("i")]["source"].alias("source"))
             .where("p > q and try_element_at(n, source) > 0").withColumn("value", F.expr(GAP)))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").union(ranked(terms, "term").where(F.col("rank") <= top_terms))


def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the documents' sources in each language, and their most telling terms."""
    return source_divergence(read(spark, root, "documents"))
