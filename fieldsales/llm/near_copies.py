"""Near-duplicate documents by b-bit MinHash.

Each document becomes the set of its word shingles.  Bands of MinHash minima
put similar sets into shared buckets; the low bits of all minima, packed into a
few integers, estimate a pair's similarity by counting equal lanes and taking
out chance agreement.  Pairs that pass are confirmed on the full sets, so a
link is always exact.

Buckets are never expanded into all pairs.  Every member meets the bucket's
first document, which joins a group of copies in linear time.  Only members
that still belong to different groups meet each other, in blocks of bounded
size, so a document similar to a later member but not to the first is found
as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.llm.links import components
from fieldsales.llm.tables import read, saved, text_slices
from fieldsales.llm.words import Words, mix, sequence_hashes

LANES = 32           # two-bit minima in one integer
BLOCK = 1024         # members of a bucket that meet in one group
_LOW_BITS = 0x5555555555555555


@dataclass(frozen=True)
class NearCopyRules:
    """Shingle length, similarity for a link in percent, and sketch size.

    With 32 bands of 5 minima a pair at similarity 0.8 misses every bucket with
    probability 3e-6.  ``margin`` (in percent) is how far below the similarity
    a sketch's estimate may lie before the pair is dropped unconfirmed; 20 is
    over five standard deviations of the estimate.
    """

    words: int = 5
    similarity: int = 80
    bands: int = 32
    rows: int = 5
    margin: int = 20


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each row; a shorter text is one whole sequence."""
    hashes = words.hashes()
    runs = sequence_hashes(hashes, n)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= n:
            yield np.unique(runs[a:b - n + 1])
        elif b > a:
            yield sequence_hashes(hashes[a:b], b - a)
        else:
            yield np.zeros(0, np.uint64)


def _sketches(batches: Iterable[pa.RecordBatch], rules: NearCopyRules) -> Iterator[pa.RecordBatch]:
    size = rules.bands * rules.rows
    spread = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    seeds = mix(np.arange(size + 1, 2 * size + 1, dtype=np.uint64))[:rules.bands]
    shifts = np.arange(LANES, dtype=np.uint64) * np.uint64(2)
    for batch in text_slices(batches):
        out = []
        for i, s in zip(batch.column(0).to_pylist(), shingle_sets(Words(batch.column("text"), lower=True), rules.words)):
            if not len(s):
                out.append((i, 0, 0, 0, [], []))
                continue
            minima = np.full(size, 2**64 - 1, np.uint64)
            for k in range(0, len(s), 256):
                np.minimum(minima, (s[k:k + 256, None] * spread).min(axis=0), out=minima)
            bands = seeds.copy()
            for row in minima.reshape(rules.bands, rules.rows).T:
                bands = mix(bands ^ row)
            low = np.zeros(-(-size // LANES) * LANES, np.uint64)
            low[:size] = mix(minima) & np.uint64(3)
            packed = (low.reshape(-1, LANES) << shifts).sum(axis=1, dtype=np.uint64)
            keys = np.array([mix(s).sum(), mix(s ^ np.uint64(0x5DEECE66D)).sum()])
            out.append((i, len(s), *keys.view(np.int64).tolist(), bands.view(np.int64), packed.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 4 + (pa.list_(pa.int64()),) * 2)],
            ["id", "n", "k1", "k2", "bands", "sketch"])


def _sets(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = [s.view(np.int64) for s in shingle_sets(Words(batch.column("text"), lower=True), n)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def estimated_similarity(a: Column, b: Column, size: int) -> Column:
    """Similarity by the two-bit lanes of two sketches, less agreement by chance."""
    def unlike(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        return F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(_LOW_BITS)))

    differing = F.aggregate(F.zip_with(a, b, unlike), F.lit(0), lambda n, x: n + x)
    return (1 - differing / size - 0.25) / 0.75


def _links_in_block(members: pa.Table, similarity: int) -> pa.Table:
    """Links of the block's searching members to members of other groups, one for each such group."""
    ids, labels = members["id"].to_numpy(), members["label"].to_numpy()
    searching = members["searching"].to_numpy()
    sets = members["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    names, flat = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    mark, found = np.zeros(len(names), np.int32), []
    for i in np.flatnonzero(searching):
        own = flat[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[flat], starts)
        mark[own] = 0
        linked = (100 * common >= similarity * (sizes[i] + sizes - common)) & (labels != labels[i])
        for k in np.unique(labels[linked], return_index=True)[1]:
            found.append((ids[i], ids[linked][k]))
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_copy_groups(docs: DataFrame, rules: NearCopyRules = NearCopyRules()) -> DataFrame:
    """Group of each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    Words are compared with A-Z in lower case.  Two documents are linked when
    their shingle sets share at least the given similarity; a group is all that
    links reach, named by its smallest ``doc_id``.  Texts without words (or
    null) have no links.  Rows that repeat a ``doc_id`` each get a row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    size = rules.bands * rules.rows
    sketched = saved(texts.mapInArrow(partial(_sketches, rules=rules),
                                      "id long, n long, k1 long, k2 long, bands array<long>, sketch array<long>"),
                     "sketches")
    # Equal sets are one class from here on, under their smallest id.
    classes = saved(sketched.where("n > 0").groupBy("k1", "k2", "n").agg(
        F.min("id").alias("rep"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")
    rows = classes.select("rep", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("rep").alias("first"), F.count("*").alias("members")).where("members > 1")
    members = saved(rows.join(shared, "bucket"), "buckets")

    wanted = members.select(F.col("rep").alias("id")).distinct()
    sets = saved(texts.join(saved(wanted, "wanted"), "id", "left_semi")
                 .mapInArrow(partial(_sets, n=rules.words), "id long, shingles array<long>")
                 .where(F.size("shingles") > 0), "sets")

    sketch = classes.select("rep", "sketch")
    pairs = (members.where("rep <> first").select("first", "rep").distinct()
             .join(sketch, "rep").join(sketch.toDF("first", "other"), "first")
             .where(estimated_similarity(F.col("sketch"), F.col("other"), size) * 100
                    >= rules.similarity - rules.margin)
             .select("first", "rep"))
    common = F.size(F.array_intersect("x", "y"))
    direct = saved(pairs.join(sets.toDF("rep", "x"), "rep").join(sets.toDF("first", "y"), "first")
                   .where(common * 100 >= (F.size("x") + F.size("y") - common) * rules.similarity)
                   .select(F.col("rep").alias("a"), F.col("first").alias("b")), "direct")

    rest = _links_between_groups(members, components(direct), sets, rules)
    grouped = components(direct.union(rest))
    own = classes.select("k1", "k2", "n", "rep").join(grouped.withColumnRenamed("id", "rep"), "rep", "left")
    own = own.select("k1", "k2", "n", F.coalesce("component", "rep").alias("component"))
    return sketched.select("id", "n", "k1", "k2").join(own, ["k1", "k2", "n"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _links_between_groups(members: DataFrame, grouped: DataFrame, sets: DataFrame,
                          rules: NearCopyRules) -> DataFrame:
    """Exact links between members of one bucket that are in different groups so far.

    In each bucket the members outside its largest group search all others.
    Both sides are dealt into blocks, so no task holds more than two blocks.
    """
    labelled = members.where("members > 2").join(grouped.withColumnRenamed("id", "rep"), "rep", "left").select(
        "bucket", "rep", F.coalesce("component", "rep").alias("label"))
    counts = labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("bucket").agg(
        F.count("*").alias("labels"), F.max_by("label", "n").alias("largest"),
        F.sum("n").alias("n"), F.max("n").alias("most")).where("labels > 1")
    placed = labelled.join(mixed, "bucket").select(
        "bucket", F.col("rep").alias("id"), "label", (F.col("label") != F.col("largest")).alias("searching"),
        F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("int").alias("rows"),
        F.ceil(F.col("n") / BLOCK).cast("int").alias("columns"))

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    searching = placed.where("searching").select("*", own("rows").alias("i"), F.explode(
        F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"))
    searched = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"), own("columns").alias("j"))
    # A searching member may also be searched in its own block: one row then serves both.
    blocks = searching.union(searched.withColumn("searching", F.lit(False))).groupBy("bucket", "i", "j", "id", "label").agg(
        F.max("searching").alias("searching"))

    def search(block: pa.Table) -> pa.Table:
        return _links_in_block(block, rules.similarity)

    return blocks.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(search, "a long, b long")


def drop_near_copies(docs: DataFrame, rules: NearCopyRules = NearCopyRules()) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of its smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays.  Rows without an id stay.
    """
    groups = near_copy_groups(docs.where("doc_id is not null").select("doc_id", "text"), rules)
    first = saved(groups.where("doc_id = component_id").select("doc_id").distinct(), "firsts")
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_copy", F.row_number().over(order)).where("_copy = 1")
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copy group of every document, by four-word shingles at similarity 0.8."""
    groups = near_copy_groups(read(spark, root, "documents"), NearCopyRules(words=4))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
