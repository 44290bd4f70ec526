"""Mixing sources to target weights by Poisson replication.

A source's rate is how often its average document should occur in the mixture.
Each document draws its number of copies from the Poisson distribution with
that mean, by inverting the distribution at a number hashed from its id and a
seed, so any machine draws the same copies again.  The copies are then dealt
out and ordered by hashes, which shuffles the whole mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.tables import read, saved

PIECE = 16.0   # larger means are drawn as sums of independent pieces of at most this mean
STEPS = 100    # beyond this count a piece's remaining probability is below 1e-40


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                 temper: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Mean copies per document of each ``source``, in the column ``rate``.

    Sizes are UTF-8 bytes of text plus one per row.  ``weights`` names the
    sources to mix and their shares of the result; without it each source's
    share is its size to the power ``temper``, which lifts small sources.  The
    mixture holds ``epochs`` times the input's bytes.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(float(temper)))
    else:
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]) \
            if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(F.when(F.col("source").isNotNull(), known[F.col("source")]), F.lit(0.0))
    weighted = sizes.withColumn("weight", weight)
    total, weights_sum = weighted.agg(F.sum("size"), F.sum("weight")).first()
    if not weights_sum:
        return weighted.select("source", F.lit(0.0).alias("rate"))
    return weighted.select("source", (F.col("weight") * (total * epochs / weights_sum) / F.col("size")).alias("rate"))


def _distribution(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, ... for one mean."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda state: state["sums"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temper: float = 0.5,
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` repeated to the sources' rates and shuffled; ``copy_number`` counts from 1.

    A null ``source`` is a source of its own (with ``weights`` it is left out,
    as is any source they do not name).  Rows that repeat an id draw the same
    number of copies.  A column ``copy_number`` of the input is replaced.
    """
    docs = docs.drop("copy_number")
    rates = source_rates(docs, weights, temper, epochs)
    pieces = F.greatest(F.ceil(F.col("rate") / PIECE), F.lit(1)).cast("int")
    table = saved(rates.withColumn("_pieces", pieces)
                  .withColumn("_sums", _distribution(F.col("rate") / F.col("_pieces")))
                  .select(F.col("source").alias("_source"), "_pieces", "_sums"), "rates")

    def drawn(piece: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", piece), 11) * F.lit(2.0 ** -53)
        return F.element_at(F.transform(F.array(uniform), lambda u: F.size(F.filter("_sums", lambda c: c <= u))), 1)

    copies = F.aggregate(F.transform(F.sequence(F.lit(1), F.col("_pieces")), drawn), F.lit(0), lambda n, x: n + x)
    repeated = (docs.join(table, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", copies)
                .where("_copies > 0").select(*[f"`{c}`" for c in docs.columns], F.explode(
                    F.sequence(F.lit(1), F.col("_copies"))).alias("copy_number")))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy_number", "source")
    return (repeated.withColumn("_place", place).repartition("_place")
            .sortWithinPartitions(F.xxhash64("_place"), "copy_number").drop("_place"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated and shuffled so that small sources gain weight."""
    return mix_sources(read(spark, root, "documents"))
