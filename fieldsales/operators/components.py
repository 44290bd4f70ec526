"""Connected components: which rows belong together when links carry on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.session import scratch_path


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    It is written as a table and read back, so that Spark knows its true size.
    The estimates of a plan checkpoint are those of the plan before it; in a
    loop of joins they would grow beyond all bounds.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id``, ``component``.

    ``links`` holds ids in columns ``a`` and ``b``; direction and repeats do not
    matter.  Each round hangs every id below the smallest of its neighbours,
    first over its larger neighbours and then over its smaller ones, so long
    chains halve and all groups shrink to stars.  No group is ever gathered:
    minima are aggregated, then joined back.  ``keep`` stores each round's links.
    """
    stars = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct())
    state = _state(stars)
    while True:
        both = stars.union(stars.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(small, "a")
        below = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = keep(small.select("a", F.col("m").alias("b")).union(below).distinct())
        before, state = state, _state(stars)
        if state == before:
            roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
