"""Balanced shards that keep linked documents together.

Documents with the same text are linked.  Label propagation lets each group
gather in the shard that holds most of it, as far as that shard has room; full
shards turn groups away to the next best.  Documents without links then fill
the shards to equal counts.  Everything runs in DataFrame operations; only the
counts of the shards reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.llm.tables import read, saved

SLICES = 4096   # numbered independently within each shard


def _numbered(rows: DataFrame, group: str, order: Column) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 in each ``group``.

    Rows fall into slices by hash; a slice starts where the ones before it end.
    """
    sliced = rows.withColumn("_slice", F.pmod(order, F.lit(SLICES)))
    sizes = sliced.groupBy(group, "_slice").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # Groups are shards, so there are at most shards x SLICES starts.
    within = Window.partitionBy(group, "_slice").orderBy(order, *[c for c in rows.columns if c != group])
    return sliced.join(F.broadcast(starts), [group, "_slice"]).withColumn(
        "number", F.col("_start") + F.row_number().over(within) - 1).drop("_slice", "_start")


def _by_shard(values: list[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in values])


def _loads(linked: DataFrame, shards: int) -> list[int]:
    held = dict(linked.groupBy("shard").count().collect())
    return [held.get(s, 0) for s in range(shards)]


def propagate(linked: DataFrame, capacities: list[int], rounds: int) -> DataFrame:
    """Move ``linked`` rows (``link``, ``shard`` and others) towards their groups.

    In each round a group chooses, among the shards with room, the one where
    most of it stands.  A shard accepts as many rows as it has room for: whole
    groups by a hash of the group, single rows where a group is larger than
    the room.  Rounds end early when no row wants to move.
    """
    for turn in range(rounds):
        loads = _loads(linked, len(capacities))
        room = [max(0, c - n) for c, n in zip(capacities, loads)]
        held = linked.groupBy("link", "shard").agg(F.count("*").alias("here"))
        free = F.get(_by_shard(room), F.col("shard"))
        best = held.groupBy("link").agg(
            F.max(F.struct((free > 0).alias("open"), "here", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("best"),
            F.sum("here").alias("members"))
        # A very large group meets its target shard by shard, never all at one key.
        targets = held.select("link", "shard").join(best.select("link", "members", F.col("best.shard").alias("target")), "link")
        wanted = linked.join(targets, ["link", "shard"])
        moving = F.col("target") != F.col("shard")
        demand = dict(wanted.where(moving).groupBy("target").count().collect())
        if not demand:
            return linked
        accepted = _by_shard([2**20 * min(1.0, r / demand[s]) if s in demand else 0 for s, r in enumerate(room)])
        share, free = F.get(accepted, F.col("target")), F.get(_by_shard(room), F.col("target"))
        chance = F.when(F.col("members") > free, F.xxhash64("doc_id", F.lit(turn))).otherwise(F.xxhash64("link", F.lit(turn)))
        moves = moving & (F.pmod(chance, F.lit(2**20)) < share)
        linked = saved(wanted.withColumn("shard", F.when(moves, F.col("target")).otherwise(F.col("shard")))
                       .select(linked.columns), "linked")
    return linked


def assign_shards(docs: DataFrame, shards: int = 16, rounds: int = 6) -> DataFrame:
    """Shard and place of each row of ``docs`` (``doc_id``, ``text``).

    Counts of the shards differ by one at most.  ``slot`` numbers a shard's
    rows from 0 without gaps.  ``size`` is the text's UTF-8 bytes plus one and
    ``text_crc32`` its checksum; a null text counts as empty there and has no
    links.  Rows that repeat an id are rows of their own.
    """
    text = F.coalesce("text", F.lit(""))
    nodes = saved(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(F.col("text").cast("binary")).alias("link")), "nodes")
    total = nodes.count()
    capacities = [total // shards + (s < total % shards) for s in range(shards)]
    started = nodes.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    groups = started.where("link is not null").groupBy("link", "shard").count().withColumn(
        "members", F.sum("count").over(Window.partitionBy("link"))).where("members > 1").select("link", "shard")
    groups = saved(groups, "groups")
    linked = saved(started.join(groups, ["link", "shard"], "left_semi").select(*nodes.columns, "shard"), "linked")
    linked = propagate(linked, capacities, rounds)

    seats = saved(_numbered(linked, "shard", F.xxhash64("doc_id")), "seats")
    full = F.get(_by_shard(capacities), F.col("shard"))
    stay = seats.where(F.col("number") < full).withColumnRenamed("number", "slot")
    rest = seats.where(F.col("number") >= full).drop("number", "shard").unionByName(
        started.join(groups, ["link", "shard"], "left_anti").drop("shard"))
    # The remaining rows are numbered once and take the free places shard by shard.
    taken = [min(n, c) for n, c in zip(_loads(linked, shards), capacities)]
    ends = [sum(c - t for c, t in zip(capacities[:s + 1], taken[:s + 1])) for s in range(shards)]
    numbered = _numbered(rest.withColumn("shard", F.lit(0)), "shard", F.xxhash64("doc_id"))
    shard = F.size(F.filter(_by_shard(ends), lambda end: end <= F.col("number"))).cast("int")
    begins = [e - (c - t) for e, c, t in zip(ends, capacities, taken)]
    filled = numbered.withColumn("shard", shard).withColumn(
        "slot", F.col("number") - F.get(_by_shard(begins), F.col("shard")) + F.get(_by_shard(taken), F.col("shard")))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return stay.select(columns).union(filled.select(columns))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal counts, equal texts together where they fit."""
    return assign_shards(read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
