"""Global numbering and prefix scans without funnelling rows into one task.

``Window.orderBy(...)`` with no partition moves every row to a single task.
Here the rows are range-partitioned by the sort key instead (Spark samples the
key, so even one hot key value is spread when the full key is unique), each
task numbers its own slice, and the small table of per-slice counts (one row
per slice, at most ``spark.sql.shuffle.partitions`` rows) supplies the offsets.

The tagged rows are stored in the shared checkpoint folder before the offsets
are computed: range bounds come from sampling, so a second evaluation could cut
the slices differently, and a stored table also survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.operators.components import checkpointed

_PART, _MID, _LOCAL = "_slice", "_mid", "_local"
_LOCAL_MASK = (1 << 33) - 1
# The most rows that one task should hold on average when it sorts or gathers a large table's.
ROWS_PER_TASK = 1_000_000


def parts_for(spark: SparkSession, rows: int) -> int:
    """How many partitions keep a task's memory small over ``rows`` rows.

    Spark merges the partitions of its own shuffles, but not those of a given number.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK + 1)


def _tag_sorted(df: DataFrame, order: list[Column], rows: int | None = None) -> DataFrame:
    """Sort globally and tag each row with its slice and position inside it."""
    ordered = df.orderBy(*order) if rows is None else (
        df.repartitionByRange(parts_for(df.sparkSession, rows), *order).sortWithinPartitions(*order))
    tagged = checkpointed(ordered
                          .withColumn(_PART, F.spark_partition_id())
                          .withColumn(_MID, F.monotonically_increasing_id()))
    return tagged.withColumn(_LOCAL, F.col(_MID).bitwiseAND(F.lit(_LOCAL_MASK)))


def _slice_offsets(tagged: DataFrame) -> DataFrame:
    """Rows before each slice: a running sum over at most one row per slice."""
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PART, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))


def with_row_number(df: DataFrame, order: list[Column], name: str = "row_rank",
                    partition_by: list[str] | None = None, rows: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (within ``partition_by`` groups if given).

    ``order`` must make the order total (end with a unique key) for the
    numbering to be reproducible.  A group holding a third of all rows is still
    numbered by many tasks.  With ``rows``, about the most rows that ``df`` has,
    the slices are cut so small that each sorts in little memory.
    """
    partition_by = list(partition_by or [])
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    tagged = _tag_sorted(df, keys, rows)
    if partition_by:
        numbered = _numbered_in_groups(tagged, partition_by, name)
    else:
        numbered = (tagged.join(F.broadcast(_slice_offsets(tagged)), _PART)
                    .withColumn(name, F.col("_offset") + F.col(_LOCAL) + F.lit(1)))
    return numbered.drop(_PART, _MID, _LOCAL, "_offset")


def _numbered_in_groups(tagged: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Sorted rows with ``name``: 1, 2, ... in each of ``groups``.

    A number is the row's position in its slice, moved by how many rows of the
    group earlier slices hold and by where the group starts in this one.  That
    is one row per slice and group in it, stored first: Spark then knows its
    size, and only sends it to all tasks, rather than shuffle every row to meet
    it, if it is small.
    """
    parts = tagged.groupBy(_PART, *groups).agg(F.min(_LOCAL).alias("_start"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    moves = checkpointed(parts.select(
        _PART, *groups, (F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_start") + F.lit(1)).alias("_move")))
    return (tagged.join(moves, [tagged[c].eqNullSafe(moves[c]) for c in (_PART, *groups)])
            .drop(*[moves[c] for c in (_PART, *groups)])
            .withColumn(name, F.col(_LOCAL) + F.col("_move")).drop("_move"))


def with_prior_max(df: DataFrame, order: list[Column], value: str, name: str, rows: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` over all rows strictly before, in ``order``.

    NULL values are ignored; the first row gets NULL.  With ``rows``, about the
    most rows that ``df`` has, each task sorts and scans a small slice.
    """
    tagged = _tag_sorted(df, list(order), rows)
    # Rows without a value are left out first: Spark sorts what it needs for the maximum of a struct.
    per_slice = tagged.where(F.col(value).isNotNull()).groupBy(_PART).agg(F.max(value).alias("_smax"))
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    before = tagged.select(_PART).distinct().join(per_slice, _PART, "left").select(
        _PART, F.max("_smax").over(w).alias("_before"))
    inner = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    if rows is not None:
        tagged = tagged.repartitionById(parts_for(df.sparkSession, rows), F.col(_PART))
    return (tagged.withColumn("_within", F.max(value).over(inner))
            .join(F.broadcast(before), _PART)
            .withColumn(name, F.greatest("_before", "_within"))
            .drop(_PART, _MID, _LOCAL, "_before", "_within"))


def with_prior_sum(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows strictly before, in ``order`` (0 for the first)."""
    tagged = _tag_sorted(df, list(order))
    per_slice = tagged.groupBy(_PART).agg(F.sum(value).alias("_sum"))
    before = per_slice.select(_PART, F.sum("_sum").over(
        Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inner = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn("_within", F.sum(value).over(inner))
            .join(F.broadcast(before), _PART)
            .withColumn(name, F.coalesce("_before", F.lit(0)) + F.coalesce("_within", F.lit(0)))
            .drop(_PART, _MID, _LOCAL, "_before", "_within"))


def with_prior_value(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of all rows strictly before, in ``order``."""
    tagged = _tag_sorted(df, list(order))
    # Only the last value of each slice reaches this window: at most one row per slice.
    per_slice = tagged.where(F.col(value).isNotNull()).groupBy(_PART).agg(F.max_by(value, _LOCAL).alias("_last"))
    before = tagged.select(_PART).distinct().join(per_slice, _PART, "left").select(_PART, F.last("_last", True).over(
        Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    inner = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn("_within", F.last(value, True).over(inner))
            .join(F.broadcast(before), _PART)
            .withColumn(name, F.coalesce("_within", "_before"))
            .drop(_PART, _MID, _LOCAL, "_before", "_within"))


def dense_ids(df: DataFrame, order: list[Column], base: Column | int, name: str) -> DataFrame:
    """Give each row ``base + k`` where k = 1, 2, ... is its rank in ``order``."""
    base_c = base if isinstance(base, Column) else F.lit(base)
    return (with_row_number(df, order, "_dense_rank")
            .withColumn(name, (base_c + F.col("_dense_rank")).cast("long"))
            .drop("_dense_rank"))
