"""Locking accounts after failed logins in a row, while attempts arrive as a stream.

Every attempt depends on those before it, so each account carries a state: its
failures in a row and its present lock.  A batch sorts the attempts by account
and time and passes them through the states one by one, without holding an
account's attempts in memory.  States, attempts and locks of a batch go to
folders named by it; a batch that runs again after a failure replaces its own.

An attempt that arrives after later ones of its account makes the whole account
be followed anew, so the locks never depend on how attempts came in batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.functions.columns import event_time, wall_clock_of
from fieldsales.session import scratch_path
from fieldsales.sources.tables import Tables, folder_numbers, table_path
from fieldsales.streaming.jobs import read_stream, run_to_end, write_batch

LOCK_FAILURES = 5
LOCK_HOURS = 24

# ``at`` is a time in microseconds.  A state has the ``last`` attempt that it includes, and ``since``, the batch from
# which the account's locks count.
ATTEMPT = "user_id long, attempt_id long, at long, ok boolean"
STEP = "user_id long, attempt_id long, at long, refused long, failures int, last_at long, last_id long, since long"


def _follow(batches: Iterable[pa.RecordBatch], failures_to_lock: int, micros: int) -> Iterator[pa.RecordBatch]:
    """Pass sorted attempts through their accounts' states; returns locks with new refusals, and the new states."""
    names = ["user_id", "attempt_id", "at", "refused", "failures", "last_at", "last_id", "since"]
    types = [pa.int64()] * 4 + [pa.int32()] + [pa.int64()] * 3
    user, out = None, []

    def close() -> None:
        if lock:
            out.append((user, *lock, refused, None, None, None, None))
        out.append((user, *(lock or (None, None)), None, failures, *last, since))

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("user_id", "is_state", "attempt_id", "at", "ok", "failures",
                                                               "last_at", "last_id", "since"))):
            if row[0] != user:
                if user is not None:
                    close()
                user, lock, refused, failures, last, since = row[0], None, 0, 0, (None, None), 0
            _, is_state, attempt, at, ok, *state = row
            if is_state:
                lock = None if attempt is None else (attempt, at)
                failures, last, since = state[0], tuple(state[1:3]), state[3]
                continue
            last = (at, attempt)
            if lock and at < lock[1] + micros:
                refused += 1
                continue
            if lock:
                out.append((user, *lock, refused, None, None, None, None))
                lock, refused, failures = None, 0, 0
            failures = 0 if ok else failures + 1
            if failures == failures_to_lock:
                lock, failures = (attempt, at), 0
        if len(out) > 100_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out.clear()
    if user is not None:
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def follow_batch(spark: SparkSession, attempts: DataFrame, accounts: DataFrame, out_root: str, batch_id: int,
                 failures: int = LOCK_FAILURES, hours: int = LOCK_HOURS) -> None:
    """Take one batch of attempts into the accounts' states and locks below ``out_root``."""
    named = accounts.select("user_id", "username", F.col("password_hash").alias("_digest"), "is_active")
    known = attempts.join(named, "username").select(
        "user_id", "attempt_id", F.unix_micros(event_time("attempted_at")).alias("at"),
        F.coalesce((F.col("password_hash") == F.col("_digest")) & F.col("is_active"), F.lit(False)).alias("ok"))
    write_batch(known, f"{out_root}/attempts", batch_id)
    new = spark.read.parquet(f"{out_root}/attempts/batch_id={batch_id}")
    earlier = [b for b in folder_numbers(spark, f"{out_root}/steps", "batch_id") if b < batch_id]
    steps = (spark.read.schema(STEP).parquet(f"{out_root}/steps/batch_id={earlier[-1]}") if earlier
             else spark.createDataFrame([], STEP))
    states = steps.where("failures IS NOT NULL").drop("refused")
    # Accounts with attempts older than their state start again from all their attempts.
    late = new.join(states.select("user_id", "last_at", "last_id"), "user_id").where(
        "struct(at, attempt_id) < struct(last_at, last_id)").select("user_id").distinct()
    again = spark.read.parquet(*[f"{out_root}/attempts/batch_id={b}" for b in [*earlier, batch_id]]).join(late, "user_id", "left_semi")
    fresh = states.join(late, "user_id", "left_anti").withColumn("is_state", F.lit(True)).unionByName(
        late.select("user_id", F.lit(True).alias("is_state"), F.lit(0).alias("failures"), F.lit(batch_id).cast("long").alias("since")),
        allowMissingColumns=True)
    rows = fresh.unionByName(new.join(late, "user_id", "left_anti").unionByName(again).withColumn("is_state", F.lit(False)),
                             allowMissingColumns=True)
    ordered = rows.repartition("user_id").sortWithinPartitions("user_id", F.desc("is_state"), "at", "attempt_id")
    write_batch(ordered.mapInArrow(partial(_follow, failures_to_lock=failures, micros=hours * 3_600_000_000), STEP),
                f"{out_root}/steps", batch_id)


def read_lockouts(spark: SparkSession, out_root: str) -> DataFrame:
    """All locks so far, with the attempts that each refused."""
    batches = folder_numbers(spark, f"{out_root}/steps", "batch_id")
    if not batches:
        return spark.createDataFrame([], "user_id long, attempt_id long, locked_at timestamp_ntz, refused long")
    steps = spark.read.parquet(f"{out_root}/steps")
    since = steps.where(F.col("failures").isNotNull() & (F.col("batch_id") == batches[-1])).select("user_id", "since")
    return (steps.where("refused IS NOT NULL").drop("since").join(since, "user_id").where("batch_id >= since")
            .groupBy("user_id", "attempt_id", "at").agg(F.sum("refused").alias("refused"))
            .select("user_id", "attempt_id", wall_clock_of(F.timestamp_micros("at")).alias("locked_at"), "refused"))


def run_login_lockouts(spark: SparkSession, attempts_path: str, accounts: DataFrame, out_root: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    def each(batch: DataFrame, batch_id: int) -> None:
        follow_batch(spark, batch, accounts, out_root.rstrip("/"), batch_id)

    run_to_end(read_stream(spark, attempts_path, "login_attempts", max_files).writeStream.foreachBatch(each), checkpoint)


def stream_login_lockouts(spark: SparkSession, root: str, out_root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Locks of accounts: a day from the fifth failed login in a row, with the attempts refused meanwhile.

    Attempts belong to the account with exactly the typed name.  A refused
    attempt counts neither as success nor as failure; a success or the end of a
    lock starts the count again.  States last across restarts with the same
    ``out_root``.
    """
    out_root = out_root or scratch_path(spark, "stream-lockouts")
    run_login_lockouts(spark, table_path(root, "login_attempts"), Tables(spark, root).accounts, out_root,
                       checkpoint or f"{out_root}/_checkpoint")
    return read_lockouts(spark, out_root)
