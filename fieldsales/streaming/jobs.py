"""Structured Streaming jobs: continuous versions of the batch jobs.

Restart safety comes from two Spark mechanisms:

* the query's checkpoint folder records which input each batch read, so a
  restarted query goes on where it stopped;
* sinks are idempotent per micro-batch: ``foreachBatch`` writes each output
  into a folder named by the batch id (a replayed batch overwrites its own
  folder), and progress rows are written last, as the batch's commit mark.
  The Parquet file sink used for the cumulative sheet is exactly-once by its
  own commit log.

Each job's ``run_*`` function drives the stream to the end of the available
input (``availableNow``); ``read_*`` functions read the final result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.functions.columns import (UNLISTED_PRODUCT_LABEL, event_time, is_live, sheet_time_text,
                                          wall_clock_of)
from fieldsales.operators import changes, directory, facts, performance
from fieldsales.operators.components import checkpointed
from fieldsales.session import scratch_path
from fieldsales.sources import schemas
from fieldsales.sources.tables import Tables, change_log, exists, folder_numbers, read_stored, read_table, table_path

ALERT_WINDOW = "10 minutes"
ALERT_FAILURES = 5
TOTALS_EVERY = 100   # batches between two stored totals of all earlier ones


def source_glob(path: str) -> str:
    """A glob for ``path``: a file stream source needs a directory or a pattern,
    and a pattern also lets a single-file table stream."""
    p = path.rstrip("/")
    if any(ch in p for ch in "*?[{"):
        return p
    return f"{p[:-1]}[{p[-1]}]"


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_glob(path))


def run_to_end(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _batches_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """Rows committed by earlier batches under ``path`` (partitioned by batch_id)."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# ------------------------------------------------------------ invoice creation

def apply_invoice_requests(spark: SparkSession, requests: DataFrame, shops: DataFrame,
                           start_invoices: DataFrame, out_root: str, batch_id: int,
                           label: str = UNLISTED_PRODUCT_LABEL) -> None:
    """Process one batch of invoice requests into ``out_root``, idempotently.

    Requests whose seq already has an outcome from an earlier batch are
    skipped (a rerun appends nothing twice).  Ids continue after the greatest
    starting invoice id plus everything accepted by earlier batches.
    Outputs per batch: outcomes, invoices (accepted rows), quarantine
    (rejected requests with reason), then progress (the commit mark).
    """
    root = out_root.rstrip("/")
    done = _batches_before(spark, f"{root}/outcomes", batch_id,
                           "seq long, ok boolean, reject_reason string, invoice_id long, amount double")
    # Only earlier outcomes inside this batch's seq range can repeat it; the
    # literal bounds reach the Parquet scan, so old batches are skipped by statistics.
    lo, hi = requests.agg(F.min("seq"), F.max("seq")).first()
    if lo is not None:
        done = done.where(F.col("seq").between(lo, hi))
    fresh = requests.join(done.select("seq"), "seq", "left_anti")
    # The invoice table may hold earlier batches' rows by now; ids go on from the greater of the two.
    earlier = [b for b in folder_numbers(spark, f"{root}/progress", "batch_id") if b < batch_id]
    issued = spark.read.parquet(f"{root}/progress/batch_id={earlier[-1]}").first()[0] if earlier else 0
    stored = start_invoices.agg(F.coalesce(F.max("invoice_id"), F.lit(0))).first()[0]
    last = max(issued, stored)
    batch = changes.price_invoice_requests(fresh, shops, last, label)
    write_batch(batch.outcomes, f"{root}/outcomes", batch_id)
    write_batch(batch.new_invoices, f"{root}/invoices", batch_id)
    write_batch(batch.rejected, f"{root}/quarantine", batch_id)
    outcomes = spark.read.parquet(f"{root}/outcomes/batch_id={batch_id}")
    progress = outcomes.agg((last + F.count_if("ok")).cast("long").alias("last_id"))
    write_batch(progress, f"{root}/progress", batch_id)


def next_batch_id(spark: SparkSession, out_root: str) -> int:
    """The first unused batch id under ``out_root`` (0 for a fresh folder)."""
    path = f"{out_root.rstrip('/')}/progress"
    if not exists(spark, path):
        return 0
    last = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    return 0 if last is None else int(last) + 1


def run_create_invoices(spark: SparkSession, requests_path: str, shops: DataFrame,
                        start_invoices: DataFrame, out_root: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Stream requests into ``out_root``; batch ids come from ``checkpoint``, so the
    two folders belong together (the default checkpoint lives inside ``out_root``)."""
    stream = read_stream(spark, requests_path, "invoice_requests", max_files)
    # Batches only need the greatest id on file, so the invoices are read once.
    greatest = checkpointed(start_invoices.agg(F.max("invoice_id").alias("invoice_id")))

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_invoice_requests(spark, batch, shops, greatest, out_root, batch_id)

    run_to_end(stream.writeStream.foreachBatch(each), checkpoint)


def read_outcomes(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root.rstrip('/')}/outcomes").drop("batch_id")


def stream_create_invoices(spark: SparkSession, root: str, out_root: str | None = None,
                           checkpoint: str | None = None, apply: bool = False) -> DataFrame:
    """Create invoices from the request stream; returns every request's outcome.

    With ``apply`` the new invoices join the invoice table in ``root``, and the
    next run goes on with the requests that have arrived since.
    """
    t = Tables(spark, root)
    out_root = out_root or (change_log(root, "created") if apply else scratch_path(spark, "stream-invoices"))
    run_create_invoices(spark, table_path(root, "invoice_requests"), t.shops, read_stored(spark, root, "invoices"), out_root,
                        checkpoint or f"{out_root}/_checkpoint")
    return read_outcomes(spark, out_root).select("seq", "ok", "reject_reason", "invoice_id", "amount")


# ------------------------------------------------------------ soft deletes

def apply_delete_requests(spark: SparkSession, deletes: DataFrame, start_invoices: DataFrame,
                          out_root: str, batch_id: int) -> None:
    """One batch of delete requests: outcomes plus the ids applied (idempotent).

    ``changed`` needs the invoice's first request over the whole stream: an
    id already applied by an earlier batch is never 'changed' again.
    """
    root = out_root.rstrip("/")
    seen = _batches_before(spark, f"{root}/applied", batch_id, "invoice_id long")
    # The bounds reach the Parquet scans, which skip invoices and earlier deletes outside them.
    lo, hi = deletes.agg(F.min("invoice_id"), F.max("invoice_id")).first()
    if lo is not None:
        seen, start_invoices = (df.where(F.col("invoice_id").between(lo, hi)) for df in (seen, start_invoices))
    base = changes.soft_delete_outcomes(deletes, start_invoices)
    ids = deletes.select("seq", "invoice_id")
    seen_flag = seen.distinct().withColumn("_seen", F.lit(True))
    out = base.join(ids, "seq").join(seen_flag, "invoice_id", "left").select(
        "seq", "ok", "reject_reason",
        F.when(F.col("ok"), F.col("changed") & F.col("_seen").isNull()).alias("changed"))
    write_batch(out, f"{root}/outcomes", batch_id)
    applied = out.where("ok").join(ids, "seq").select("invoice_id").distinct()
    write_batch(applied, f"{root}/applied", batch_id)


def run_soft_deletes(spark: SparkSession, deletes_path: str, start_invoices: DataFrame,
                     out_root: str, checkpoint: str, max_files: int | None = None) -> None:
    stream = read_stream(spark, deletes_path, "invoice_deletes", max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_delete_requests(spark, batch, start_invoices, out_root, batch_id)

    run_to_end(stream.writeStream.foreachBatch(each), checkpoint)


def stream_soft_deletes(spark: SparkSession, root: str, out_root: str | None = None,
                        checkpoint: str | None = None, apply: bool = False) -> DataFrame:
    """Mark invoices as deleted as requests arrive; returns every request's outcome.

    With ``apply`` the marks show in the invoice table in ``root`` from now on.
    """
    out_root = out_root or (change_log(root, "deleted") if apply else scratch_path(spark, "stream-deletes"))
    # Marks of earlier batches are known from their own log, so a batch that runs again finds the same table.
    start = read_table(spark, root, "invoices", marks=False)
    run_soft_deletes(spark, table_path(root, "invoice_deletes"), start, out_root, checkpoint or f"{out_root}/_checkpoint")
    return read_outcomes(spark, out_root).select("seq", "ok", "reject_reason", "changed")


# ------------------------------------------------------------ running aggregates

# Every micro-batch writes its own partial sums, which are added up on reading.
# No state is kept, so a row counts however late it arrives, and a batch that is
# replayed after a failure replaces its own folder.

def _add_up(df: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of each key over the partial sums of all batches."""
    parts = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts])


def read_sums(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Totals of each key over all batches in ``path``, or over those ``before`` one.

    Only the last stored totals and the batches since then are read.
    """
    batches = [b for b in folder_numbers(spark, path, "batch_id") if before is None or b < before]
    # Totals are stored ahead of the batch they are named for, so they are whole once it exists.
    stored = [t for t in folder_numbers(spark, f"{path}_so_far", "before") if t in batches]
    since = stored[-1] if stored else 0
    sums = spark.read.parquet(*[f"{path}/batch_id={b}" for b in batches if b >= since])
    if stored:
        sums = sums.unionByName(spark.read.parquet(f"{path}_so_far/before={since}"))
    return _add_up(sums, keys)


def _write_sums(stream: DataFrame, keys: list[str], partial_sums, path: str, checkpoint: str) -> None:
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % TOTALS_EVERY == 0 and not exists(spark, f"{path}/batch_id={batch_id}"):
            read_sums(spark, path, keys, before=batch_id).write.mode("overwrite").parquet(
                f"{path}_so_far/before={batch_id}")
        write_batch(partial_sums(batch), path, batch_id)

    run_to_end(stream.writeStream.foreachBatch(each), checkpoint)


def run_shop_totals(spark: SparkSession, invoices_path: str, out_root: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Per-shop sums of live invoices in each batch."""
    def sums(batch: DataFrame) -> DataFrame:
        return batch.where(is_live("is_deleted")).groupBy("client_id").agg(
            F.sum("amount").alias("total_sales"), F.sum("quantity").alias("total_qty"),
            F.count(F.lit(1)).alias("invoice_count"))

    _write_sums(read_stream(spark, invoices_path, "invoices", max_files), ["client_id"], sums,
                f"{out_root.rstrip('/')}/shop_totals", checkpoint)


def stream_rep_performance(spark: SparkSession, root: str, out_root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """The rep leaderboard from streamed per-shop running totals."""
    t = Tables(spark, root)
    out_root = out_root or scratch_path(spark, "stream-leaderboard")
    run_shop_totals(spark, table_path(root, "invoices"), out_root, checkpoint or f"{out_root}/_checkpoint")
    per_shop = read_sums(spark, f"{out_root}/shop_totals", ["client_id"])
    per_rep = per_shop.join(t.shops.select("client_id", "rep_id"), "client_id").groupBy("rep_id").agg(
        F.sum("total_sales").alias("total_sales"), F.sum("total_qty").alias("total_qty"),
        F.sum("invoice_count").alias("invoice_count"))
    return performance.rep_leaderboard(t.accounts, per_rep)


def run_daily_sales(spark: SparkSession, invoices_path: str, shops: DataFrame, accounts: DataFrame,
                    out_root: str, checkpoint: str, max_files: int | None = None) -> None:
    """Sales per (rep, day) in each batch; late rows count for their own day."""
    reps = facts.shop_reps(shops.select("client_id", "rep_id"), accounts).select("client_id", "rep_id")

    def sums(batch: DataFrame) -> DataFrame:
        per_shop = batch.where(is_live("is_deleted") & F.col("created_at").isNotNull()).groupBy(
            "client_id", F.to_date("created_at").alias("day")).agg(
            F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("invoice_count"))
        return per_shop.join(reps, "client_id").groupBy(F.col("rep_id").alias("user_id"), "day").agg(
            F.sum("total_sales").alias("total_sales"), F.sum("invoice_count").alias("invoice_count"))

    _write_sums(read_stream(spark, invoices_path, "invoices", max_files), ["user_id", "day"], sums,
                f"{out_root.rstrip('/')}/daily", checkpoint)


def stream_daily_sales(spark: SparkSession, root: str, out_root: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    out_root = out_root or scratch_path(spark, "stream-daily")
    run_daily_sales(spark, table_path(root, "invoices"), t.shops, t.accounts, out_root,
                    checkpoint or f"{out_root}/_checkpoint")
    return read_sums(spark, f"{out_root}/daily", ["user_id", "day"])


# ------------------------------------------------------------ cumulative sheet

SYNC_COLUMNS = ["invoice_id", "created_at", "client_name", "product_name", "quantity", "amount",
                "rep_name"]


def run_publish_append(spark: SparkSession, invoices_path: str, shops: DataFrame, accounts: DataFrame,
                       sheet_path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append each newly entered live joined invoice to the sheet exactly once."""
    stream = read_stream(spark, invoices_path, "invoices", max_files)
    rows = facts.joined_live(stream, shops, accounts).select(
        "invoice_id", sheet_time_text("created_at").alias("created_at"), "client_name",
        "product_name", "quantity", "amount", "rep_name")
    run_to_end(rows.writeStream.format("parquet").option("path", sheet_path).outputMode("append"), checkpoint)


def stream_publish_append(spark: SparkSession, root: str, out_root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    out_root = out_root or scratch_path(spark, "stream-sync")
    sheet = f"{out_root}/sales_sync"
    run_publish_append(spark, table_path(root, "invoices"), t.shops, t.accounts, sheet,
                       checkpoint or f"{out_root}/_checkpoint")
    return spark.read.parquet(sheet).select(*SYNC_COLUMNS)


# ------------------------------------------------------------ login alerts

def run_login_alerts(spark: SparkSession, attempts_path: str, accounts: DataFrame, out_root: str,
                     checkpoint: str, max_files: int | None = None) -> None:
    """Failed attempts per typed name and fixed ten-minute window in each batch."""
    def sums(batch: DataFrame) -> DataFrame:
        timed = batch.withColumn("_ev", event_time("attempted_at"))
        return (directory.login_outcomes(timed, accounts).where(~F.col("ok"))
                .groupBy("username", F.window("_ev", ALERT_WINDOW).alias("_w"))
                .agg(F.count(F.lit(1)).alias("failures"))
                .select("username", wall_clock_of("_w.start").alias("window_start"), "failures"))

    _write_sums(read_stream(spark, attempts_path, "login_attempts", max_files), ["username", "window_start"], sums,
                f"{out_root.rstrip('/')}/failures", checkpoint)


def stream_login_alerts(spark: SparkSession, root: str, out_root: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    out_root = out_root or scratch_path(spark, "stream-alerts")
    run_login_alerts(spark, table_path(root, "login_attempts"), t.accounts, out_root,
                     checkpoint or f"{out_root}/_checkpoint")
    latest = read_sums(spark, f"{out_root}/failures", ["username", "window_start"])
    return latest.where(F.col("failures") >= ALERT_FAILURES)


__all__ = ["stream_create_invoices", "stream_soft_deletes", "stream_rep_performance",
           "stream_daily_sales", "stream_publish_append", "stream_login_alerts"]
