"""Joined invoice facts: live invoices with their shop and rep.

Joins are plain equi-joins (accounts are a small fixed table, shops grow
slowly, invoices are the big side).  Shops are joined to accounts first, so the big invoice side meets a
single shop-with-rep table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.functions import labels
from fieldsales.functions.columns import is_live, on_days
from fieldsales.operators.ordering import with_row_number


def live_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices whose delete flag is false (NULL is not live)."""
    return invoices.where(is_live("is_deleted"))


def shop_reps(shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each shop whose rep exists, with the rep's name (inner join)."""
    a = accounts.select(F.col("user_id").alias("rep_id"), F.col("username").alias("rep_name"))
    return shops.join(a, "rep_id")


def joined_live(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Live invoices inner-joined to their shop and the shop's rep.

    Invoices of unknown shops and shops of unknown reps drop out.  Adds
    ``client_name`` (the shop's name), ``rep_id`` and ``rep_name``.

    Each task looks its invoices up in a hash table of its shops, which are far
    fewer, instead of sorting the invoices in memory.
    """
    sr = shop_reps(shops.select("client_id", F.col("name").alias("client_name"), "rep_id"), accounts)
    return live_invoices(invoices).join(sr.hint("shuffle_hash"), "client_id")


def invoice_facts(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """The analytics fact table, oldest first (NULL times last)."""
    facts = joined_live(invoices, shops, accounts).select(
        "invoice_id", "amount", "quantity", "created_at",
        F.coalesce("product_name", F.lit("")).alias("product_name"),
        "client_name", "rep_name")
    return with_row_number(facts, [F.col("created_at").asc_nulls_last(), F.col("invoice_id").asc()],
                           rows=invoices.count())


def invoice_ledger(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """The admin ledger: live joined invoices, newest first (NULL times last)."""
    rows = joined_live(invoices, shops, accounts).select(
        "invoice_id", "created_at", "amount", "product_name", "client_name", "rep_name")
    return with_row_number(rows, [F.col("created_at").desc_nulls_last(), F.col("invoice_id").desc()],
                           rows=invoices.count())


def invoices_by_rep(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every rep's invoice history at once, numbered per rep, newest first.

    The rep is the shop's current rep, so history follows transfers.
    """
    rows = joined_live(invoices, shops, accounts).select(
        "rep_id", "invoice_id", "client_name", "created_at", "amount", "quantity",
        "product_name", "notes")
    numbered = with_row_number(rows, [F.col("created_at").desc_nulls_last(), F.col("invoice_id").desc()],
                               partition_by=["rep_id"], rows=invoices.count())
    return numbered.select(*rows.columns, "row_rank")


REPORT_COLUMNS = ["invoice_id", "client_name", "amount", "quantity", "created_at", "notes",
                  "product_name", "rep_name"]


def period_report(invoices: DataFrame, shops: DataFrame, accounts: DataFrame,
                  start_date, end_date, rep_id: int | None = None,
                  numbered: bool = True) -> DataFrame:
    """Live invoices on calendar days ``start_date``..``end_date`` (inclusive), newest first.

    ``rep_id`` None means all reps; otherwise only shops currently owned by it
    (no role or active filter).  The day filter is applied to the invoice scan
    before any join.
    """
    inv = invoices.where(on_days("created_at", start_date, end_date))
    rows = joined_live(inv, shops, accounts)
    if rep_id is not None:
        rows = rows.where(F.col("rep_id") == F.lit(rep_id))
    rows = rows.select(*REPORT_COLUMNS)
    if not numbered:
        return rows
    ranked = with_row_number(rows, [F.col("created_at").desc(), F.col("invoice_id").desc()])
    return ranked.withColumn("row_rank", F.col("row_rank").cast("int"))


def preset_reports(invoices: DataFrame, shops: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """The daily, weekly and monthly reports of every rep and of all reps together.

    One row per sheet and invoice: the report columns and ``sheet_name``.  The
    invoices of the longest period are read and joined once; each then goes to
    the sheets that it belongs to.  Reps of one name share a sheet, and a rep
    named ``all`` shares that of all reps; an invoice enters a sheet once.
    """
    periods = [labels.period_bounds(p, as_of) for p in labels.PERIOD_PRESETS]
    inv = invoices.where(on_days("created_at", min(start for start, _ in periods), max(end for _, end in periods)))
    roles = accounts.select(F.col("user_id").alias("rep_id"), "role")
    rows = joined_live(inv, shops, accounts).join(roles, "rep_id")
    named = F.array_distinct(F.array_compact(F.array(
        F.lit("all"), F.when(F.col("role") == "Rep", F.col("rep_name")))))
    spans = F.array_compact(F.array(*[
        F.when(on_days("created_at", start, end), F.lit(f"_{start}_to_{end}")) for start, end in periods]))
    return (rows.withColumn("_span", F.explode(spans)).withColumn("_name", F.explode(named))
            .select(F.concat(F.lit("report_"), "_name", "_span").alias("sheet_name"), *REPORT_COLUMNS))


def printed_invoices(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Live joined invoices as the screens show them: title, money text, labels and stand-ins."""
    return joined_live(invoices, shops, accounts).select(
        "invoice_id", labels.account_label("rep_name", "rep_id").alias("rep_label"),
        labels.invoice_title("invoice_id", "client_name", "created_at").alias("title"),
        labels.or_default_text("product_name", labels.UNSPECIFIED_PRODUCT).alias("product_text"), "quantity",
        labels.format_money("amount").alias("amount_text"),
        labels.or_default_text("notes", labels.NO_NOTES).alias("notes_text"))


def visible_invoices(accounts: DataFrame, shops: DataFrame, invoices: DataFrame,
                     viewer_id: int | None = None) -> DataFrame:
    """Row-level view: (viewer, invoice) pairs an active account may see.

    With ``viewer_id`` only that account's view is built.

    Admins see every live invoice (orphans included); reps see the live
    invoices of shops they own.  Each live invoice is read once and fans out,
    with ``explode``, to the active admins (a handful of ids from one scalar
    subquery over the small accounts table) and to its shop's active rep.
    """
    live = live_invoices(invoices).select("invoice_id", "client_id")
    active = accounts.where(F.col("is_active") == F.lit(True))
    if viewer_id is not None:
        active = active.where(F.col("user_id") == viewer_id)
    admin_ids = active.where(F.col("role") == "Admin").agg(
        F.coalesce(F.sort_array(F.collect_set("user_id")), F.array().cast("array<bigint>"))).scalar()
    reps = active.where(F.col("role") == "Rep").select(F.col("user_id").alias("rep_id"))
    # One row per shop: its active rep(s) as a short list.
    shop_viewers = shops.select("client_id", "rep_id").join(reps, "rep_id").groupBy("client_id").agg(
        F.collect_list("rep_id").alias("_reps"))
    viewers = F.concat(admin_ids, F.coalesce(F.col("_reps"), F.array().cast("array<bigint>")))
    return live.join(shop_viewers, "client_id", "left").select(
        F.explode(viewers).alias("viewer_id"), "invoice_id")
