"""Lookups over accounts and shops: client lists, pages, logins, latest invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.functions.columns import code_number, format_code
from fieldsales.operators.facts import live_invoices
from fieldsales.session import checkpoint_root

SHOP_COLUMNS = ["client_id", "name", "phone", "address", "client_code", "location"]


def _shop_view(shops: DataFrame) -> DataFrame:
    """Shop columns as the client lists show them: NULL location reads as ''."""
    return shops.withColumn("location", F.coalesce("location", F.lit("")))


def shops_with_rep(shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every shop whose rep exists, with the rep's name (the admin client list)."""
    a = accounts.select(F.col("user_id").alias("rep_id"), F.col("username").alias("rep_name"))
    return _shop_view(shops).join(a, "rep_id").select(*SHOP_COLUMNS, "rep_name", "rep_id")


def shops_page(shops: DataFrame, accounts: DataFrame, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of the admin client list, ordered by client_id (pages from 1)."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    return (shops_with_rep(shops, accounts).orderBy("client_id")
            .offset((page - 1) * page_size).limit(page_size))


def shops_page_after(shops: DataFrame, accounts: DataFrame, after_client_id: int | None = None,
                     page_size: int = 20) -> DataFrame:
    """The page of the client list that follows ``after_client_id`` (None: the first).

    Keyset paging: the filter reaches the Parquet scan and each page is a
    top-``page_size`` selection, so a deep page costs one scan instead of a
    sort of every earlier row.  Chaining pages from None gives exactly the
    pages of :func:`shops_page`.
    """
    rows = shops_with_rep(shops, accounts)
    if after_client_id is not None:
        rows = rows.where(F.col("client_id") > F.lit(after_client_id))
    return rows.orderBy("client_id").limit(page_size)


def shops_page_count(shops: DataFrame, page_size: int = 20) -> DataFrame:
    """Number of shops and of list pages (at least one)."""
    n = shops.agg(F.count(F.lit(1)).alias("shop_count"))
    return n.select("shop_count", F.greatest(F.lit(1), F.ceil(F.col("shop_count") / F.lit(page_size)))
                    .cast("long").alias("pages"))


def shops_by_rep(shops: DataFrame) -> DataFrame:
    """Every shop under its rep_id, as each rep's own list shows it."""
    return _shop_view(shops).select(*SHOP_COLUMNS, "rep_id")


def shop_by_id(shops: DataFrame, ids: DataFrame, id_col: str = "client_id") -> DataFrame:
    """Shops whose client_id appears in ``ids`` (unknown ids give nothing, repeats one row)."""
    wanted = ids.select(F.col(id_col).alias("client_id")).where(F.col("client_id").isNotNull())
    return _shop_view(shops).join(wanted, "client_id", "left_semi").select(*SHOP_COLUMNS, "rep_id")


def account_by_username(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve typed names exactly (case-sensitive, untrimmed); inactive accounts are found."""
    a = accounts.select("username", "user_id", "role", "is_active")
    return attempts.select("attempt_id", "username").join(a, "username", "left") \
        .select("attempt_id", "user_id", "role", "is_active")


def list_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts without their password digests."""
    return accounts.select("user_id", "username", "role", "is_active")


def active_reps(accounts: DataFrame, exclude_id: int | None = None,
                include_inactive: bool = False) -> DataFrame:
    """Rep accounts that can receive shops (active unless ``include_inactive``)."""
    out = accounts.where(F.col("role") == "Rep")
    if not include_inactive:
        out = out.where(F.col("is_active") == F.lit(True))
    if exclude_id is not None:
        out = out.where(F.col("user_id") != F.lit(exclude_id))
    return out.select("user_id", "username")


def login_outcomes(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each attempt with ``ok``: same username and digest exactly, and an active account.

    ``user_id`` and ``role`` are filled only for granted attempts, so every
    failure looks the same.  The join key is the typed name and digest; the
    attempts of a hot name (the admin) are spread by AQE skew handling, or
    never shuffled when Spark broadcasts the small credentials side.
    """
    # Grantable credentials: one row per (name, digest) of active accounts, so
    # each attempt matches at most one row and needs no regrouping afterwards.
    creds = (accounts.where(F.col("is_active") == F.lit(True))
             .groupBy("username", "password_hash")
             .agg(F.min(F.struct("user_id", "role")).alias("_acc"))
             .select("username", "password_hash", F.col("_acc.user_id").alias("user_id"),
                     F.col("_acc.role").alias("role")))
    j = attempts.join(creds, ["username", "password_hash"], "left")
    return j.withColumn("ok", F.col("user_id").isNotNull())


def audit_logins(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Whether each login attempt would be granted, and to which account and role."""
    return login_outcomes(attempts, accounts).select("attempt_id", "ok", "user_id", "role")


def failed_login_summary(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attempts and failures per typed user name and calendar day."""
    o = login_outcomes(attempts, accounts)
    return o.groupBy("username", F.to_date("attempted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failures"))


def _latest_struct() -> F.Column:
    # Greatest (time present, created_at, invoice_id): NULL times sort first, i.e. oldest.
    return F.max(F.struct(
        F.col("created_at").isNotNull().alias("k0"), "created_at", "invoice_id",
        "product_name", "quantity", "amount", "notes")).alias("b")


def latest_live_invoice(invoices: DataFrame) -> DataFrame:
    """Per client_id, its live invoice with the greatest (created_at, invoice_id).

    A ``max`` over a struct instead of a ranking window: it aggregates
    partially before the shuffle, so a shop holding a large share of invoices
    is not sorted in one task.  NULL times sort first, i.e. count as oldest.
    """
    live = live_invoices(invoices)
    return live.groupBy("client_id").agg(_latest_struct()).select("client_id", "b.*").drop("k0")


def last_invoice_per_shop(shops: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every shop with its latest live invoice (NULLs when it has none)."""
    last = latest_live_invoice(invoices)
    return shops.select("client_id").join(last, "client_id", "left").select(
        "client_id", "invoice_id", "created_at", "product_name", "quantity", "amount", "notes")


def rep_home(accounts: DataFrame, shops: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each active rep's shops with their latest live invoice and the rep's totals.

    One aggregate of live invoices per shop yields both the latest invoice and
    the shop's totals; it is computed once.  The few totals per rep are joined
    back, so the shops of a rep need not meet in one task.
    """
    reps = accounts.where((F.col("role") == "Rep") & (F.col("is_active") == F.lit(True))) \
        .select(F.col("user_id").alias("rep_id"))
    per_shop = live_invoices(invoices).groupBy("client_id").agg(
        _latest_struct(), F.sum("amount").alias("_s"), F.sum("quantity").alias("_q"),
        F.count(F.lit(1)).alias("_n"))
    checkpoint_root(invoices.sparkSession)
    rows = _shop_view(shops).join(reps, "rep_id", "left_semi").join(per_shop, "client_id", "left") \
        .checkpoint(eager=True)
    totals = rows.groupBy("rep_id").agg(F.sum("_s").alias("s"), F.sum("_q").alias("q"), F.sum("_n").alias("n"))
    return rows.join(totals, "rep_id").select(
        "rep_id", "client_id", "client_code", "name", "location",
        F.col("b.invoice_id").alias("last_invoice_id"), F.col("b.created_at").alias("last_created_at"),
        F.coalesce("s", F.lit(0.0)).cast("double").alias("rep_sales"),
        F.coalesce("q", F.lit(0)).cast("long").alias("rep_qty"),
        F.coalesce("n", F.lit(0)).cast("long").alias("rep_invoices"))


def max_code_number(shops: DataFrame) -> DataFrame:
    """One row: the greatest number among well-formed client codes (0 when none)."""
    return shops.agg(F.coalesce(F.max(code_number("client_code")), F.lit(0)).alias("max_code"))


def next_client_code(shops: DataFrame) -> DataFrame:
    """The code the next new shop would receive (numeric, not textual, maximum)."""
    return max_code_number(shops).select(format_code(F.col("max_code") + 1).alias("next_code"))
