"""Batch change jobs: each takes the current tables and a request table.

Every job returns one outcome row per request (``seq``, ``ok``,
``reject_reason`` and any generated value) together with the new table.  A
batch behaves like the single calls applied in ``seq`` order: for inserts the
first valid request per unique key wins, for updates the last.  Generated ids
continue from the table's greatest id, numbered by request order without
moving all requests into one task (see ordering.dense_ids).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.functions.columns import (UNLISTED_PRODUCT_LABEL, blank, code_number,
                                          first_failure, format_code, password_policy_reason,
                                          resolve_product, sha256_hex)
from fieldsales.operators.ordering import dense_ids
from fieldsales.operators.ownership import transfer_ends
from fieldsales.sources import schemas


class Change(NamedTuple):
    outcomes: DataFrame
    table: DataFrame


def _outcome(df: DataFrame, reason: str = "reject_reason") -> DataFrame:
    return df.withColumn("ok", F.col(reason).isNull())


def _ids_of(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Distinct non-NULL ids of ``df[col]`` with a constant true ``flag`` column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))


def as_table(df: DataFrame, name: str) -> DataFrame:
    """Columns of base table ``name``, in order and with its types."""
    schema = schemas.TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ---------------------------------------------------------------- shops

def add_shops(shop_requests: DataFrame, shops: DataFrame) -> Change:
    """Insert shops from ``add`` requests with the next ids and client codes.

    Rejected ('missing_field') when name or address is NULL or '' or rep_id is
    NULL; nothing is trimmed.  The k-th accepted request (by seq) gets
    client_id = max(client_id) + k and code number = max well-formed code + k.
    """
    reqs = shop_requests.where(F.col("action") == "add")
    reqs = reqs.withColumn("reject_reason", first_failure(
        (blank("name") | blank("address") | F.col("rep_id").isNull(), "missing_field")))
    base_id = shops.agg(F.coalesce(F.max("client_id"), F.lit(0))).scalar()
    base_code = shops.agg(F.coalesce(F.max(code_number("client_code")), F.lit(0))).scalar()
    accepted = dense_ids(reqs.where(F.col("reject_reason").isNull()), [F.col("seq").asc()], 0, "_k")
    accepted = accepted.withColumns({
        "client_id": (base_id + F.col("_k")).cast("long"),
        "client_code": format_code(base_code + F.col("_k")),
    })
    rejected = reqs.where(F.col("reject_reason").isNotNull()).withColumns({
        "client_id": F.lit(None).cast("long"), "client_code": F.lit(None).cast("string")})
    cols = ["seq", "reject_reason", "client_id", "client_code"]
    outcomes = _outcome(accepted.select(*cols).unionByName(rejected.select(*cols))) \
        .select("seq", "ok", "reject_reason", "client_id", "client_code")
    new_rows = accepted.select("client_id", "name", "phone", "address", "rep_id", "client_code",
                               F.coalesce("location", F.lit("")).alias("location"))
    return Change(outcomes, as_table(shops, "shops").unionByName(as_table(new_rows, "shops")))


def update_shops(shop_requests: DataFrame, shops: DataFrame) -> Change:
    """Apply ``update`` requests as calls in seq order.

    Rejected 'not_found' (no such shop) before 'missing_field' (NULL name or
    address; '' allowed).  Per shop, name/phone/address take the last accepted
    request's values; location and rep_id take the last non-NULL value.
    """
    reqs = shop_requests.where(F.col("action") == "update")
    known = _ids_of(shops, "client_id", "_known")
    reqs = reqs.join(known, "client_id", "left").withColumn("reject_reason", first_failure(
        (F.col("_known").isNull(), "not_found"),
        (F.col("name").isNull() | F.col("address").isNull(), "missing_field")))
    outcomes = _outcome(reqs).select("seq", "ok", "reject_reason")
    acc = reqs.where(F.col("reject_reason").isNull())
    # max over structs led by seq = the last request; a NULL leading field never wins.
    last = acc.groupBy("client_id").agg(
        F.max(F.struct("seq", "name", "phone", "address")).alias("_all"),
        F.max(F.struct(F.when(F.col("location").isNotNull(), F.col("seq")).alias("s"),
                       "location")).alias("_loc"),
        F.max(F.struct(F.when(F.col("rep_id").isNotNull(), F.col("seq")).alias("s"),
                       "rep_id")).alias("_rep"))
    j = shops.join(last.withColumn("_hit", F.lit(True)), "client_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    table = j.select(
        "client_id",
        F.when(hit, F.col("_all.name")).otherwise(F.col("name")).alias("name"),
        F.when(hit, F.col("_all.phone")).otherwise(F.col("phone")).alias("phone"),
        F.when(hit, F.col("_all.address")).otherwise(F.col("address")).alias("address"),
        F.coalesce(F.col("_rep.rep_id"), F.col("rep_id")).alias("rep_id"),
        "client_code",
        F.coalesce(F.col("_loc.location"), F.col("location")).alias("location"))
    return Change(outcomes, table)


def _ambiguous(reqs: DataFrame) -> DataFrame:
    """Flag requests whose old rep is another request's old rep, or any request's new rep."""
    olds = reqs.groupBy(F.col("old_rep_id").alias("_o")).agg(F.count(F.lit(1)).alias("_n_old"))
    news = reqs.select(F.col("new_rep_id").alias("_o")).distinct().withColumn("_is_new", F.lit(True))
    flags = olds.join(news, "_o", "left").select(
        "_o", ((F.col("_n_old") > 1) | F.coalesce("_is_new", F.lit(False))).alias("_ambiguous"))
    return reqs.join(flags, reqs["old_rep_id"] == flags["_o"], "left").drop("_o")


def move_shops(shops: DataFrame, mapping: DataFrame) -> DataFrame:
    """Give shops of each ``old_rep_id`` in ``mapping`` its ``new_rep_id``."""
    m = mapping.select(F.col("old_rep_id").alias("rep_id"), "new_rep_id")
    return shops.join(m, "rep_id", "left").withColumn(
        "rep_id", F.coalesce("new_rep_id", "rep_id")).select(*shops.columns)


def transfer_shops(rep_transfers: DataFrame, shops: DataFrame) -> Change:
    """Move every shop of old_rep_id to new_rep_id for non-offboarding requests.

    A request is 'ambiguous_mapping' when its old rep is the old rep of another
    request or the new rep of any (itself included), since its effect would
    then depend on order.  Sales follow the shops, so totals are unchanged.
    """
    reqs = _ambiguous(rep_transfers.where(F.col("offboard") == F.lit(False)))
    reqs = reqs.withColumn("reject_reason", first_failure((F.col("_ambiguous"), "ambiguous_mapping")))
    outcomes = _outcome(reqs).select("seq", "ok", "reject_reason")
    mapping = reqs.where(F.col("reject_reason").isNull()).select("old_rep_id", "new_rep_id")
    return Change(outcomes, move_shops(shops, mapping))


class Offboarding(NamedTuple):
    outcomes: DataFrame
    shops: DataFrame
    accounts: DataFrame


def offboard_reps(rep_transfers: DataFrame, shops: DataFrame, accounts: DataFrame) -> Offboarding:
    """Move a leaving rep's shops to another active rep, then delete the leaver.

    Every request is validated before anything changes.  Order of tests:
    self_delete, not_a_rep, invalid_target, ambiguous_mapping.  Shops are
    rewritten before accounts, so no shop is left pointing at a removed rep.
    """
    reqs = _ambiguous(rep_transfers.where(F.col("offboard") == F.lit(True)))
    reps = accounts.where(F.col("role") == "Rep")
    is_rep = _ids_of(reps, "user_id", "_old_is_rep").withColumnRenamed("user_id", "old_rep_id")
    ok_target = _ids_of(reps.where(F.col("is_active") == F.lit(True)), "user_id", "_new_ok") \
        .withColumnRenamed("user_id", "new_rep_id")
    owned = shops.groupBy(F.col("rep_id").alias("old_rep_id")).agg(F.count(F.lit(1)).alias("_owned"))
    reqs = reqs.join(is_rep, "old_rep_id", "left").join(ok_target, "new_rep_id", "left") \
        .join(owned, "old_rep_id", "left")
    reqs = reqs.withColumn("reject_reason", first_failure(
        (F.col("acting_user_id") == F.col("old_rep_id"), "self_delete"),
        (F.col("_old_is_rep").isNull(), "not_a_rep"),
        ((F.col("new_rep_id") == F.col("old_rep_id")) | F.col("_new_ok").isNull(), "invalid_target"),
        (F.col("_ambiguous"), "ambiguous_mapping")))
    reqs = _outcome(reqs)
    outcomes = reqs.select("seq", "ok", "reject_reason",
                           F.when(F.col("ok"), F.coalesce("_owned", F.lit(0))).cast("long")
                           .alias("moved_shops"))
    accepted = reqs.where("ok").select("old_rep_id", "new_rep_id")
    new_shops = move_shops(shops, accepted)
    new_accounts = accounts.join(accepted.select(F.col("old_rep_id").alias("user_id")), "user_id",
                                 "left_anti")
    return Offboarding(outcomes, new_shops, as_table(new_accounts, "accounts"))


def transfer_chains(rep_transfers: DataFrame, shops: DataFrame) -> DataFrame:
    """Replay every transfer, offboarding or not, unvalidated, in seq order.

    All shops of one rep travel together, so the replay follows transfers, not
    shops: each leads to the next one that takes from its new rep.  The shops
    then join the first transfer of their rep.
    """
    moves = rep_transfers.where(F.col("old_rep_id") != F.col("new_rep_id")).select(
        "old_rep_id", "new_rep_id", F.col("seq").alias("at"))
    first = moves.groupBy(F.col("old_rep_id").alias("start_rep_id")).agg(F.min("at").alias("at"))
    ends = first.join(transfer_ends(moves), "at").select("start_rep_id", F.col("rep_id").alias("final_rep_id"), "hops")
    return shops.select("client_id", F.col("rep_id").alias("start_rep_id")).join(ends, "start_rep_id").select(
        "client_id", "start_rep_id", "final_rep_id", "hops")


# ---------------------------------------------------------------- accounts

VALID_ROLES = ("Admin", "Rep")


def last_account_id(accounts: DataFrame, id_marks: DataFrame) -> DataFrame:
    """One row: the greatest account id issued so far, deleted accounts included (0 when none)."""
    ids = accounts.select("user_id").union(id_marks.select("last_user_id"))
    return ids.agg(F.coalesce(F.max("user_id"), F.lit(0)).cast("long").alias("last_user_id"))


def new_account_reason() -> Column:
    """Why a ``create`` request fails whatever accounts exist; null if it does not."""
    return F.coalesce(first_failure((blank("username") | blank("password"), "missing_field")),
                      password_policy_reason("password"),
                      F.when(~F.col("role").isin(*VALID_ROLES) | F.col("role").isNull(), F.lit("invalid_role")))


def new_password_reason() -> Column:
    """Why a ``password`` request fails whatever accounts exist; null if it does not."""
    return F.coalesce(first_failure((F.col("user_id").isNull() | blank("password"), "missing_field")),
                      password_policy_reason("password"))


def create_accounts(account_requests: DataFrame, accounts: DataFrame, id_floor=None) -> Change:
    """Create accounts: policy, role and unique-username checks, digests, fresh ids.

    New ids continue after the greatest current user_id, or after ``id_floor``
    (the greatest id ever issued, see :func:`last_account_id`) when that is
    larger, so ids of deleted accounts are never reused.
    """
    reqs = account_requests.where(F.col("action") == "create")
    reqs = reqs.withColumn("_pre", new_account_reason())
    taken = _ids_of(accounts, "username", "_taken")
    valid = reqs.where(F.col("_pre").isNull())
    first = valid.groupBy("username").agg(F.min("seq").alias("_first"))
    reqs = reqs.join(taken, "username", "left").join(first, "username", "left")
    dup = F.col("_pre").isNull() & (F.col("_taken").isNotNull() | (F.col("seq") != F.col("_first")))
    reqs = reqs.withColumn("reject_reason",
                           F.coalesce("_pre", F.when(dup, F.lit("duplicate_username"))))
    base = accounts.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    if id_floor is not None:
        base = F.greatest(base, id_floor if isinstance(id_floor, F.Column) else F.lit(id_floor))
    accepted = dense_ids(reqs.where(F.col("reject_reason").isNull()), [F.col("seq").asc()], 0, "_k") \
        .withColumn("user_id", (base + F.col("_k")).cast("long"))
    rejected = reqs.where(F.col("reject_reason").isNotNull()).withColumn(
        "user_id", F.lit(None).cast("long"))
    cols = ["seq", "reject_reason", "user_id"]
    outcomes = _outcome(accepted.select(*cols).unionByName(rejected.select(*cols))) \
        .select("seq", "ok", "reject_reason", "user_id")
    new_rows = accepted.select("user_id", "username", sha256_hex("password").alias("password_hash"),
                               "role", F.lit(True).alias("is_active"))
    return Change(outcomes, as_table(accounts, "accounts").unionByName(as_table(new_rows, "accounts")))


def update_passwords(account_requests: DataFrame, accounts: DataFrame) -> Change:
    """Replace password digests; the last accepted request per account wins."""
    reqs = account_requests.where(F.col("action") == "password")
    known = _ids_of(accounts, "user_id", "_known")
    reqs = reqs.join(known, "user_id", "left")
    reqs = reqs.withColumn("reject_reason", F.coalesce(
        new_password_reason(), first_failure((F.col("_known").isNull(), "not_found"))))
    outcomes = _outcome(reqs).select("seq", "ok", "reject_reason")
    last = reqs.where(F.col("reject_reason").isNull()).groupBy("user_id").agg(
        F.max(F.struct("seq", sha256_hex("password").alias("h"))).alias("_last"))
    table = accounts.join(last, "user_id", "left").withColumn(
        "password_hash", F.coalesce("_last.h", "password_hash"))
    return Change(outcomes, as_table(table, "accounts"))


def set_activation(account_requests: DataFrame, accounts: DataFrame) -> Change:
    """Set is_active from ``activate`` requests; the last accepted request per account wins."""
    reqs = account_requests.where(F.col("action") == "activate")
    known = _ids_of(accounts, "user_id", "_known")
    reqs = reqs.join(known, "user_id", "left").withColumn("reject_reason", first_failure(
        (F.col("_known").isNull(), "not_found"),
        (F.col("is_active").isNull(), "missing_field")))
    outcomes = _outcome(reqs).select("seq", "ok", "reject_reason")
    last = reqs.where(F.col("reject_reason").isNull()).groupBy("user_id").agg(
        F.max(F.struct("seq", "is_active")).alias("_last"))
    table = accounts.join(last, "user_id", "left").withColumn(
        "is_active", F.when(F.col("_last").isNotNull(), F.col("_last.is_active"))
        .otherwise(F.col("is_active")))
    return Change(outcomes, as_table(table, "accounts"))


def delete_accounts(account_requests: DataFrame, accounts: DataFrame, shops: DataFrame) -> Change:
    """Hard-delete accounts; refuse self-deletion and owners of shops (with their count)."""
    reqs = account_requests.where(F.col("action") == "delete")
    known = _ids_of(accounts, "user_id", "_known")
    owned = shops.groupBy(F.col("rep_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_owned"))
    reqs = reqs.join(known, "user_id", "left").join(owned, "user_id", "left")
    reqs = reqs.withColumn("reject_reason", first_failure(
        (F.col("acting_user_id") == F.col("user_id"), "self_delete"),
        (F.col("_owned") > 0, "has_clients"),
        (F.col("_known").isNull(), "not_found")))
    outcomes = _outcome(reqs).select(
        "seq", "ok", "reject_reason",
        F.when(F.col("reject_reason") == "has_clients", F.col("_owned")).cast("long").alias("shop_count"))
    gone = reqs.where(F.col("reject_reason").isNull()).select("user_id")
    return Change(outcomes, as_table(accounts.join(gone, "user_id", "left_anti"), "accounts"))


# ---------------------------------------------------------------- invoices

def invoice_request_reasons(requests: DataFrame, shops: DataFrame,
                            label: str = UNLISTED_PRODUCT_LABEL) -> DataFrame:
    """Requests with ``resolved_product`` and the first failed check (or NULL).

    Order: bad_quantity (NULL or <= 0), bad_price (NULL or < 0; 0 is valid),
    missing_product (resolved product NULL or ''), unknown_client.
    """
    known = _ids_of(shops, "client_id", "_known")
    r = requests.join(known, "client_id", "left").withColumn(
        "resolved_product", resolve_product("product", "custom_product", label))
    return r.withColumn("reject_reason", first_failure(
        (F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity"),
        (F.col("unit_price").isNull() | (F.col("unit_price") < 0), "bad_price"),
        (blank("resolved_product"), "missing_product"),
        (F.col("_known").isNull(), "unknown_client")))


class InvoiceBatch(NamedTuple):
    outcomes: DataFrame
    new_invoices: DataFrame
    rejected: DataFrame


def price_invoice_requests(requests: DataFrame, shops: DataFrame, base_id,
                           label: str = UNLISTED_PRODUCT_LABEL) -> InvoiceBatch:
    """Validate and price requests; accepted ones get ids ``base_id + rank by seq``."""
    r = invoice_request_reasons(requests, shops, label)
    accepted = dense_ids(r.where(F.col("reject_reason").isNull()), [F.col("seq").asc()], 0, "_k") \
        .withColumns({"invoice_id": (F.lit(base_id) if isinstance(base_id, int) else base_id)
                      + F.col("_k"),
                      "amount": F.col("quantity") * F.col("unit_price")})
    accepted = accepted.withColumn("invoice_id", F.col("invoice_id").cast("long"))
    rejected = r.where(F.col("reject_reason").isNotNull())
    cols = ["seq", "reject_reason", "invoice_id", "amount"]
    outcomes = _outcome(
        accepted.select(*cols).unionByName(
            rejected.withColumns({"invoice_id": F.lit(None).cast("long"),
                                  "amount": F.lit(None).cast("double")}).select(*cols))
    ).select("seq", "ok", "reject_reason", "invoice_id", "amount")
    new_rows = accepted.select("invoice_id", "client_id", "amount", "quantity",
                               F.col("requested_at").alias("created_at"), "notes",
                               F.col("resolved_product").alias("product_name"),
                               F.lit(False).alias("is_deleted"))
    quarantine = rejected.select(*[c for c in requests.columns], "reject_reason")
    return InvoiceBatch(outcomes, as_table(new_rows, "invoices"), quarantine)


def create_invoices(invoice_requests: DataFrame, shops: DataFrame, invoices: DataFrame,
                    label: str = UNLISTED_PRODUCT_LABEL) -> InvoiceBatch:
    """Validate, price and number new-invoice requests against the current invoices."""
    base = invoices.agg(F.coalesce(F.max("invoice_id"), F.lit(0))).scalar()
    return price_invoice_requests(invoice_requests, shops, base, label)


def soft_delete_outcomes(deletes: DataFrame, invoices: DataFrame) -> DataFrame:
    """One outcome per delete request against the invoices as they were before.

    ``changed`` is true only for the lowest-seq request of an invoice that
    was not already deleted; repeats and already-deleted invoices are ok but
    unchanged; unknown ids are 'not_found'.
    """
    # Only requested ids are looked up: a semi-join narrows the big table first.
    asked = deletes.select("invoice_id").where(F.col("invoice_id").isNotNull()).distinct()
    state = invoices.join(asked, "invoice_id", "left_semi").groupBy("invoice_id").agg(
        F.max(F.coalesce(F.col("is_deleted") == F.lit(True), F.lit(False))).alias("_was_deleted"))
    first = deletes.groupBy("invoice_id").agg(F.min("seq").alias("_first"))
    r = deletes.join(state, "invoice_id", "left").join(first, "invoice_id", "left")
    found = F.col("_was_deleted").isNotNull()
    return r.select(
        "seq", found.alias("ok"),
        F.when(~found, F.lit("not_found")).alias("reject_reason"),
        F.when(found, (F.col("seq") == F.col("_first")) & ~F.col("_was_deleted")).alias("changed"))


def soft_delete_invoices(invoice_deletes: DataFrame, invoices: DataFrame) -> Change:
    """Set the delete flag on requested invoices and keep the rows (idempotent)."""
    outcomes = soft_delete_outcomes(invoice_deletes, invoices)
    ids = _ids_of(invoice_deletes, "invoice_id", "_hit")
    table = invoices.join(ids, "invoice_id", "left").withColumn(
        "is_deleted", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_deleted")))
    return Change(outcomes, as_table(table, "invoices"))
