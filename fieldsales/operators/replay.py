"""Replay of every change request in request-time order.

Order: by ``requested_at``; equal times go accounts, transfers, shops,
invoices, deletes, then by ``seq``.  Within each request table seq order is
entry order.

The replay has two planes:

* Shop adds and updates, new invoices and invoice deletes never look at
  accounts.  They are resolved in bulk: each is checked against the shops or
  invoices that exist *before its own time* (a time-aware join on the event
  order), so a shop added later does not make an earlier invoice valid.
* Account requests and rep transfers depend on each other: a rep can only be
  deleted once a transfer took the shops away, and a transfer may need an
  account created before it.  All of them are judged at once, from a guess at
  which are accepted, and judged again until no outcome changes.  An outcome
  depends on earlier requests alone, so each round settles at least one more
  link of every chain, and there are as many rounds as the longest chain of
  requests that overturn each other, not as many as requests.

Final shop owners are the latest rep set on each shop (initial, add or
update) carried through every later transfer, so sales keep following shops.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.functions.columns import first_failure, sha256_hex, wall_clock
from fieldsales.operators import changes
from fieldsales.operators.components import checkpointed
from fieldsales.operators.ordering import dense_ids, with_prior_max, with_row_number
from fieldsales.operators.ownership import BEGINNING, follow_moves, with_end
from fieldsales.sources import schemas

KIND_RANK = {"account": 0, "transfer": 1, "shop": 2, "invoice": 3, "delete": 4}
_MIN_SEQ = -(2 ** 63)
_FOR_GOOD = 2 ** 62   # a place after all others


def _at(kind: str) -> Column:
    """The event's place in the replay order, as a comparable struct."""
    return F.struct(F.col("requested_at").alias("t"), F.lit(KIND_RANK[kind]).alias("k"),
                    F.col("seq").alias("s"))


def _earliest() -> Column:
    return F.struct(wall_clock(BEGINNING).alias("t"), F.lit(-1).alias("k"),
                    F.lit(_MIN_SEQ).alias("s"))


class Replay(NamedTuple):
    accounts: DataFrame
    shops: DataFrame
    invoices: DataFrame
    outcomes: DataFrame


# ------------------------------------------------------------------ data plane

def _shop_plane(shop_requests: DataFrame, shops: DataFrame):
    added = changes.add_shops(shop_requests, shops)
    add_at = shop_requests.where(F.col("action") == "add").select("seq", _at("shop").alias("_at"))
    new_ids = added.outcomes.where("ok").join(add_at, "seq").select("client_id", "_at")
    known = (shops.select("client_id", _earliest().alias("_since"))
             .unionByName(new_ids.withColumnRenamed("_at", "_since")))
    known = known.groupBy("client_id").agg(F.min("_since").alias("_since"))
    all_shops = added.table

    ups = shop_requests.where(F.col("action") == "update").withColumn("_at", _at("shop"))
    ups = ups.join(known, "client_id", "left")
    in_time = ups.where(F.col("_since").isNotNull() & (F.col("_since") < F.col("_at")))
    too_early = ups.join(in_time.select("seq"), "seq", "left_anti")
    updated = changes.update_shops(in_time.drop("_at", "_since"), all_shops)
    outcomes = updated.outcomes.unionByName(
        too_early.select("seq", F.lit(False).alias("ok"), F.lit("not_found").alias("reject_reason")))
    shop_outcomes = added.outcomes.select("seq", "ok", "reject_reason").unionByName(outcomes)

    # Every moment a shop's rep is set: on file, added, or updated with a rep.
    accepted_ups = in_time.join(updated.outcomes.where("ok").select("seq"), "seq", "left_semi")
    set_events = (shops.select("client_id", "rep_id", _earliest().alias("_at"))
                  .unionByName(added.table.join(new_ids, "client_id").select("client_id", "rep_id", "_at"))
                  .unionByName(accepted_ups.where(F.col("rep_id").isNotNull())
                               .select("client_id", "rep_id", "_at")))
    return updated.table, known, set_events, shop_outcomes.withColumn("kind", F.lit("shop"))


def _invoice_plane(invoice_requests: DataFrame, invoice_deletes: DataFrame, invoices: DataFrame,
                   all_shops: DataFrame, known_shops: DataFrame):
    reqs = invoice_requests.withColumn("_at", _at("invoice")).join(
        known_shops.withColumnRenamed("_since", "_shop_since"), "client_id", "left")
    r = changes.invoice_request_reasons(reqs, all_shops)
    late_shop = F.col("_shop_since").isNull() | (F.col("_shop_since") >= F.col("_at"))
    r = r.withColumn("reject_reason", F.coalesce("reject_reason", F.when(late_shop, F.lit("unknown_client"))))
    base = invoices.agg(F.coalesce(F.max("invoice_id"), F.lit(0))).scalar()
    accepted = dense_ids(r.where(F.col("reject_reason").isNull()), [F.col("seq").asc()], base, "invoice_id")
    new_rows = accepted.select(
        "invoice_id", "client_id", (F.col("quantity") * F.col("unit_price")).alias("amount"), "quantity",
        F.col("requested_at").alias("created_at"), "notes", F.col("resolved_product").alias("product_name"),
        F.lit(False).alias("is_deleted"), "_at")
    inv_outcomes = accepted.select("seq", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("reject_reason")) \
        .unionByName(r.where(F.col("reject_reason").isNotNull()).select("seq", F.lit(False).alias("ok"),
                                                                        "reject_reason"))

    existing = (invoices.select("invoice_id", F.coalesce(F.col("is_deleted") == F.lit(True), F.lit(False))
                                .alias("_was"), _earliest().alias("_since"))
                .unionByName(new_rows.select("invoice_id", F.lit(False).alias("_was"),
                                             F.col("_at").alias("_since"))))
    existing = existing.groupBy("invoice_id").agg(F.max("_was").alias("_was"), F.min("_since").alias("_since"))
    dels = invoice_deletes.withColumn("_at", _at("delete")).join(existing, "invoice_id", "left")
    found = F.col("_since").isNotNull() & (F.col("_since") < F.col("_at"))
    dels = dels.withColumn("_found", found)
    first = dels.where("_found").groupBy("invoice_id").agg(F.min("seq").alias("_first"))
    dels = dels.join(first, "invoice_id", "left")
    del_outcomes = dels.select("seq", F.col("_found").alias("ok"),
                               F.when(~F.col("_found"), F.lit("not_found")).alias("reject_reason"))
    hit = dels.where("_found").select("invoice_id").distinct().withColumn("_hit", F.lit(True))
    table = (invoices.select(*[f.name for f in schemas.INVOICES.fields])
             .unionByName(new_rows.drop("_at"))
             .join(hit, "invoice_id", "left")
             .withColumn("is_deleted", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_deleted")))
             .drop("_hit"))
    outcomes = inv_outcomes.withColumn("kind", F.lit("invoice")) \
        .unionByName(del_outcomes.withColumn("kind", F.lit("delete")))
    return table, outcomes


# ------------------------------------------------------------------ accounts and transfers
#
# Places order these requests: request n has place 2n, and a shop given to a rep
# between requests n and n + 1 has place 2n + 1.  Rows on file have place 0 or 1.

def _administrative(account_requests: DataFrame, rep_transfers: DataFrame) -> DataFrame:
    """Account requests and transfers in one table with their ``place``.

    ``own_reason`` is why a request fails whatever came before it; ``ok`` is
    the first guess at its outcome.
    """
    transfers = rep_transfers.select(
        "seq", "old_rep_id", "new_rep_id", "acting_user_id", F.lit("transfer").alias("kind"), _at("transfer").alias("at"),
        F.when(F.col("offboard"), "offboard").otherwise("transfer").alias("action"))
    both = account_requests.withColumns({"kind": F.lit("account"), "at": _at("account")}).drop("requested_at") \
        .unionByName(transfers, allowMissingColumns=True)
    action = F.col("action")
    own_reason = (F.when(action == "create", changes.new_account_reason())
                  .when(action == "password", changes.new_password_reason())
                  .when(action == "delete", first_failure((F.col("acting_user_id") == F.col("user_id"), "self_delete")))
                  .when(action == "offboard", first_failure(
                      (F.col("acting_user_id") == F.col("old_rep_id"), "self_delete")))
                  .when(~action.isin("activate", "transfer"), F.lit("unknown_action")))
    return with_row_number(both.withColumn("own_reason", own_reason), [F.col("at").asc()], "n").withColumns(
        {"place": F.col("n") * 2, "ok": F.col("own_reason").isNull()}).drop("n")


def _placed_gifts(set_events: DataFrame, requests: DataFrame) -> DataFrame:
    """Each time a shop was given to a rep (``client_id``, ``rep_id``), from place ``at`` ``until`` the next."""
    rows = set_events.withColumnRenamed("_at", "at").unionByName(requests.select("at", "place"), allowMissingColumns=True)
    placed = with_prior_max(rows, [F.col("at").asc()], "place", "before").where("place IS NULL")
    order = F.struct((F.coalesce("before", F.lit(0)) + 1).alias("place"), "at", "rep_id")
    ended = with_end(placed.select("client_id", "rep_id", order.alias("at")))
    return ended.select("client_id", "rep_id", F.col("at.place").alias("at"), F.col("until.place").alias("until"))


def _facts(accounts: DataFrame, requests: DataFrame, owned: DataFrame) -> DataFrame:
    """What the accepted requests make true: for a ``topic`` and ``key``, a ``value`` from ``place`` on.

    The fact with the greatest ``rank`` holds: the latest, or for the topic
    ``shops`` the one that lasts longest.
    """
    def fact(rows: DataFrame, topic: str, key: str, value: Column) -> DataFrame:
        return rows.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"), "place",
                           F.col("place").alias("rank"), value.cast("string").alias("value"))

    nothing = F.lit(None)
    gone = requests.where("ok AND action IN ('delete', 'offboard')").select(
        F.coalesce("user_id", "old_rep_id").alias("user_id"), "place")
    freed = gone.join(accounts.select("user_id", "username"), "user_id")
    switched = requests.where("ok AND action = 'activate'")
    return (fact(accounts, "role", "user_id", F.coalesce("role", F.lit("")))
            .union(fact(accounts, "name", "username", F.lit("taken")))
            .union(fact(accounts, "active", "user_id", F.col("is_active")))
            .union(fact(switched, "active", "user_id", F.col("is_active")))
            .union(fact(gone, "role", "user_id", nothing))
            .union(fact(freed, "name", "username", nothing))
            .union(owned.select(F.lit("shops"), F.col("rep_id").cast("string"), "at",
                                F.coalesce("until", F.lit(_FOR_GOOD)), nothing.cast("string"))))


def _judged(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """``requests`` with the outcome that follows from ``facts``, and the last guess as ``guess``.

    One sorted pass looks up the latest fact before each question of a request.
    """
    def question(name: str, topic: str, key: str) -> Column:
        return F.struct(F.lit(name).alias("question"), F.lit(topic).alias("topic"),
                        F.col(key).cast("string").alias("key"))

    account = question("account", "role", "user_id")
    questions = (F.when(F.col("action") == "create", F.array(question("name", "name", "username")))
                 .when(F.col("action").isin("password", "activate"), F.array(account))
                 .when(F.col("action") == "delete", F.array(account, question("shops", "shops", "user_id")))
                 .when(F.col("action") == "offboard", F.array(
                     question("account", "role", "old_rep_id"), question("target", "role", "new_rep_id"),
                     question("active", "active", "new_rep_id"))))
    asked = requests.select("place", F.inline(questions))
    rows = asked.unionByName(facts.withColumn("fact", F.struct("topic", "key", "rank", "value")), allowMissingColumns=True)
    # At one place the question comes first: a request does not see its own effect.
    order = [F.col("topic").asc(), F.col("key").asc(), F.col("place").asc(), F.col("question").asc_nulls_last()]
    seen = with_prior_max(rows, order, "fact", "seen").where("question IS NOT NULL")
    known = (F.col("seen.topic") == F.col("topic")) & (F.col("seen.key") == F.col("key"))

    def answer(name: str, value: str) -> Column:
        return F.max(F.when(known & (F.col("question") == name), F.col(value))).alias(f"_{name}")

    answers = seen.groupBy("place").agg(answer("name", "seen.value"), answer("account", "seen.value"),
                                        answer("target", "seen.value"), answer("active", "seen.value"),
                                        answer("shops", "seen.rank"))
    on = {a: F.col("action") == a for a in ("create", "password", "activate", "delete", "offboard")}
    missing = F.col("_account").isNull()
    reason = F.coalesce("own_reason", first_failure(
        (on["create"] & F.col("_name").isNotNull(), "duplicate_username"),
        (on["delete"] & (F.col("_shops") > F.col("place")), "has_clients"),
        ((on["password"] | on["activate"] | on["delete"]) & missing, "not_found"),
        (on["activate"] & F.col("is_active").isNull(), "missing_field"),
        (on["offboard"] & (missing | (F.col("_account") != "Rep")), "not_a_rep"),
        (on["offboard"] & ~((F.col("new_rep_id") != F.col("old_rep_id")) & F.col("_target").eqNullSafe("Rep")
                            & F.col("_active").eqNullSafe("true")), "invalid_target")))
    return (requests.drop("guess", "reject_reason").withColumnRenamed("ok", "guess").join(answers, "place", "left")
            .withColumn("reject_reason", reason).withColumn("ok", F.col("reject_reason").isNull())
            .drop("_name", "_account", "_target", "_active", "_shops"))


def _with_created(accounts: DataFrame, requests: DataFrame, last_id: int) -> DataFrame:
    """Accounts on file and those that accepted requests create, each from its ``place`` on."""
    created = dense_ids(requests.where("ok AND action = 'create'").drop("user_id"), [F.col("place").asc()], last_id, "user_id")
    return accounts.withColumn("place", F.lit(0).cast("long")).unionByName(created.select(
        "user_id", "username", sha256_hex("password").alias("password_hash"), "role", F.lit(True).alias("is_active"), "place"))


def _moves(requests: DataFrame) -> DataFrame:
    return requests.where("ok AND kind = 'transfer'").select("old_rep_id", "new_rep_id", F.col("place").alias("at"))


def replay_changes(accounts: DataFrame, shops: DataFrame, invoices: DataFrame,
                   account_requests: DataFrame, shop_requests: DataFrame,
                   invoice_requests: DataFrame, rep_transfers: DataFrame,
                   invoice_deletes: DataFrame, id_marks: DataFrame | None = None) -> Replay:
    """Apply every request table to the three base tables in request-time order.

    New accounts are numbered after the greatest id in ``id_marks``, if that is
    above those on file.

    Returns the final accounts, shops and invoices, and one outcome row per
    request (``kind``, ``seq``, ``ok``, ``reject_reason``) across all five
    request tables.
    """
    shop_table, known_shops, set_events, shop_outcomes = _shop_plane(shop_requests, shops)
    invoice_table, invoice_outcomes = _invoice_plane(invoice_requests, invoice_deletes, invoices,
                                                     shop_table, known_shops)
    accounts = changes.as_table(accounts, "accounts")
    marks = id_marks if id_marks is not None else accounts.select(F.col("user_id").alias("last_user_id"))
    last_id = changes.last_account_id(accounts, marks).first()[0]

    requests = checkpointed(_administrative(account_requests, rep_transfers))
    gifts = checkpointed(_placed_gifts(set_events, requests))
    # Shops given to one rep over the same stretch are one row for the checks.
    held = checkpointed(gifts.where("until IS NULL OR at < until").select("rep_id", "at", "until").distinct())
    while True:
        everyone = _with_created(accounts, requests, last_id)
        requests = checkpointed(_judged(requests, _facts(everyone, requests, follow_moves(held, _moves(requests)))))
        if requests.where("ok <> guess").isEmpty():
            break

    accepted = requests.where("ok").withColumn("seq", F.col("place"))
    table = changes.update_passwords(accepted, everyone).table
    table = changes.set_activation(accepted, table).table
    gone = accepted.where("action IN ('delete', 'offboard')").select(F.coalesce("user_id", "old_rep_id").alias("user_id"))
    owners = follow_moves(gifts.where("until IS NULL"), _moves(requests)).where("until IS NULL").select(
        "client_id", F.col("rep_id").alias("_rep"))
    final_shops = shop_table.join(owners, "client_id", "left").withColumn(
        "rep_id", F.coalesce("_rep", "rep_id")).select(*[f.name for f in schemas.SHOPS.fields])
    columns = ["kind", "seq", "ok", "reject_reason"]
    outcomes = shop_outcomes.select(columns).unionByName(invoice_outcomes.select(columns)).unionByName(
        requests.select(columns))
    return Replay(table.join(gone, "user_id", "left_anti"), final_shops, invoice_table, outcomes)


def state_rows(result: Replay) -> DataFrame:
    """The three final tables stacked as (table, key, row as JSON); password digests stay out."""
    def one(df: DataFrame, name: str, key: str) -> DataFrame:
        df = df.drop("password_hash")
        return df.select(F.lit(name).alias("table"), F.col(key).alias("key"),
                         F.to_json(F.struct(*df.columns)).alias("row"))
    return (one(result.accounts, "accounts", "user_id")
            .unionByName(one(result.shops, "shops", "client_id"))
            .unionByName(one(result.invoices, "invoices", "invoice_id")))

