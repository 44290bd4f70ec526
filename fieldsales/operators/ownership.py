"""Who owned a shop when: ownership history, and sales credited by it.

Two kinds of request change owners at their request time: a transfer moves all
shops that a rep owns at that moment, a shop update gives one shop to a rep.
They apply by time; at equal times transfers come first, then lower ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.functions.columns import month_key, wall_clock
from fieldsales.operators.components import checkpointed
from fieldsales.operators.facts import live_invoices
from fieldsales.operators.ordering import with_prior_max, with_prior_value, with_row_number

# Stands for "before any request" where times are compared.
BEGINNING = "0001-01-01 00:00:00"


def _at(time: Column, kind: int, seq: Column) -> Column:
    """A change's place in the order of changes."""
    return F.struct(time.alias("t"), F.lit(kind).alias("kind"), seq.cast("long").alias("seq"))


def with_next_move(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with ``next_at``: when a move first takes from ``rep_id`` what it holds since ``at``.

    One sorted pass finds it, however many moves a rep has.
    """
    taken = moves.select(F.col("old_rep_id").alias("rep_id"), "at", F.struct("old_rep_id", "at").alias("_move"))
    placed = with_prior_value(rows.withColumn("_asks", F.lit(True)).unionByName(taken, allowMissingColumns=True),
                              [F.col("rep_id").asc(), F.col("at").desc(), F.col("_asks").asc_nulls_last()], "_move", "_next")
    return placed.where("_asks").select(
        *rows.columns, F.when(F.col("_next.old_rep_id") == F.col("rep_id"), F.col("_next.at")).alias("next_at"))


def _steps(moves: DataFrame) -> DataFrame:
    """Where each move leads (``rep_id``) and when its shops move on (``next_at``)."""
    return checkpointed(with_next_move(moves.select(F.col("new_rep_id").alias("rep_id"), "at"), moves))


def _transfer_paths(moves: DataFrame) -> DataFrame:
    """For each move, itself and all later moves that its shops then follow.

    Columns ``first`` (``at`` of the move that starts the path), ``rep_id``
    (the owner from ``at`` on) and ``next_at`` (when the path goes on).  Each
    round doubles the known length of all paths.
    """
    steps = _steps(moves)
    paths = steps.select(F.col("at").alias("first"), "rep_id", "at", "next_at")
    jumps = steps.where("next_at IS NOT NULL").select("at", F.col("next_at").alias("to"))
    while not jumps.isEmpty():
        further = jumps.select(F.col("at").alias("start"), "to").join(paths.withColumnRenamed("first", "to"), "to")
        paths = checkpointed(paths.unionByName(further.drop("to").withColumnRenamed("start", "first")))
        jumps = checkpointed(jumps.join(jumps.select(F.col("at").alias("to"), F.col("to").alias("beyond")), "to").select(
            "at", F.col("beyond").alias("to")))
    return paths


def transfer_ends(moves: DataFrame) -> DataFrame:
    """For each move, the last owner (``rep_id``) of the shops it moves, and how many moves took them there.

    Each round doubles the number of moves that are followed.
    """
    ends = _steps(moves).withColumn("hops", F.lit(1))
    while not ends.where("next_at IS NOT NULL").isEmpty():
        rest = ends.select(F.col("at").alias("next_at"), F.col("rep_id").alias("_rep"), F.col("hops").alias("_hops"),
                           F.col("next_at").alias("_next"))
        ends = checkpointed(ends.join(rest, "next_at", "left").select(
            F.coalesce("_rep", "rep_id").alias("rep_id"), "at", F.col("_next").alias("next_at"),
            (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops")))
    return ends.select("at", "rep_id", "hops")


def with_end(given: DataFrame) -> DataFrame:
    """``given`` (``client_id``, ``rep_id``, ``at``) with ``until``, when the same shop is given away next.

    Neighbours are found by row number, so a shop with very many updates stays spread.
    """
    given = with_row_number(given, [F.col("client_id").asc(), F.col("at").asc()], "n")
    following = given.select((F.col("n") - 1).alias("n"), "client_id", F.col("at").alias("until"))
    return given.join(following, ["n", "client_id"], "left").drop("n")


def follow_moves(held: DataFrame, moves: DataFrame) -> DataFrame:
    """Owners of what ``held`` lists, once every move has passed shops on.

    A row of ``held`` says that ``rep_id`` was given something ``at`` a point
    of the order, ``until`` another (null: for good); further columns tell
    rows apart (equal rows count once).  A move (``old_rep_id``, ``new_rep_id``, ``at``) passes on all
    that the old rep has at that point.  No two moves share a point.
    """
    moves = moves.where("old_rep_id <> new_rep_id")
    keys = [c for c in held.columns if c not in ("rep_id", "at", "until")]
    held = checkpointed(with_next_move(held.distinct(), moves).withColumn(
        "moved", F.when(F.col("until").isNull() | (F.col("next_at") < F.col("until")), F.col("next_at"))).drop("next_at"))
    carried = (held.where("moved IS NOT NULL").select(*keys, "until", F.col("moved").alias("first"))
               .join(_transfer_paths(moves), "first").where("until IS NULL OR at < until"))
    return (held.select(*keys, "rep_id", "at", F.least("moved", "until").alias("until"))
            .unionByName(carried.select(*keys, "rep_id", "at", F.least("next_at", "until").alias("until"))))


def ownership_history(shops: DataFrame, rep_transfers: DataFrame, shop_requests: DataFrame) -> DataFrame:
    """Every shop's owners: ``client_id``, ``rep_id``, ``from_time``, ``until_time``.

    ``until_time`` is excluded.  The first owner has no ``from_time``, the
    present one no ``until_time``.  Transfers are not validated; updates count
    when name, address and rep are given and the shop exists.
    """
    given = shop_requests.where("action = 'update' AND name IS NOT NULL AND address IS NOT NULL "
                                "AND rep_id IS NOT NULL").join(shops.select("client_id"), "client_id", "left_semi")
    named = (shops.select("client_id", "rep_id", _at(wall_clock(BEGINNING), -1, F.lit(0)).alias("at"))
             .unionByName(given.select("client_id", "rep_id", _at(F.col("requested_at"), 1, F.col("seq")).alias("at"))))
    moves = rep_transfers.select("old_rep_id", "new_rep_id", _at(F.col("requested_at"), 0, F.col("seq")).alias("at"))
    return follow_moves(with_end(named), moves).where("until IS NULL OR at.t < until.t").select(
        "client_id", "rep_id", F.when(F.col("at.kind") >= 0, F.col("at.t")).alias("from_time"),
        F.col("until.t").alias("until_time"))


def sales_by_owner_at_sale(invoices: DataFrame, history: DataFrame) -> DataFrame:
    """Live sales per month and the rep who owned the shop when it bought.

    Sales of unknown shops have no rep; those without a time have neither rep
    nor month, so the sums over all rows equal those of all live invoices.

    Invoices are summed per shop and month first.  A month in which the shop
    changed hands is split at its first and last change; only sales between
    the two keep their own time.  The sums then meet the history in one
    sorted pass that looks up the latest change before each of them, so a busy
    shop is spread over many tasks.
    """
    month = F.trunc(F.to_date("created_at"), "month")
    changed = history.where("from_time IS NOT NULL").groupBy(
        "client_id", F.trunc(F.to_date("from_time"), "month").alias("month")).agg(
        F.min("from_time").alias("first"), F.max("from_time").alias("last"))
    time = (F.when(F.col("created_at") >= F.col("last"), F.col("last"))
            .when(F.col("created_at") >= F.col("first"), F.col("created_at"))
            .otherwise(F.col("month").cast("timestamp_ntz")))
    # Changes are at most one row per shop and month: a hash table of them spares sorting the invoices.
    sums = (live_invoices(invoices).withColumn("month", month)
            .join(changed.hint("shuffle_hash"), ["client_id", "month"], "left")
            .groupBy("client_id", "month", time.alias("time"))
            .agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("n")))
    since = F.coalesce("from_time", wall_clock(BEGINNING))
    owners = history.select("client_id", since.alias("time"), F.lit(0).alias("kind"),
                            F.struct("client_id", since.alias("time"), "rep_id").alias("owner"))
    rows = owners.unionByName(sums.drop("month").withColumn("kind", F.lit(1)), allowMissingColumns=True)
    placed = with_prior_max(rows, [F.col(c).asc() for c in ("client_id", "time", "kind")], "owner", "latest",
                            rows=invoices.count())
    known = (F.col("latest.client_id") == F.col("client_id")) & F.col("time").isNotNull()
    return (placed.where("kind = 1")
            .groupBy(F.when(known, F.col("latest.rep_id")).alias("rep_id"), month_key("time").alias("month"))
            .agg(F.sum("amount").alias("total_sales"), F.sum("quantity").alias("total_qty"),
                 F.sum("n").alias("invoice_count")))
