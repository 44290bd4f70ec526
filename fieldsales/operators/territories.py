"""Balancing territories: which shops should change hands so that no rep sells far more than the rest.

The moved shops and the room of the receiving reps are laid out along two lines
of money, one after another.  A shop goes to the rep in whose room it begins.
Room only reaches the mean and no moved shop is larger than the gap between mean
and limit, so a rep whose last shop begins at the very end of its room still
stays within the limit; and what reps above the limit give up never exceeds the
room below the mean.  One sorted pass thus places every shop, with no rounds of
bidding and no rep's shops in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.operators.components import checkpointed
from fieldsales.operators.facts import live_invoices
from fieldsales.operators.ordering import with_prior_sum, with_prior_value

MONEY = "decimal(30, 6)"   # sums in any order are then equal


def rebalance_territories(invoices: DataFrame, shops: DataFrame, accounts: DataFrame, slack: float = 0.1) -> DataFrame:
    """Shops to hand over: ``client_id``, ``from_rep_id``, ``to_rep_id`` and the shop's ``sales``.

    Active reps count, with the live sales of their shops; shops that sell more
    than an average rep are house accounts and stay out.  Reps above the limit
    (the mean and ``slack`` of it) give up shops, best sellers first, until
    they are within it or have no suitable shop left.  A shop suits if it has
    sales of at most ``slack`` of the mean.  Receivers end within the limit.
    """
    reps = accounts.where("role = 'Rep' AND is_active").select(F.col("user_id").alias("rep_id"))
    sold = live_invoices(invoices).groupBy("client_id").agg(F.sum("amount").alias("sales"))
    owned = checkpointed(shops.select("client_id", "rep_id").join(reps, "rep_id").join(sold, "client_id"))
    n = F.greatest(reps.agg(F.count(F.lit(1))).scalar(), F.lit(1))
    owned = owned.where(F.col("sales") <= owned.agg(F.sum("sales")).scalar() / n)
    mean = F.coalesce(owned.agg(F.sum("sales")).scalar(), F.lit(0.0)) / n
    # One row per rep from here on, with the mean beside it.
    loads = checkpointed(reps.join(owned.groupBy("rep_id").agg(F.sum("sales").alias("load")), "rep_id", "left").select(
        "rep_id", F.coalesce("load", F.lit(0.0)).alias("load"), mean.alias("mean")))
    above = F.col("load") > F.col("mean") * (1 + slack)
    suitable = owned.join(loads.where(above), "rep_id").where("sales > 0").where(F.col("sales") <= F.col("mean") * slack).select(
        "client_id", "rep_id", "sales", F.col("sales").cast(MONEY).alias("money"),
        (F.col("load") - F.col("mean") * (1 + slack)).cast(MONEY).alias("surplus"))
    order = [F.col("rep_id").asc(), F.col("sales").desc(), F.col("client_id").asc()]
    placed = with_prior_sum(suitable, order, "money", "place")
    start = placed.groupBy("rep_id").agg(F.min("place").alias("start"))
    moved = checkpointed(placed.join(start, "rep_id").withColumn("before", F.col("place") - F.col("start")).where("before < surplus"))
    given = moved.groupBy("rep_id").agg(F.sum("money").alias("given"))

    def line(rows: DataFrame, length: str) -> DataFrame:
        """Where each rep begins on the line; there are as many rows as reps."""
        before = Window.orderBy("rep_id").rowsBetween(Window.unboundedPreceding, -1)
        return rows.select("rep_id", F.coalesce(F.sum(length).over(before), F.lit(0)).cast(MONEY).alias("begins"))

    room = loads.where(~above).withColumn("room", (F.col("mean") - F.col("load")).cast(MONEY)).where("room > 0")
    offers = moved.join(line(given, "given"), "rep_id").select(
        "client_id", F.col("rep_id").alias("from_rep_id"), "sales", (F.col("begins") + F.col("before")).cast(MONEY).alias("at"))
    receivers = line(room, "room").select(F.col("begins").alias("at"), F.col("rep_id").alias("receiver"))
    met = with_prior_value(offers.unionByName(receivers, allowMissingColumns=True),
                           [F.col("at").asc(), F.col("receiver").asc_nulls_last(), F.col("client_id").asc()], "receiver", "to_rep_id")
    return met.where("client_id IS NOT NULL").select("client_id", "from_rep_id", "to_rep_id", "sales")
