"""Keeping the leaderboard current from changes alone.

Sales per shop are kept as a small table.  When invoices are created, edited,
deleted or moved to another shop, only their old and new rows are read: the old
ones are taken back from the totals and the new ones added.  Shops are matched to
reps last, so a shop that changes hands needs no invoice at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.operators.performance import per_shop_totals, rep_leaderboard

TOTALS = ("total_sales", "total_qty", "invoice_count")


def updated_totals(totals: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Totals per shop once the invoices ``before`` have become those in ``after``.

    A new invoice has no row in ``before``; one that is removed has none in
    ``after``.  A shop without live invoices left has no totals, whatever
    rounding its sales went through.
    """
    taken = per_shop_totals(before).select("client_id", *[(-F.col(c)).alias(c) for c in TOTALS])
    changed = totals.select("client_id", *TOTALS).unionByName(taken).unionByName(per_shop_totals(after))
    return changed.groupBy("client_id").agg(*[F.sum(c).alias(c) for c in TOTALS]).where("invoice_count > 0")


def leaderboard(totals: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rep leaderboard from totals per shop."""
    per_rep = totals.join(shops.select("client_id", "rep_id"), "client_id").groupBy("rep_id").agg(
        *[F.sum(c).alias(c) for c in TOTALS])
    return rep_leaderboard(accounts, per_rep)


def leaderboard_changes(totals: DataFrame, new_totals: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """The new leaderboard, with each rep's former position and the change of its sales."""
    former = leaderboard(totals, shops, accounts).select(
        "user_id", F.col("position").alias("former_position"), F.col("total_sales").alias("_former"))
    return leaderboard(new_totals, shops, accounts).join(former, "user_id").withColumn(
        "sales_change", F.col("total_sales") - F.col("_former")).drop("_former")
