"""Approximate aggregates with bounded, mergeable state.

Each sketch is built per group with Spark's partial aggregation, so its state
per task is fixed in size whatever the group's row count, and a group holding
a third of all rows is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.functions.columns import month_key
from fieldsales.operators.facts import joined_live, live_invoices
from fieldsales.session import checkpoint_root

# HyperLogLog register count 2^14: relative standard error about 0.8%, and the
# sketch keeps exact coupon lists for small sets.
HLL_LG_K = 14
# Rank error of percentile_approx is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def buyer_sketches(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """One HLL sketch of buying shops per (rep, month), as binary ``sketch``.

    The sketches are mergeable: distinct buyers over a quarter, a year or
    several reps come from ``hll_union_agg`` over the stored monthly sketches,
    without reading invoices again (see :func:`merged_buyers`).
    """
    return _monthly_buyers(invoices, shops, accounts).groupBy("user_id", "month").agg(
        F.hll_sketch_agg("client_id", HLL_LG_K).alias("sketch"))


def _monthly_buyers(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each (rep, month, shop) with a live invoice, once; reduced to shop and month before the joins."""
    pairs = (live_invoices(invoices).where(F.col("created_at").isNotNull())
             .select("client_id", month_key("created_at").alias("month")).distinct())
    sr = shops.select("client_id", "rep_id").join(
        accounts.select(F.col("user_id").alias("rep_id")), "rep_id")
    return pairs.join(sr, "client_id").select(F.col("rep_id").alias("user_id"), "month", "client_id")


def merged_buyers(sketches: DataFrame, keys: list) -> DataFrame:
    """Estimated distinct buyers per ``keys`` by merging monthly sketches."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("buyers"))


def approx_distinct_buyers(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct buying shops per (rep, month).

    Each shop has one row per month by then, so counting is exact and cheaper
    than a sketch; sketches serve to merge periods.
    """
    return _monthly_buyers(invoices, shops, accounts).groupBy("user_id", "month").agg(
        F.count(F.lit(1)).cast("double").alias("buyers"))


def approx_amount_quantiles(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of invoice amount per rep (actual values)."""
    j = joined_live(invoices, shops, accounts)
    g = j.groupBy(F.col("rep_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return g.select("user_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


HEAVY_SHARE = 0.01


def approx_top_products(invoices: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products with at least ``share`` of all units sold (live invoices, no join).

    Per-product unit sums are combined map-side; the grand total comes from a
    scalar subquery over the same live rows, so no row is dropped and the
    reported counts are exact (well within the allowed error).
    """
    per = live_invoices(invoices).groupBy("product_name").agg(F.sum("quantity").alias("_q"))
    # One row per product, used twice (the grand total and the filter): computed once.
    checkpoint_root(per.sparkSession)
    per = per.checkpoint(eager=True)
    total = per.agg(F.sum("_q")).scalar()
    return per.where(F.col("_q") >= total * F.lit(share)).select(
        "product_name", F.col("_q").cast("double").alias("est_qty"))
