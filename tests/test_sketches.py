"""Approximate jobs against exact answers computed by brute force on sf0.01."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from fieldsales.operators import facts, sketches
from fieldsales.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


def test_distinct_buyers_within_bounds(t):
    est = {(r.user_id, r.month): r.buyers for r in
           sketches.approx_distinct_buyers(t.invoices, t.shops, t.accounts).collect()}
    j = facts.joined_live(t.invoices.where("created_at is not null"), t.shops, t.accounts)
    exact = {(r.rep_id, r.m): r.n for r in j.groupBy("rep_id", F.date_format("created_at", "yyyy-MM").alias("m"))
             .agg(F.countDistinct("client_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_amount_quantiles_are_actual_values_near_the_ranks(t):
    got = {r.user_id: r for r in sketches.approx_amount_quantiles(t.invoices, t.shops, t.accounts).collect()}
    j = facts.joined_live(t.invoices, t.shops, t.accounts).select("rep_id", "amount")
    ranked = j.withColumn("rk", F.row_number().over(Window.partitionBy("rep_id").orderBy("amount")))
    by_rep = {}
    for r in ranked.collect():
        by_rep.setdefault(r.rep_id, []).append((r.rk, r.amount))
    for rep, pairs in by_rep.items():
        n = len(pairs)
        assert got[rep].n == n
        tol = max(1, 0.01 * n)
        for p, v in ((0.5, got[rep].p50), (0.9, got[rep].p90)):
            target = math.ceil(p * n)
            ranks = [rk for rk, a in pairs if a == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_heavy_hitters_thresholds(t):
    live = t.invoices.where("is_deleted = false")
    total = live.agg(F.sum("quantity")).first()[0]
    exact = {r.product_name: r.q for r in live.groupBy("product_name").agg(F.sum("quantity").alias("q")).collect()}
    got = {r.product_name: r.est_qty for r in sketches.approx_top_products(t.invoices).collect()}
    for p, q in exact.items():
        if q >= 0.01 * total:
            assert p in got and abs(got[p] - q) <= 0.001 * total
        if q < 0.009 * total:
            assert p not in got


def test_monthly_sketches_merge_into_yearly_counts(t):
    sk = sketches.buyer_sketches(t.invoices, t.shops, t.accounts).withColumn("year", F.substring("month", 1, 4))
    est = {(r.user_id, r.year): r.buyers for r in sketches.merged_buyers(sk, ["user_id", "year"]).collect()}
    j = facts.joined_live(t.invoices.where("created_at is not null"), t.shops, t.accounts)
    exact = {(r.rep_id, r.y): r.n for r in j.groupBy("rep_id", F.date_format("created_at", "yyyy").alias("y"))
             .agg(F.countDistinct("client_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n
