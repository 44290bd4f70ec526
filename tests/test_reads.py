"""Read jobs on the small hand-made business, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldsales.operators import directory, facts, performance, sketches
from fieldsales.sources import schemas
from small_tables import frames, rows

AS_OF = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def test_rep_performance_keeps_zero_sales_reps(t):
    inv, shops, acc = t
    out = performance.rep_performance(inv, shops, acc).orderBy("position")
    assert rows(out, "username", "total_sales", "total_qty", "invoice_count", "position") == [
        ("amal", 255.5, 22, 5, 1), ("badr", 225.5, 10, 2, 2), ("dina", 40.0, 4, 1, 3),
        ("emad", 0.0, 0, 0, 4), ("fadi", 0.0, 0, 0, 5)]


def test_overall_summary_counts_orphans_and_empty_is_zero(spark, t):
    inv, _, _ = t
    assert rows(performance.overall_summary(inv), "total_sales", "total_qty", "invoice_count") == [
        (596.0, 44, 11)]
    empty = spark.createDataFrame([], schemas.INVOICES)
    assert rows(performance.overall_summary(empty), "total_sales", "total_qty", "invoice_count") == [
        (0.0, 0, 0)]


def test_rep_sales_summary_and_shops_per_rep(t):
    inv, shops, acc = t
    s = {r.user_id: (r.total_sales, r.total_qty, r.invoice_count)
         for r in performance.rep_sales_summary(inv, shops, acc).collect()}
    assert s[2] == (255.5, 22, 5) and s[1] == (60.0, 6, 1) and s[5] == (0.0, 0, 0)
    assert sorted(rows(performance.shops_per_rep(acc, shops), "user_id", "shop_count")) == [
        (1, 1), (2, 3), (3, 1), (4, 1), (5, 0), (6, 1)]


def test_sales_by_rep_and_monthly_sales(t):
    inv, shops, acc = t
    assert rows(performance.sales_by_rep(inv, shops, acc).orderBy("position"), "username", "total_sales") == [
        ("amal", 255.5), ("badr", 225.5), ("admin", 60.0), ("dina", 40.0)]
    assert sorted(rows(performance.monthly_sales(inv, shops, acc), "month", "total_sales")) == [
        ("2024-01", 100.0), ("2024-02", 50.0), ("2024-03", 371.0), ("2024-04", 60.0)]


@pytest.mark.parametrize("days,expected", [(0, [8, 7]), (7, [8, 7, 6, 5]), (30, [8, 7, 6, 5, 4, 3])])
def test_period_report_presets_are_inclusive(t, days, expected):
    inv, shops, acc = t
    rep = facts.period_report(inv, shops, acc, AS_OF - dt.timedelta(days=days), AS_OF)
    assert [r.invoice_id for r in rep.orderBy("row_rank").collect()] == expected


def test_period_report_reversed_range_and_rep_filter(t):
    inv, shops, acc = t
    assert facts.period_report(inv, shops, acc, AS_OF, AS_OF - dt.timedelta(days=1)).count() == 0
    one = facts.period_report(inv, shops, acc, dt.date(2024, 1, 1), AS_OF, rep_id=3)
    assert sorted(r.invoice_id for r in one.collect()) == [4, 5]


def test_invoice_facts_and_rep_history_order(t):
    inv, shops, acc = t
    f = facts.invoice_facts(inv, shops, acc).orderBy("row_rank")
    assert [r.invoice_id for r in f.collect()] == [1, 2, 3, 4, 5, 6, 7, 8, 11]
    assert f.where("invoice_id = 5").first().product_name == ""
    h = facts.invoices_by_rep(inv, shops, acc).where("rep_id = 2").orderBy("row_rank")
    assert [r.invoice_id for r in h.collect()] == [8, 7, 3, 2, 1]


def test_active_reps_options(t):
    _, _, acc = t
    assert sorted(r.user_id for r in directory.active_reps(acc).collect()) == [2, 3, 5, 6]
    assert sorted(r.user_id for r in directory.active_reps(acc, exclude_id=3).collect()) == [2, 5, 6]
    assert sorted(r.user_id for r in directory.active_reps(acc, include_inactive=True).collect()) == [
        2, 3, 4, 5, 6]


def test_product_rankings(t):
    inv, shops, acc = t
    best = performance.best_selling_products(inv, dt.date(2024, 3, 1), AS_OF).orderBy("position")
    assert rows(best, "product_name", "total_qty") == [
        ("Hydraulic", 8), ("", 4), ("Brake", 3), ("Gear", 3), (None, 2)]
    top = performance.top_products(inv, shops, acc).orderBy("position")
    assert rows(top, "product_name", "total_qty") == [
        ("ATF", 17), ("Gear", 8), ("Hydraulic", 8), ("", 6), ("Brake", 3)]


def test_pages_cover_the_client_list_once(t):
    _, shops, acc = t
    assert [r.client_id for r in directory.shops_page(shops, acc, 3, 3).collect()] == [7]
    seen = [r.client_id for p in range(1, 5) for r in directory.shops_page(shops, acc, p, 3).collect()]
    assert seen == [1, 2, 3, 4, 5, 6, 7]
    assert rows(directory.shops_page_count(shops, 3), "shop_count", "pages") == [(8, 3)]


def test_latest_invoice_per_shop_breaks_time_ties_by_id(t):
    inv, shops, _ = t
    got = dict(rows(directory.last_invoice_per_shop(shops, inv), "client_id", "invoice_id"))
    assert got == {1: 8, 2: 3, 3: 5, 4: 6, 5: None, 6: 11, 7: None, 8: 12}


def test_next_client_code_is_numeric_and_defaults(spark, t):
    _, shops, _ = t
    assert directory.next_client_code(shops).first().next_code == "C1001"
    assert directory.next_client_code(spark.createDataFrame([], schemas.SHOPS)).first().next_code == "C001"
    odd = spark.createDataFrame([(1, "a", None, "b", 1, "C007", None), (2, "a", None, "b", 1, "c900", None),
                                 (3, "a", None, "b", 1, "C-17", None), (4, "a", None, "b", 1, "C12 ", None)],
                                schemas.SHOPS)
    assert directory.next_client_code(odd).first().next_code == "C008"


def test_login_checks_are_exact(spark):
    # Made-up accounts and digests for the test.
    acc = spark.createDataFrame([(1, "admin", "ab" * 32, "Admin", True), (2, "sami", "cd" * 32, "Rep", None)],
                                schemas.ACCOUNTS)
    att = spark.createDataFrame([
        (1, "admin", "ab" * 32, dt.datetime(2024, 1, 1, 9)),   # granted
        (2, "ADMIN", "ab" * 32, dt.datetime(2024, 1, 1, 9)),   # case differs
        (3, "admin ", "ab" * 32, dt.datetime(2024, 1, 1, 9)),  # trailing space
        (4, "admin", "AB" * 32, dt.datetime(2024, 1, 1, 9)),   # upper-case hex
        (5, "sami", "cd" * 32, dt.datetime(2024, 1, 2, 9)),    # NULL active flag
        (6, "admin", None, dt.datetime(2024, 1, 2, 9)),
    ], schemas.LOGIN_ATTEMPTS)
    got = sorted(rows(directory.audit_logins(att, acc), "attempt_id", "ok", "user_id", "role"))
    assert got == [(1, True, 1, "Admin"), (2, False, None, None), (3, False, None, None),
                   (4, False, None, None), (5, False, None, None), (6, False, None, None)]
    summary = sorted(rows(directory.failed_login_summary(att, acc), "username", "day", "attempts", "failures"))
    assert ("admin", dt.date(2024, 1, 1), 2, 1) in summary


def test_approximate_sketches_against_exact_counts(spark, t):
    inv, shops, acc = t
    est = {(r.user_id, r.month): r.buyers for r in sketches.approx_distinct_buyers(inv, shops, acc).collect()}
    exact = {(r.rep_id, r.m): r.n for r in facts.joined_live(inv, shops, acc)
             .groupBy("rep_id", F.date_format("created_at", "yyyy-MM").alias("m"))
             .agg(F.countDistinct("client_id").alias("n")).collect()}
    assert est == {k: float(v) for k, v in exact.items()}
    q = {r.user_id: (r.n, r.p50, r.p90) for r in sketches.approx_amount_quantiles(inv, shops, acc).collect()}
    assert q[2] == (5, 50.0, 100.0)
    heavy = {r.product_name: r.est_qty for r in sketches.approx_top_products(inv).collect()}
    assert heavy["ATF"] == 17.0 and "Coolant" in heavy


def test_exact_median_matches_numpy_with_ties_and_a_hot_group(spark):
    import random
    import statistics

    from fieldsales.operators.quality import exact_median
    rnd = random.Random(7)
    data = [("hot", float(rnd.choice([1, 2, 2, 3, 5, 8]))) for _ in range(5000)]
    data += [("even", v) for v in (1.0, 4.0, 2.0, 10.0)]
    data += [("one", 3.5), ("spread", None)] + [("spread", rnd.uniform(0, 100)) for _ in range(999)]
    df = spark.createDataFrame(data, "k string, v double")
    got = dict(rows(exact_median(df, "k", "v", "m", accuracy=50), "k", "m"))
    groups = {}
    for k, v in data:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert got == pytest.approx({k: statistics.median(vs) for k, vs in groups.items()})
