"""Trend, forecast and churn scoring on small hand-made series."""

import datetime as dt

import pytest

from fieldsales.operators import trends
from fieldsales.sources import schemas


def _inv(rows):
    return [(i, c, amt, 1, t, "", "ATF", False) for i, (c, amt, t) in enumerate(rows, start=1)]


@pytest.fixture(scope="module")
def tables(spark):
    accounts = spark.createDataFrame([(1, "admin", "x", "Admin", True), (2, "amal", "x", "Rep", True),
                                      (3, "badr", "x", "Rep", True)], schemas.ACCOUNTS)
    shops = spark.createDataFrame([(10, "A", None, "a", 2, "C010", ""), (11, "B", None, "b", 3, "C011", ""),
                                   (12, "C", None, "c", 3, "C012", ""), (13, "D", None, "d", 2, "C013", "")],
                                  schemas.SHOPS)
    m = dt.datetime
    rows = [(10, 100.0, m(2024, 1, 5)), (10, 200.0, m(2024, 2, 5)), (10, 300.0, m(2024, 4, 5)),  # amal, gap in March
            (11, 50.0, m(2024, 3, 1)),                                                             # badr, one month
            (11, 10.0, m(2024, 3, 2)), (11, 10.0, m(2024, 3, 12)), (11, 10.0, m(2024, 3, 22)),
            (12, 5.0, m(2024, 1, 1)), (12, 5.0, m(2024, 1, 31))]
    invoices = spark.createDataFrame(_inv(rows), schemas.INVOICES)
    return invoices, shops, accounts


def test_trend_fills_missing_months_with_zero(tables):
    invoices, shops, accounts = tables
    fit = {r.user_id: r for r in trends.sales_trend_per_rep(invoices, shops, accounts).collect()}
    # amal: x = 0..3, y = 100, 200, 0, 300: Sxy = 1100, Sy = 600 -> slope 40, intercept 90.
    assert fit[2].months == 4 and fit[2].slope == pytest.approx(40.0) and fit[2].intercept == pytest.approx(90.0)
    # badr: January 10 (shop 12), March 80 -> x = 0, 1, 2 with y = 10, 0, 80.
    assert fit[3].months == 3 and fit[3].slope == pytest.approx(35.0)


def test_forecast_extends_the_line_and_never_goes_negative(tables):
    invoices, shops, accounts = tables
    f = {(r.user_id, r.step): r for r in trends.monthly_sales_forecast(invoices, shops, accounts).collect()}
    assert [f[(2, s)].month for s in (1, 2, 3)] == ["2024-05", "2024-06", "2024-07"]
    assert [f[(2, s)].forecast_sales for s in (1, 2, 3)] == pytest.approx([250.0, 290.0, 330.0])
    assert all(r.forecast_sales >= 0 for r in f.values())
    assert f[(2, 1)].method == "linear_trend"


def test_single_month_history_repeats_its_value(spark, tables):
    invoices, shops, accounts = tables
    only = invoices.where("client_id = 11")
    f = {r.step: r for r in trends.monthly_sales_forecast(only, shops, accounts).collect()}
    assert [f[s].forecast_sales for s in (1, 2, 3)] == [80.0, 80.0, 80.0]
    assert f[1].method == "last_value" and f[1].month == "2024-04"


def test_churn_risk_ranks_overdue_shops_higher(tables):
    invoices, shops, _ = tables
    risk = {r.client_id: r for r in trends.shop_churn_risk(invoices, shops, dt.date(2024, 4, 30)).collect()}
    assert risk[13].risk_score == 1.0 and risk[13].buying_days == 0      # never bought
    # Shop 11 buys every 10 days and has been quiet 39 days; shop 10 every ~45 days, quiet 25.
    assert risk[11].expected_gap_days == pytest.approx(7.0)
    assert risk[11].risk_score > risk[10].risk_score
    assert risk[10].risk_band == "low" and risk[11].risk_band == "high"


def test_reorder_interval_and_cohorts(tables):
    invoices, shops, _ = tables
    gaps = {r.client_id: (r.gaps, r.mean_gap_days) for r in trends.shop_reorder_interval(invoices, shops).collect()}
    assert gaps[10] == (2, pytest.approx(91 / 2)) and gaps[12] == (1, 30.0)
    cohorts = {(r.cohort_month, r.month): (r.months_since, r.active_shops)
               for r in trends.shop_cohorts(invoices, shops).collect()}
    assert cohorts[("2024-01", "2024-01")] == (0, 2)
    assert cohorts[("2024-01", "2024-04")] == (3, 1)
    assert cohorts[("2024-03", "2024-03")] == (0, 1)
