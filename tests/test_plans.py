"""Physical plans: built-in expressions only, no accidental products, pushdown."""

import pytest

from conftest import data_dir
from fieldsales.plans import jobs

BATCH_JOBS = [
    "rep_performance", "overall_summary", "rep_sales_summary", "total_shops", "shops_per_rep",
    "sales_by_rep", "monthly_sales", "product_quantities", "best_selling_products", "top_products",
    "approx_distinct_buyers", "approx_amount_quantiles", "approx_top_products", "sales_trend_per_rep",
    "monthly_sales_forecast", "shop_churn_risk", "rep_performance_after_transfers", "update_shops",
    "transfer_shops", "offboard_reps", "update_passwords", "set_activation", "delete_accounts",
    "audit_logins", "next_client_code", "load_invoices", "soft_delete_invoices", "period_report",
    "publish_report_replace", "read_published_report", "invoice_facts", "invoice_ledger",
    "shops_with_rep", "shops_page", "shops_page_count", "shops_by_rep", "shop_by_id",
    "account_by_username", "list_accounts", "active_reps", "invoices_by_rep", "visible_invoices",
    "last_invoice_per_shop", "orphan_rows", "malformed_client_codes", "duplicate_submissions",
    "report_sheet_dedup", "late_invoices", "price_outliers", "failed_login_summary",
    "shop_reorder_interval", "reconcile_published_report", "admin_dashboard", "rep_home",
    "rep_period_summary", "rep_monthly_sales", "product_monthly_quantities", "shop_activity",
    "dormant_shops", "top_shops_per_rep", "running_sales_per_rep", "month_over_month_growth",
    "rep_product_mix", "shop_cohorts", "rep_daily_sales", "monthly_rep_ranking",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_and_no_accidental_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_invoice_scans_are_pruned_and_filtered(spark):
    import datetime as dt

    from fieldsales.operators import facts
    from fieldsales.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.001"))
    start, end = dt.date(2024, 3, 1), dt.date(2024, 3, 31)
    # The rows before numbering: the numbered report reads them back from its checkpoint.
    plan = _plan(facts.period_report(t.invoices_between(start, end), t.shops, t.accounts, start, end,
                                     numbered=False))
    assert "PushedFilters: [IsNotNull(created_at)" in plan
    assert "GreaterThanOrEqual(created_at,2024-03-01T00:00)" in plan
    leaderboard = _plan(jobs.rep_performance(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<client_id:bigint,amount:double,quantity:bigint,is_deleted:boolean>" in leaderboard
