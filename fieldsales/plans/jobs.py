"""Runnable jobs: each reads the tables under ``root`` and returns a DataFrame.

Every job has the signature ``job(spark, root, **params)``; parameters have
defaults so each job can run unattended (e.g. from a scheduler).  Period
defaults cover March 2024 and "as of" defaults are 2024-06-30.  Jobs that
write take an explicit output path; exports with no path write below the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.functions.labels import period_bounds, with_sheet_headers
from fieldsales.operators import (changes, directory, duplicates, facts, levels, ownership, performance, quality,
                                  sketches, spelling, suggestions, territories, trends, upkeep)
from fieldsales.operators.components import checkpointed
from fieldsales.session import scratch_path
from fieldsales.sources import loaders, reports
from fieldsales.sources.tables import Tables, table_path

PERIOD_START = dt.date(2024, 3, 1)
PERIOD_END = dt.date(2024, 3, 31)
AS_OF = dt.date(2024, 6, 30)
DORMANT_DAYS = 60
NIGHT = dt.datetime(2026, 6, 30, 18)


def _days(start_date, end_date, preset: str | None, as_of) -> tuple:
    """The given days, or those of a report preset (daily, weekly or monthly) ending on ``as_of``."""
    return period_bounds(preset, as_of) if preset else (start_date, end_date)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ------------------------------------------------------------ leaderboards and summaries

def rep_performance(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.rep_performance(t.invoices, t.shops, t.accounts)


def leaderboard_changes(spark, root, totals_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """The leaderboard as waiting invoice and delete requests will leave it, with each rep's former position.

    ``totals_path`` names totals per shop that an earlier run wrote to
    ``out_path``; the invoice table is then read for changed invoices only.
    """
    t = _t(spark, root)
    totals = checkpointed(spark.read.parquet(totals_path) if totals_path else performance.per_shop_totals(t.invoices))
    asked = t.invoice_deletes.select("invoice_id").distinct()
    deleted = t.invoices.join(asked, "invoice_id", "left_semi")
    created = changes.create_invoices(t.invoice_requests, t.shops, t.invoices).new_invoices
    after = checkpointed(upkeep.updated_totals(totals, deleted, created))
    if out_path:
        after.write.mode("errorifexists").parquet(out_path)
    return upkeep.leaderboard_changes(totals, after, t.shops, t.accounts)


def overall_summary(spark, root) -> DataFrame:
    return performance.overall_summary(_t(spark, root).invoices)


def rep_sales_summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.rep_sales_summary(t.invoices, t.shops, t.accounts)


def total_shops(spark, root) -> DataFrame:
    return performance.total_shops(_t(spark, root).shops)


def shops_per_rep(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.shops_per_rep(t.accounts, t.shops)


def sales_by_rep(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.sales_by_rep(t.invoices, t.shops, t.accounts)


def monthly_sales(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.monthly_sales(t.invoices, t.shops, t.accounts)


def product_quantities(spark, root) -> DataFrame:
    return performance.product_quantities(_t(spark, root).invoices)


def best_selling_products(spark, root, start_date=PERIOD_START, end_date=PERIOD_END) -> DataFrame:
    inv = _t(spark, root).invoices_between(start_date, end_date)
    return performance.best_selling_products(inv, start_date, end_date)


def top_products(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.top_products(t.invoices, t.shops, t.accounts)


def rep_monthly_sales(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.rep_monthly_sales(t.invoices, t.shops, t.accounts)


def product_monthly_quantities(spark, root) -> DataFrame:
    return performance.product_monthly_quantities(_t(spark, root).invoices)


def shop_activity(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.shop_activity(t.shops, t.invoices)


def rep_period_summary(spark, root, as_of=AS_OF) -> DataFrame:
    t = _t(spark, root)
    first = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=max(d for _, d in performance.PRESETS))
    return performance.rep_period_summary(t.accounts, t.shops, t.invoices_between(first, as_of), as_of)


def dormant_shops(spark, root, as_of=AS_OF, days=DORMANT_DAYS) -> DataFrame:
    t = _t(spark, root)
    return performance.dormant_shops(t.shops, t.invoices, as_of, days)


def top_shops_per_rep(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.top_shops_per_rep(t.shops, t.invoices, t.accounts)


def running_sales_per_rep(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.running_sales_per_rep(t.invoices, t.shops, t.accounts)


def month_over_month_growth(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.month_over_month_growth(t.invoices, t.shops, t.accounts)


def admin_dashboard(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.admin_dashboard(t.invoices, t.shops, t.accounts)


def rep_daily_sales(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.rep_daily_sales(t.invoices, t.shops, t.accounts)


def monthly_rep_ranking(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.monthly_rep_ranking(t.invoices, t.shops, t.accounts)


def rep_product_mix(spark, root) -> DataFrame:
    t = _t(spark, root)
    return performance.rep_product_mix(t.invoices, t.shops, t.accounts)


def rep_performance_after_transfers(spark, root) -> DataFrame:
    t = _t(spark, root)
    moved = changes.transfer_shops(t.rep_transfers, t.shops).table
    return performance.rep_leaderboard(t.accounts, performance.per_rep_totals(t.invoices, moved))


# ------------------------------------------------------------ sketches and trends

def approx_distinct_buyers(spark, root) -> DataFrame:
    t = _t(spark, root)
    return sketches.approx_distinct_buyers(t.invoices, t.shops, t.accounts)


def approx_amount_quantiles(spark, root) -> DataFrame:
    t = _t(spark, root)
    return sketches.approx_amount_quantiles(t.invoices, t.shops, t.accounts)


def approx_top_products(spark, root) -> DataFrame:
    return sketches.approx_top_products(_t(spark, root).invoices)


def sales_trend_per_rep(spark, root) -> DataFrame:
    t = _t(spark, root)
    return trends.sales_trend_per_rep(t.invoices, t.shops, t.accounts)


def monthly_sales_forecast(spark, root, as_of=None) -> DataFrame:
    t = _t(spark, root)
    return trends.monthly_sales_forecast(t.invoices, t.shops, t.accounts, as_of)


def shop_reorder_interval(spark, root) -> DataFrame:
    t = _t(spark, root)
    return trends.shop_reorder_interval(t.invoices, t.shops)


def shop_cohorts(spark, root) -> DataFrame:
    t = _t(spark, root)
    return trends.shop_cohorts(t.invoices, t.shops)


def shop_product_suggestions(spark, root, k: int = 3, min_shops: int = 5) -> DataFrame:
    t = _t(spark, root)
    return suggestions.shop_product_suggestions(t.invoices, t.shops, k, min_shops)


def sales_by_owner_at_sale(spark, root, out_root: str | None = None) -> DataFrame:
    """Monthly sales per owner at the time of sale; with ``out_root`` also writes the ownership history."""
    t = _t(spark, root)
    history = ownership.ownership_history(t.shops, t.rep_transfers, t.shop_requests)
    if out_root:
        _write(history, table_path(out_root, "ownership_history"))
    return ownership.sales_by_owner_at_sale(t.invoices, history)


def shop_churn_risk(spark, root, as_of=AS_OF) -> DataFrame:
    t = _t(spark, root)
    return trends.shop_churn_risk(t.invoices, t.shops, as_of)


# ------------------------------------------------------------ facts, reports, views

def invoice_facts(spark, root) -> DataFrame:
    t = _t(spark, root)
    return facts.invoice_facts(t.invoices, t.shops, t.accounts)


def printed_invoices(spark, root) -> DataFrame:
    t = _t(spark, root)
    return facts.printed_invoices(t.invoices, t.shops, t.accounts)


def invoice_ledger(spark, root) -> DataFrame:
    t = _t(spark, root)
    return facts.invoice_ledger(t.invoices, t.shops, t.accounts)


def invoices_by_rep(spark, root) -> DataFrame:
    t = _t(spark, root)
    return facts.invoices_by_rep(t.invoices, t.shops, t.accounts)


def visible_invoices(spark, root, viewer_id: int | None = None) -> DataFrame:
    t = _t(spark, root)
    return facts.visible_invoices(t.accounts, t.shops, t.invoices, viewer_id)


def period_report(spark, root, start_date=PERIOD_START, end_date=PERIOD_END, rep_id=None,
                  preset: str | None = None, as_of=AS_OF) -> DataFrame:
    t = _t(spark, root)
    start_date, end_date = _days(start_date, end_date, preset, as_of)
    return facts.period_report(t.invoices_between(start_date, end_date), t.shops, t.accounts,
                               start_date, end_date, rep_id)


def export_report_csv(spark, root, start_date=PERIOD_START, end_date=PERIOD_END, rep_id=None,
                      out_dir: str | None = None, preset: str | None = None, as_of=AS_OF) -> DataFrame:
    """Write the period report as CSV; returns the rows written (empty when none)."""
    t = _t(spark, root)
    start_date, end_date = _days(start_date, end_date, preset, as_of)
    rep = facts.period_report(t.invoices_between(start_date, end_date), t.shops, t.accounts, start_date, end_date, rep_id,
                              numbered=False)
    out_dir = out_dir or scratch_path(spark, "exports")
    written = reports.export_csv(rep, out_dir, reports.report_name(start_date, end_date, rep_id))
    return written if written is not None else rep.select(*facts.REPORT_COLUMNS)


def export_report_parquet(spark, root, start_date=PERIOD_START, end_date=PERIOD_END,
                          out_dir: str | None = None, preset: str | None = None, as_of=AS_OF) -> DataFrame:
    """Write every rep's extract (one folder per rep name); returns the rows written."""
    t = _t(spark, root)
    start_date, end_date = _days(start_date, end_date, preset, as_of)
    rep = facts.period_report(t.invoices_between(start_date, end_date), t.shops, t.accounts, start_date, end_date, None,
                              numbered=False)
    out_dir = out_dir or scratch_path(spark, "extracts")
    written = reports.export_parquet_by_rep(rep, out_dir)
    return written if written is not None else rep


def _default_stamp(end_date) -> dt.datetime:
    d = end_date if isinstance(end_date, dt.date) else dt.date.fromisoformat(str(end_date))
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time())


def publish_report_replace(spark, root, start_date=PERIOD_START, end_date=PERIOD_END, rep_id=None,
                           sheet_name: str | None = None, now: dt.datetime | None = None,
                           store_path: str | None = None, preset: str | None = None, as_of=AS_OF) -> DataFrame:
    """The sheet's new content; written to ``store_path`` when given.

    ``now`` defaults to midnight after the period, the time a nightly publish
    run stamps.
    """
    t = _t(spark, root)
    start_date, end_date = _days(start_date, end_date, preset, as_of)
    rep = facts.period_report(t.invoices_between(start_date, end_date), t.shops, t.accounts, start_date, end_date, rep_id,
                              numbered=False)
    rows = reports.publish_replace(rep, sheet_name or reports.report_name(start_date, end_date, rep_id),
                                   now or _default_stamp(end_date))
    if store_path:
        reports.write_sheet(rows, store_path,
                            sheet_name or reports.report_name(start_date, end_date, rep_id), "replace")
    return rows


def publish_report_append(spark, root, start_date=PERIOD_START, end_date=PERIOD_END, rep_id=None,
                          store_path: str | None = None, preset: str | None = None, as_of=AS_OF) -> DataFrame:
    """The cumulative sheet after appending the period report.

    With ``store_path`` the report is appended to the sheet in that store, and
    the store's content is returned; an empty report raises ``EmptyReport`` and
    writes nothing.
    """
    t = _t(spark, root)
    start_date, end_date = _days(start_date, end_date, preset, as_of)
    rep = facts.period_report(t.invoices_between(start_date, end_date), t.shops, t.accounts, start_date, end_date, rep_id,
                              numbered=False)
    if not store_path:
        return reports.publish_append(reports.read_sheet(t.report_sheet, reports.CUMULATIVE_SHEET), rep)
    new = reports.sheet_rows(rep, time_as_text=True)
    if not reports.write_sheet(new, store_path, reports.CUMULATIVE_SHEET, "append"):
        raise reports.EmptyReport(f"no invoices from {start_date} to {end_date}: nothing was published")
    return reports.drop_all_null_columns(reports.read_published(spark, store_path, reports.CUMULATIVE_SHEET))


def nightly_reports(spark, root, as_of=NIGHT.date(), now: dt.datetime | str = NIGHT,
                    store_path: str | None = None) -> DataFrame:
    """Daily, weekly and monthly reports of every rep and of all reps, stamped ``now``.

    With ``store_path`` each published sheet is replaced whole in that store;
    a sheet whose report is empty keeps its old rows, as do all other sheets.
    """
    t = _t(spark, root)
    start, end = period_bounds("monthly", as_of)
    rows = facts.preset_reports(t.invoices_between(start, end), t.shops, t.accounts, as_of)
    stamp = reports.stamp_text(now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(now))
    sheets = rows.select("sheet_name", "invoice_id", "created_at", "client_name", "product_name", "quantity",
                         "amount", "rep_name", F.lit(stamp).alias("uploaded_at"))
    if store_path:
        reports.write_sheets(sheets, store_path)
    return sheets


def read_published_report(spark, root, sheet_name: str = reports.CUMULATIVE_SHEET,
                          store_path: str | None = None, arabic_headers: bool = False) -> DataFrame:
    """One published sheet, of the store at ``store_path`` if given, under Arabic headers on request."""
    sheet = (reports.read_published(spark, store_path, sheet_name) if store_path
             else reports.read_sheet(_t(spark, root).report_sheet, sheet_name))
    return with_sheet_headers(sheet) if arabic_headers else sheet


# ------------------------------------------------------------ directory and logins

def shops_with_rep(spark, root) -> DataFrame:
    t = _t(spark, root)
    return directory.shops_with_rep(t.shops, t.accounts)


def shops_page(spark, root, page: int = 1, page_size: int = 20) -> DataFrame:
    t = _t(spark, root)
    return directory.shops_page(t.shops, t.accounts, page, page_size)


def shops_page_count(spark, root, page_size: int = 20) -> DataFrame:
    return directory.shops_page_count(_t(spark, root).shops, page_size)


def shops_by_rep(spark, root) -> DataFrame:
    return directory.shops_by_rep(_t(spark, root).shops)


def shop_by_id(spark, root) -> DataFrame:
    t = _t(spark, root)
    return directory.shop_by_id(t.shops, t.invoice_requests)


def account_by_username(spark, root) -> DataFrame:
    t = _t(spark, root)
    return directory.account_by_username(t.login_attempts, t.accounts)


def list_accounts(spark, root) -> DataFrame:
    return directory.list_accounts(_t(spark, root).accounts)


def active_reps(spark, root, exclude_id=None, include_inactive=False) -> DataFrame:
    return directory.active_reps(_t(spark, root).accounts, exclude_id, include_inactive)


def audit_logins(spark, root) -> DataFrame:
    t = _t(spark, root)
    return directory.audit_logins(t.login_attempts, t.accounts)


def failed_login_summary(spark, root) -> DataFrame:
    t = _t(spark, root)
    return directory.failed_login_summary(t.login_attempts, t.accounts)


def last_invoice_per_shop(spark, root) -> DataFrame:
    t = _t(spark, root)
    return directory.last_invoice_per_shop(t.shops, t.invoices)


def rep_home(spark, root) -> DataFrame:
    t = _t(spark, root)
    return directory.rep_home(t.accounts, t.shops, t.invoices)


def next_client_code(spark, root) -> DataFrame:
    return directory.next_client_code(_t(spark, root).shops)


def rebalance_territories(spark, root) -> DataFrame:
    """Shops to hand to other reps so that no rep sells far more than the rest."""
    t = _t(spark, root)
    return territories.rebalance_territories(t.invoices, t.shops, t.accounts)


def sales_change_points(spark, root) -> DataFrame:
    """Each rep's periods of steady weekly sales, to see when its sales shifted and by how much."""
    t = _t(spark, root)
    return levels.sales_change_points(t.invoices, t.shops, t.accounts)


# ------------------------------------------------------------ data quality

def orphan_rows(spark, root) -> DataFrame:
    t = _t(spark, root)
    return quality.orphan_rows(t.invoices, t.shops, t.accounts)


def malformed_client_codes(spark, root) -> DataFrame:
    return quality.malformed_client_codes(_t(spark, root).shops)


def duplicate_shops(spark, root) -> DataFrame:
    return duplicates.duplicate_shops(_t(spark, root).shops)


def misspelt_duplicate_shops(spark, root) -> DataFrame:
    return spelling.misspelt_duplicate_shops(_t(spark, root).shops)


def duplicate_submissions(spark, root) -> DataFrame:
    return quality.duplicate_submissions(_t(spark, root).invoices)


def report_sheet_dedup(spark, root) -> DataFrame:
    return quality.report_sheet_dedup(_t(spark, root).report_sheet)


def late_invoices(spark, root) -> DataFrame:
    return quality.late_invoices(_t(spark, root).invoices)


def price_outliers(spark, root) -> DataFrame:
    return quality.price_outliers(_t(spark, root).invoices)


def reconcile_published_report(spark, root) -> DataFrame:
    t = _t(spark, root)
    return quality.reconcile_published_report(t.report_sheet, t.invoices)


# ------------------------------------------------------------ change jobs

def _write(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.mode("errorifexists").parquet(path)


def add_shops(spark, root, out_root: str | None = None) -> DataFrame:
    """Outcomes of the add requests; with ``out_root`` also writes the new shops
    table and the rejected requests (quarantine)."""
    t = _t(spark, root)
    ch = changes.add_shops(t.shop_requests, t.shops)
    if out_root:
        _write(ch.table, table_path(out_root, "shops"))
        rejected = t.shop_requests.join(ch.outcomes.where(~F.col("ok")).select("seq", "reject_reason"), "seq")
        _write(rejected, table_path(out_root, "shop_requests_rejected"))
    return ch.outcomes


def update_shops(spark, root, out_root: str | None = None) -> DataFrame:
    """The shops table after the update requests; with ``out_root`` writes it and the outcomes."""
    t = _t(spark, root)
    ch = changes.update_shops(t.shop_requests, t.shops)
    if out_root:
        _write(ch.table, table_path(out_root, "shops"))
        _write(ch.outcomes, table_path(out_root, "shop_update_outcomes"))
    return ch.table


def transfer_shops(spark, root, out_root: str | None = None) -> DataFrame:
    t = _t(spark, root)
    ch = changes.transfer_shops(t.rep_transfers, t.shops)
    if out_root:
        _write(ch.table, table_path(out_root, "shops"))
        _write(ch.outcomes, table_path(out_root, "transfer_outcomes"))
    return ch.table


def offboard_reps(spark, root, out_root: str | None = None) -> DataFrame:
    """Outcomes; with ``out_root`` writes shops first, then accounts."""
    t = _t(spark, root)
    ob = changes.offboard_reps(t.rep_transfers, t.shops, t.accounts)
    if out_root:
        _write(ob.shops, table_path(out_root, "shops"))
        _write_accounts(ob.accounts, t, out_root)
    return ob.outcomes


def _write_accounts(accounts: DataFrame, before: Tables, out_root: str) -> None:
    """Write the accounts, and beside them the id marks with one more: the greatest id issued so far.

    The mark also covers accounts that this run deletes, so their ids never return.
    """
    _write(accounts, table_path(out_root, "accounts"))
    issued = changes.last_account_id(before.accounts.select("user_id").union(accounts.select("user_id")),
                                     before.account_id_marks)
    mark = issued.select("last_user_id", F.localtimestamp().alias("saved_at"))
    _write(before.account_id_marks.unionByName(mark), table_path(out_root, "account_id_marks"))


def create_accounts(spark, root, out_root: str | None = None) -> DataFrame:
    """Outcomes; with ``out_root`` writes the accounts and the greatest id issued."""
    t = _t(spark, root)
    floor = changes.last_account_id(t.accounts, t.account_id_marks).scalar()
    ch = changes.create_accounts(t.account_requests, t.accounts, id_floor=floor)
    if out_root:
        _write_accounts(ch.table, t, out_root)
    return ch.outcomes


def update_passwords(spark, root, out_root: str | None = None) -> DataFrame:
    t = _t(spark, root)
    ch = changes.update_passwords(t.account_requests, t.accounts)
    if out_root:
        _write(ch.table, table_path(out_root, "accounts"))
    return ch.outcomes


def set_activation(spark, root, out_root: str | None = None) -> DataFrame:
    t = _t(spark, root)
    ch = changes.set_activation(t.account_requests, t.accounts)
    if out_root:
        _write(ch.table, table_path(out_root, "accounts"))
        _write(ch.outcomes, table_path(out_root, "activation_outcomes"))
    return directory.list_accounts(ch.table)


def delete_accounts(spark, root, out_root: str | None = None) -> DataFrame:
    t = _t(spark, root)
    ch = changes.delete_accounts(t.account_requests, t.accounts, t.shops)
    if out_root:
        _write_accounts(ch.table, t, out_root)
    return ch.outcomes


def create_invoices(spark, root, out_root: str | None = None, apply: bool = False) -> DataFrame:
    """Outcomes; with ``apply`` accepted invoices join the invoice table in ``root``.

    ``out_root`` puts accepted invoices and quarantined requests elsewhere.
    Either way a rerun skips requests whose seq already has an outcome there,
    so nothing is added twice.
    """
    from fieldsales.streaming import jobs as streaming
    t = _t(spark, root)
    if apply:
        return streaming.stream_create_invoices(spark, root, out_root, apply=True)
    if not out_root:
        return changes.create_invoices(t.invoice_requests, t.shops, t.invoices).outcomes
    streaming.apply_invoice_requests(spark, t.invoice_requests, t.shops, t.invoices, out_root,
                                     batch_id=streaming.next_batch_id(spark, out_root))
    return streaming.read_outcomes(spark, out_root).select("seq", "ok", "reject_reason", "invoice_id", "amount")


def soft_delete_invoices(spark, root, out_root: str | None = None) -> DataFrame:
    t = _t(spark, root)
    ch = changes.soft_delete_invoices(t.invoice_deletes, t.invoices)
    if out_root:
        _write(ch.table, table_path(out_root, "invoices"))
    return ch.outcomes


def apply_change_log(spark, root, out_root: str | None = None) -> DataFrame:
    """Replay every request table in request-time order; the final three tables
    stacked as (table, key, row as JSON).  With ``out_root`` also writes each
    table and the per-request outcomes."""
    from fieldsales.operators import replay
    t = _t(spark, root)
    result = replay.replay_changes(t.accounts, t.shops, t.invoices, t.account_requests, t.shop_requests,
                                   t.invoice_requests, t.rep_transfers, t.invoice_deletes, t.account_id_marks)
    if out_root:
        _write_accounts(result.accounts, t, out_root)
        _write(result.shops, table_path(out_root, "shops"))
        _write(result.invoices, table_path(out_root, "invoices"))
        _write(result.outcomes, table_path(out_root, "request_outcomes"))
    return replay.state_rows(result)


def transfer_chains(spark, root) -> DataFrame:
    t = _t(spark, root)
    return changes.transfer_chains(t.rep_transfers, t.shops)


# ------------------------------------------------------------ loading and bootstrap

def load_invoices(spark, root, out_path: str | None = None) -> DataFrame:
    merged = loaders.load_invoices(spark, table_path(root, "invoices"), table_path(root, "invoices_legacy"))
    if out_path:
        loaders.write_invoices(merged, out_path)
    return merged


# Stored when a bootstrap run is not given a digest: 64 characters that are
# not lower-case hex, so no typed password ever matches and the seeded admin
# stays locked until an administrator sets a real password.
LOCKED_ADMIN_HASH = "!" * 64


def init_tables(spark, root, admin_hash: str = LOCKED_ADMIN_HASH, out_root: str | None = None) -> DataFrame:
    """The accounts table after bootstrap; with ``out_root`` creates the tables there."""
    if out_root:
        return loaders.init_tables(spark, out_root, admin_hash)
    return loaders.ensure_admin(_t(spark, root).accounts, admin_hash)
