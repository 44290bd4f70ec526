"""Invariants over the generated tables: every request gets one outcome, the
number of input partitions changes nothing, totals agree across views."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fieldsales.operators import changes, directory, performance
from fieldsales.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.001"))


def _one_outcome_each(outcomes, requests):
    assert outcomes.count() == requests.count()
    assert outcomes.select("seq").distinct().count() == requests.count()
    assert outcomes.join(requests.select("seq"), "seq", "left_anti").count() == 0


def test_every_request_has_one_outcome(t):
    acts = t.account_requests
    _one_outcome_each(changes.create_accounts(acts, t.accounts).outcomes, acts.where("action = 'create'"))
    _one_outcome_each(changes.update_passwords(acts, t.accounts).outcomes, acts.where("action = 'password'"))
    _one_outcome_each(changes.set_activation(acts, t.accounts).outcomes, acts.where("action = 'activate'"))
    _one_outcome_each(changes.delete_accounts(acts, t.accounts, t.shops).outcomes, acts.where("action = 'delete'"))
    _one_outcome_each(changes.add_shops(t.shop_requests, t.shops).outcomes, t.shop_requests.where("action = 'add'"))
    _one_outcome_each(changes.update_shops(t.shop_requests, t.shops).outcomes,
                      t.shop_requests.where("action = 'update'"))
    _one_outcome_each(changes.transfer_shops(t.rep_transfers, t.shops).outcomes,
                      t.rep_transfers.where("offboard = false"))
    _one_outcome_each(changes.offboard_reps(t.rep_transfers, t.shops, t.accounts).outcomes,
                      t.rep_transfers.where("offboard = true"))
    _one_outcome_each(changes.create_invoices(t.invoice_requests, t.shops, t.invoices).outcomes, t.invoice_requests)
    _one_outcome_each(changes.soft_delete_invoices(t.invoice_deletes, t.invoices).outcomes, t.invoice_deletes)


def test_new_keys_stay_unique(t):
    shops = changes.add_shops(t.shop_requests, t.shops).table
    assert shops.select("client_id").distinct().count() == shops.count()
    assert shops.select("client_code").distinct().count() == shops.count()
    accounts = changes.create_accounts(t.account_requests, t.accounts).table
    assert accounts.select("user_id").distinct().count() == accounts.count()
    ids = changes.create_invoices(t.invoice_requests, t.shops, t.invoices).new_invoices
    assert ids.join(t.invoices, "invoice_id", "left_semi").count() == 0


def test_partitioning_changes_nothing(t):
    def board(parts):
        inv = t.invoices.repartition(parts)
        return sorted(tuple(r) for r in performance.rep_performance(inv, t.shops.repartition(parts), t.accounts)
                      .select("user_id", F.round("total_sales", 4), "total_qty", "invoice_count", "position")
                      .collect())
    assert board(1) == board(7)


def test_views_agree(t):
    total = performance.sales_by_rep(t.invoices, t.shops, t.accounts).agg(F.sum("total_sales")).first()[0]
    by_month = performance.monthly_sales(t.invoices, t.shops, t.accounts).agg(F.sum("total_sales")).first()[0]
    from fieldsales.operators.facts import joined_live
    null_time = joined_live(t.invoices, t.shops, t.accounts).where("created_at is null") \
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0))).first()[0]
    assert total - null_time == pytest.approx(by_month)
    moved = changes.transfer_shops(t.rep_transfers, t.shops).table
    before = performance.per_rep_totals(t.invoices, t.shops).agg(F.sum("total_sales")).first()[0]
    after = performance.per_rep_totals(t.invoices, moved).agg(F.sum("total_sales")).first()[0]
    assert before == pytest.approx(after)


def test_pages_cover_the_client_list_exactly_once(t):
    everyone = directory.shops_with_rep(t.shops, t.accounts)
    pages = directory.shops_page_count(t.shops).first().pages
    seen = []
    for p in range(1, pages + 2):
        seen += [r.client_id for r in directory.shops_page(t.shops, t.accounts, p).collect()]
    assert sorted(seen) == sorted(r.client_id for r in everyone.collect())


def test_keyset_pages_equal_offset_pages(t):
    after, p = None, 1
    while True:
        keyset = [r.client_id for r in directory.shops_page_after(t.shops, t.accounts, after, 17).collect()]
        offset = [r.client_id for r in directory.shops_page(t.shops, t.accounts, p, 17).collect()]
        assert keyset == offset
        if not keyset:
            break
        after, p = keyset[-1], p + 1
