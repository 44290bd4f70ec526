"""Jobs given an output folder write their tables; reading them back agrees
with the returned rows, and reruns do not duplicate."""

import os

import pytest

from conftest import data_dir
from fieldsales.plans import jobs
from fieldsales.sources.tables import Tables, table_path


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def _read(spark, out, name):
    return spark.read.parquet(table_path(out, name))


def test_shop_jobs_write_tables(spark, scratch, root):
    t = Tables(spark, root)
    out = os.path.join(scratch, "add")
    outcomes = jobs.add_shops(spark, root, out_root=out)
    accepted = outcomes.where("ok").count()
    assert _read(spark, out, "shops").count() == t.shops.count() + accepted
    assert _read(spark, out, "shop_requests_rejected").count() == outcomes.where("not ok").count()
    out2 = os.path.join(scratch, "update")
    table = jobs.update_shops(spark, root, out_root=out2)
    assert _read(spark, out2, "shops").count() == table.count() == t.shops.count()
    assert _read(spark, out2, "shop_update_outcomes").count() == t.shop_requests.where("action = 'update'").count()


def test_offboarding_writes_shops_and_accounts(spark, scratch, root):
    out = os.path.join(scratch, "offboard")
    outcomes = jobs.offboard_reps(spark, root, out_root=out)
    gone = {r.seq for r in outcomes.where("ok").collect()}
    accounts = _read(spark, out, "accounts")
    t = Tables(spark, root)
    assert accounts.count() == t.accounts.count() - len(gone)
    owners = {r.rep_id for r in _read(spark, out, "shops").select("rep_id").distinct().collect()}
    leavers = {r.old_rep_id for r in t.rep_transfers.where("offboard").collect() if r.seq in gone}
    assert not owners & leavers


def test_account_jobs_write_accounts(spark, scratch, root):
    t = Tables(spark, root)
    for name in ("create_accounts", "update_passwords", "set_activation", "delete_accounts"):
        out = os.path.join(scratch, name)
        getattr(jobs, name)(spark, root, out_root=out)
        written = _read(spark, out, "accounts")
        assert written.columns == t.accounts.columns
        assert written.select("user_id").distinct().count() == written.count()


def test_invoice_jobs_write_and_rerun_safely(spark, scratch, root):
    t = Tables(spark, root)
    out = os.path.join(scratch, "invoices")
    first = jobs.create_invoices(spark, root, out_root=out)
    again = jobs.create_invoices(spark, root, out_root=out)
    assert first.count() == again.count() == t.invoice_requests.count()
    new = spark.read.parquet(os.path.join(out, "invoices"))
    assert new.count() == first.where("ok").count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == first.where("not ok").count()
    out2 = os.path.join(scratch, "deletes")
    jobs.soft_delete_invoices(spark, root, out_root=out2)
    flags = _read(spark, out2, "invoices")
    assert flags.count() == t.invoices.count()
    asked = t.invoice_deletes.join(t.invoices, "invoice_id", "left_semi").select("invoice_id").distinct()
    assert flags.join(asked, "invoice_id", "left_semi").where("is_deleted").count() == asked.count()


def test_loading_and_replay_write_tables(spark, scratch, root):
    t = Tables(spark, root)
    out = os.path.join(scratch, "merged")
    merged = jobs.load_invoices(spark, root, out_path=out)
    assert spark.read.parquet(out).count() == merged.count() == t.invoices.count() + t.invoices_legacy.count()
    out2 = os.path.join(scratch, "replayed")
    state = jobs.apply_change_log(spark, root, out_root=out2)
    for name in ("accounts", "shops", "invoices"):
        assert _read(spark, out2, name).count() == state.where(f"table = '{name}'").count()
    outcomes = _read(spark, out2, "request_outcomes")
    requests = sum(getattr(t, n).count() for n in ("account_requests", "shop_requests", "invoice_requests",
                                                   "rep_transfers", "invoice_deletes"))
    assert outcomes.count() == requests
