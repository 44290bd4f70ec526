"""A business from its first day: bootstrap, accounts, new invoices, deletions and zone-free times.  All rows are made up."""

import datetime as dt
import os

import pytest

from fieldsales.operators import changes
from fieldsales.plans import jobs
from fieldsales.sources import schemas
from fieldsales.sources.tables import table_path
from fieldsales.streaming import jobs as streaming
from small_tables import frames, ts


def add(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(table_path(root, name))


def totals(spark, root):
    r = jobs.overall_summary(spark, root).first()
    return r.invoice_count, r.total_sales


def test_created_and_deleted_invoices_show_in_every_figure(spark, scratch):
    for df, name in zip(frames(spark), ("invoices", "shops", "accounts")):
        df.coalesce(1).write.parquet(table_path(scratch, name))
    n, sales = totals(spark, scratch)
    add(spark, scratch, "invoice_requests", [(1, 3, 4, 2.5, "ATF", None, "", 2, ts("2024-05-01 10:00:00")),
                                             (2, 3, 0, 2.5, "ATF", None, "", 2, ts("2024-05-01 10:00:00"))])
    assert {(r.seq, r.ok, r.invoice_id) for r in jobs.create_invoices(spark, scratch, apply=True).collect()} == {
        (1, True, 14), (2, False, None)}
    assert totals(spark, scratch) == (n + 1, sales + 10)
    # A later run takes only what has arrived since, and its ids go on.
    add(spark, scratch, "invoice_requests", [(3, 1, 1, 7.0, "Gear", None, "", 2, ts("2024-05-02 10:00:00"))])
    for _ in range(2):
        assert {r.invoice_id for r in jobs.create_invoices(spark, scratch, apply=True).where("ok").collect()} == {14, 15}
        assert totals(spark, scratch) == (n + 2, sales + 17)
    report = jobs.period_report(spark, scratch, start_date="2024-05-01", end_date="2024-05-31").collect()
    assert [r.invoice_id for r in report] == [15, 14]

    add(spark, scratch, "invoice_deletes", [(1, 14, 1, ts("2024-05-03 10:00:00")), (2, 1, 1, ts("2024-05-03 10:00:00"))])
    found = streaming.stream_soft_deletes(spark, scratch, apply=True).collect()
    assert {(r.seq, r.ok, r.changed) for r in found} == {(1, True, True), (2, True, True)}
    assert totals(spark, scratch) == (n, sales + 7 - 100)
    add(spark, scratch, "invoice_deletes", [(3, 14, 1, ts("2024-05-04 10:00:00"))])
    found = streaming.stream_soft_deletes(spark, scratch, apply=True).where("seq = 3").first()
    assert found.ok and not found.changed
    assert totals(spark, scratch) == (n, sales + 7 - 100)


def test_first_accounts_after_bootstrap(spark, scratch):
    jobs.init_tables(spark, scratch, admin_hash="ab" * 32, out_root=scratch)
    add(spark, scratch, "account_requests", [
        (1, "create", None, "gala", "Passw0rd!", "Rep", None, None, ts("2024-05-01 10:00:00"))])
    created = jobs.create_accounts(spark, scratch, out_root=os.path.join(scratch, "next"))
    assert [(r.ok, r.user_id) for r in created.collect()] == [(True, 2)]


def test_bootstrap_appends_to_accounts_on_file(spark, scratch):
    add(spark, scratch, "accounts", [(4, "amal", "x", "Rep", True)])
    before = set(os.listdir(table_path(scratch, "accounts")))
    jobs.init_tables(spark, scratch, admin_hash="ab" * 32, out_root=scratch)
    assert before - {"_SUCCESS", "._SUCCESS.crc"} <= set(os.listdir(table_path(scratch, "accounts")))
    assert {(r.user_id, r.username) for r in spark.read.parquet(table_path(scratch, "accounts")).collect()} == {(4, "amal"), (5, "admin")}


@pytest.mark.parametrize("zone", ["Africa/Cairo", "UTC"])
def test_published_times_do_not_depend_on_the_session_zone(spark, scratch, zone):
    # In Cairo the clock skips from midnight to one on this day.
    late = [(1, 1, 1.0, 1, dt.datetime(2024, 4, 26, 0, 30), "", "ATF", False),
            (2, 1, 1.0, 1, dt.datetime(2024, 4, 26, 0, 30, 0, 1200), "", "ATF", False)]
    _, shops, accounts = frames(spark)
    for df, name in ((spark.createDataFrame(late, schemas.INVOICES), "invoices"), (shops, "shops"), (accounts, "accounts")):
        df.coalesce(1).write.parquet(table_path(scratch, name))
    add(spark, scratch, "report_sheet", [])
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = {"start_date": "2024-04-01", "end_date": "2024-04-30"}
        sheet = jobs.publish_report_append(spark, scratch, **days).collect()
        csv = jobs.export_report_csv(spark, scratch, **days).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.created_at for r in sheet} == {"2024-04-26 00:30:00", "2024-04-26 00:30:00.001200"}
    assert {r.created_at for r in csv} == {r[4] for r in late}
