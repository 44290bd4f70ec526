"""Loading, exports and the published-sheet store: round trips and empty reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fieldsales.operators import facts
from fieldsales.plans import jobs
from fieldsales.sources import loaders, reports, schemas
from fieldsales.sources.tables import table_path, upgrade_schema
from small_tables import frames, rows

MARCH = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def _awkward_report(spark):
    # Made-up names and notes that stress CSV quoting and Unicode.
    data = [
        (1, 'Delta, "East"', 10.5, 1, dt.datetime(2024, 3, 1, 0, 0, 0, 123456), "line one\nline two",
         "ATF", "amal"),
        (2, "ورشة النور", 0.0, 2, dt.datetime(2024, 3, 2, 23, 59, 59, 999999), "", "زيت فتيس", "badr"),
        (3, "  padded\tname  ", 3.25, 3, dt.datetime(2024, 3, 3), None, None, "dina"),
        (4, "back\\slash", 1.0, 4, dt.datetime(2024, 3, 4, 8), '"quoted"', "", "amal"),
    ]
    cols = ["invoice_id", "client_name", "amount", "quantity", "created_at", "notes", "product_name",
            "rep_name"]
    df = spark.createDataFrame(data, cols).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    return df.select(*cols)


def test_csv_round_trip_keeps_every_value(spark, scratch):
    rep = _awkward_report(spark)
    written = reports.export_csv(rep, scratch, "report_all_2024-03-01_to_2024-03-31")
    path = os.path.join(scratch, "report_all_2024-03-01_to_2024-03-31.csv")
    assert [p for p in os.listdir(scratch) if not p.endswith(".crc")] == [os.path.basename(path)]
    assert '"  padded\tname  "' in open(path, encoding="utf-8").read()
    reports.export_csv(rep, scratch, "report_all_2024-03-01_to_2024-03-31")   # replaces the file
    back = reports.read_csv_report(spark, path)
    assert sorted(back.collect()) == sorted(written.collect()) == sorted(rep.collect())


def test_empty_report_writes_nothing_and_keeps_old_file(spark, scratch):
    inv, shops, acc = frames(spark)
    empty = facts.period_report(inv, shops, acc, dt.date(2030, 1, 1), dt.date(2030, 1, 31))
    assert reports.export_csv(empty, scratch, "r") is None
    assert reports.export_parquet_by_rep(empty, os.path.join(scratch, "p")) is None
    assert not os.path.exists(os.path.join(scratch, "r"))
    store = os.path.join(scratch, "store")
    assert reports.write_sheet(reports.sheet_rows(empty), store, "s", "append") is False


def test_parquet_extracts_split_by_rep(spark, scratch):
    inv, shops, acc = frames(spark)
    rep = facts.period_report(inv, shops, acc, *MARCH, numbered=False)
    out = os.path.join(scratch, "extracts")
    reports.export_parquet_by_rep(rep, out)
    folders = sorted(os.listdir(out))
    assert [f for f in folders if f.startswith("rep_name=")] == ["rep_name=amal", "rep_name=badr",
                                                                 "rep_name=dina"]
    back = spark.read.parquet(out)
    assert back.count() == rep.count()
    assert dict(back.dtypes)["created_at"] == "timestamp_ntz"


def test_publish_replace_twice_keeps_one_copy_and_other_sheets(spark, scratch):
    inv, shops, acc = frames(spark)
    store = os.path.join(scratch, "store")
    other = spark.createDataFrame([("other", 1, "2024-01-01 00:00:00", "a", "b", 1, 1.0, "amal", None)],
                                  schemas.REPORT_SHEET)
    other.write.partitionBy("sheet_name").parquet(store)
    rep = facts.period_report(inv, shops, acc, dt.date(2024, 3, 24), dt.date(2024, 3, 31), numbered=False)
    for _ in range(2):
        rows_ = reports.publish_replace(rep, "weekly", dt.datetime(2024, 4, 1, 8, 30))
        assert reports.write_sheet(rows_, store, "weekly", "replace")
    content = reports.read_store(spark, store)
    assert content.where("sheet_name = 'weekly'").count() == 4
    assert content.where("sheet_name = 'other'").count() == 1
    assert {r.uploaded_at for r in content.where("sheet_name = 'weekly'").collect()} == {"2024-04-01 08:30:00"}


def test_publish_append_duplicates_on_rerun_and_drops_empty_columns(spark, scratch):
    inv, shops, acc = frames(spark)
    rep = facts.period_report(inv, shops, acc, dt.date(2024, 3, 24), dt.date(2024, 3, 31), numbered=False)
    store = os.path.join(scratch, "store")
    for _ in range(2):
        reports.write_sheet(reports.sheet_rows(rep, time_as_text=True), store, "sales_sync", "append")
    old = reports.read_sheet(reports.read_store(spark, store), "sales_sync")
    assert old.count() == 8
    after = reports.publish_append(old, rep)
    assert "uploaded_at" not in after.columns and after.count() == 12
    texts = {r.created_at for r in after.collect()}
    assert "2024-03-31 23:59:59.999999" in texts and "2024-03-24 00:00:00" in texts


def test_append_job_reports_an_empty_period_and_returns_the_store(spark, scratch):
    store, root = os.path.join(scratch, "store"), data_dir("sf0.001")
    once = jobs.publish_report_append(spark, root, store_path=store).count()
    assert once == jobs.period_report(spark, root).count() > 0
    with pytest.raises(reports.EmptyReport):
        jobs.publish_report_append(spark, root, "2031-01-01", "2031-01-31", store_path=store)
    assert jobs.publish_report_append(spark, root, store_path=store).count() == 2 * once


def test_nightly_reports_replace_their_sheets_only(spark, scratch):
    store, root = os.path.join(scratch, "store"), data_dir("sf0.001")
    other = spark.createDataFrame([("other", 1, "2024-01-01 00:00:00", "a", "b", 1, 1.0, "amal", None)],
                                  schemas.REPORT_SHEET)
    other.write.partitionBy("sheet_name").parquet(store)
    for _ in range(2):
        sheets = jobs.nightly_reports(spark, root, store_path=store)
    assert reports.read_store(spark, store).count() == sheets.count() + 1
    week = jobs.read_published_report(spark, root, "report_all_2026-06-23_to_2026-06-30", store, arabic_headers=True)
    assert week.count() > 0 and week.columns[0] == "رقم الفاتورة"


def test_read_missing_sheet_is_empty(spark):
    store = spark.createDataFrame([], schemas.REPORT_SHEET)
    assert reports.read_sheet(store, "nope").count() == 0


def test_legacy_invoices_get_defaults_and_parsed_times(spark):
    current = spark.createDataFrame([(1, 1, 5.0, 1, dt.datetime(2024, 1, 1), "", None, None)], schemas.INVOICES)
    legacy = spark.createDataFrame([
        (10, 1, 1.0, 1, "2022-05-01 10:00:00.123456", "a"),
        (11, 1, 1.0, 1, "2022-05-01T10:00:00", "b"),
        (12, 1, 1.0, 1, "2022-05-01 10:00", "c"),
        (13, 1, 1.0, 1, "", "d"),
        (14, 1, 1.0, 1, None, "e"),
        (15, 1, 1.0, 1, "not recorded", "f"),
        (16, 1, 1.0, 1, "2022-02-30 10:00:00", "g"),
    ], schemas.INVOICES_LEGACY)
    merged = loaders.merge_invoices(current, legacy)
    got = {r.invoice_id: (r.created_at, r.product_name, r.is_deleted, r.source) for r in merged.collect()}
    assert got[1] == (dt.datetime(2024, 1, 1), None, None, "current")
    assert got[10][0] == dt.datetime(2022, 5, 1, 10, 0, 0, 123456)
    assert got[11] == (dt.datetime(2022, 5, 1, 10), "", False, "legacy")
    assert all(got[i][0] is None for i in (12, 13, 14, 15, 16))


def test_upgrade_adds_missing_columns_only(spark):
    old = spark.createDataFrame([(1, 1, 5.0, 1, dt.datetime(2024, 1, 1), None)],
                                "invoice_id long, client_id long, amount double, quantity long, "
                                "created_at timestamp_ntz, notes string")
    up = upgrade_schema(old, "invoices").first()
    assert (up.product_name, up.is_deleted, up.notes) == ("", False, None)


def test_bootstrap_is_idempotent(spark, scratch):
    digest = "ab" * 32  # a made-up digest for the test
    first = loaders.init_tables(spark, scratch, digest)
    assert rows(first, "user_id", "username", "role", "is_active") == [(1, "admin", "Admin", True)]
    second = loaders.init_tables(spark, scratch, digest)
    assert second.count() == 1
    for name in ("shops", "invoices"):
        assert os.path.exists(table_path(scratch, name))
    acc = spark.createDataFrame([(4, "Admin", "x", "Admin", True)], schemas.ACCOUNTS)
    assert sorted(rows(loaders.ensure_admin(acc, digest), "user_id", "username")) == [(4, "Admin"), (5, "admin")]


def test_month_folders_prune_period_reads(spark, scratch):
    from fieldsales.sources.tables import read_invoices_between
    inv, shops, acc = frames(spark)
    root = os.path.join(scratch, "tables")
    loaders.write_invoices(inv.withColumn("source", F.lit("current")), table_path(root, "invoices"))
    months = sorted(os.listdir(table_path(root, "invoices")))
    assert "month=2024-03" in months and "month=2024-01" in months
    march = read_invoices_between(spark, root, dt.date(2024, 3, 24), dt.date(2024, 3, 31))
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-03" in plan
    assert march.count() == 10
    rep = facts.period_report(march, shops, acc, dt.date(2024, 3, 24), dt.date(2024, 3, 31))
    assert [r.invoice_id for r in rep.orderBy("row_rank").collect()] == [8, 7, 6, 5]
