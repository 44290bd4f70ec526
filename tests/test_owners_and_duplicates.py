"""Ownership over time, account ids, duplicate shops and suggestions, on rows made up for the tests."""

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from conftest import data_dir
from fieldsales.operators import changes, duplicates, facts, ownership, quality, suggestions
from fieldsales.operators.ordering import with_prior_max
from fieldsales.plans import jobs
from fieldsales.sources import schemas
from fieldsales.sources.tables import table_path
from small_tables import frames, ts


def shop(client_id, rep_id=1, name="n", address="a", phone=None):
    return (client_id, name, phone, address, rep_id, f"C{client_id:03d}", "")


def invoice(invoice_id, client_id, created_at, product="ATF"):
    return (invoice_id, client_id, 10.0, 1, created_at, "", product, False)


def test_sales_stay_with_the_owner_at_the_time(spark):
    shops = spark.createDataFrame([shop(1, 1), shop(2, 2)], schemas.SHOPS)
    # Rep 1's shops go to 2 and, a day later, on to 3; at noon of the 5th shop 1 is given to 9.
    transfers = spark.createDataFrame([
        (1, 1, 2, 0, False, ts("2024-03-01 12:00:00")), (2, 2, 3, 0, True, ts("2024-03-02 12:00:00")),
        (3, 3, 4, 0, False, ts("2024-03-05 12:00:00"))], schemas.REP_TRANSFERS)
    updates = spark.createDataFrame([
        (1, "update", 1, "n", None, "a", None, 9, ts("2024-03-05 12:00:00")),
        (2, "update", 2, None, None, "a", None, 8, ts("2024-03-03 12:00:00"))], schemas.SHOP_REQUESTS)
    history = ownership.ownership_history(shops, transfers, updates)
    owners = {(r.client_id, r.rep_id): (r.from_time, r.until_time) for r in history.collect()}
    assert owners == {
        (1, 1): (None, ts("2024-03-01 12:00:00")), (1, 2): (ts("2024-03-01 12:00:00"), ts("2024-03-02 12:00:00")),
        (1, 3): (ts("2024-03-02 12:00:00"), ts("2024-03-05 12:00:00")), (1, 9): (ts("2024-03-05 12:00:00"), None),
        (2, 2): (None, ts("2024-03-02 12:00:00")), (2, 3): (ts("2024-03-02 12:00:00"), ts("2024-03-05 12:00:00")),
        (2, 4): (ts("2024-03-05 12:00:00"), None)}
    times = ["2024-03-01 11:59:59", "2024-03-01 12:00:00", "2024-03-04 00:00:00", "2024-03-05 12:00:00"]
    rows = [invoice(i, 1, ts(t)) for i, t in enumerate(times)] + [invoice(8, 77, ts(times[0])), invoice(9, 1, None)]
    sales = ownership.sales_by_owner_at_sale(spark.createDataFrame(rows, schemas.INVOICES), history)
    assert {(r.rep_id, r.month, r.invoice_count) for r in sales.collect()} == {
        (1, "2024-03", 1), (2, "2024-03", 1), (3, "2024-03", 1), (9, "2024-03", 1), (None, "2024-03", 1), (None, None, 1)}


def test_sales_are_summed_by_month_before_owners_are_looked_up(spark, monkeypatch):
    # Shop 1 changes hands on 10, 12 and 20 March; the shop of id 2 is on file twice and never changes hands.
    shops = spark.createDataFrame([shop(1, 1), shop(2, 6), shop(2, 6)], schemas.SHOPS)
    transfers = spark.createDataFrame([
        (1, 1, 2, 0, False, ts("2024-03-10 12:00:00")), (2, 2, 3, 0, False, ts("2024-03-12 12:00:00")),
        (3, 3, 4, 0, False, ts("2024-03-20 12:00:00"))], schemas.REP_TRANSFERS)
    history = ownership.ownership_history(shops, transfers, spark.createDataFrame([], schemas.SHOP_REQUESTS))
    times = ["03-01 00:00:00", "03-05 08:00:00", "03-10 11:59:59", "03-10 12:00:00", "03-12 12:00:00", "03-14 09:00:00",
             "03-20 11:59:59", "03-20 12:00:00", "03-31 23:59:59", "04-02 10:00:00", "04-09 10:00:00"]
    rows = [invoice(i, client, ts(f"2024-{t}")) for client in (1, 2, 77) for i, t in enumerate(times)]
    rows += [invoice(1, 1, None), invoice(1, 1, None), invoice(1, 77, None)]
    looked_up = []
    monkeypatch.setattr(ownership, "with_prior_max", lambda df, *args, **options: (
        looked_up.append(df.where("kind = 1").count()), with_prior_max(df, *args, **options))[1])
    sales = ownership.sales_by_owner_at_sale(spark.createDataFrame(rows, schemas.INVOICES), history)
    assert {(r.rep_id, r.month): (r.total_sales, r.total_qty, r.invoice_count) for r in sales.collect()} == {
        (rep, month): (10.0 * n, n, n) for rep, month, n in [
            (1, "2024-03", 3), (2, "2024-03", 1), (3, "2024-03", 3), (4, "2024-03", 2), (4, "2024-04", 2),
            (6, "2024-03", 9), (6, "2024-04", 2), (None, "2024-03", 9), (None, "2024-04", 2), (None, None, 3)]}
    # Shop 1: before the first change, four times between, after the last, and April; two months each of the others;
    # and one sum without a time for each of two shops.
    assert looked_up == [7 + 4 + 2]


def test_ids_of_deleted_accounts_are_not_issued_again(spark, scratch):
    root = data_dir("sf0.001")
    before = spark.read.parquet(table_path(root, "account_id_marks")).agg(F.max("last_user_id")).first()[0]
    created = jobs.create_accounts(spark, root, out_root=os.path.join(scratch, "out"))
    last = created.agg(F.max("user_id")).first()[0]
    assert created.agg(F.min("user_id")).first()[0] > before
    marks = spark.read.parquet(table_path(os.path.join(scratch, "out"), "account_id_marks"))
    nobody = spark.createDataFrame([], schemas.ACCOUNTS)
    assert changes.last_account_id(nobody, marks).first()[0] == last


def test_duplicate_shops_link_on(spark):
    rows = [shop(1, name="a", phone="+20 100 123 4567"), shop(2, name="Café", address="Main  St", phone="0020-1001234567"),
            shop(3, name=" café", address="main\tst"), shop(4, name=" ", address="x"), shop(5, name="", address="x"),
            shop(6, name="b", phone="12345"), shop(7, name="c", phone="12345")]
    groups = duplicates.duplicate_shops(spark.createDataFrame(rows, schemas.SHOPS))
    assert sorted(map(tuple, groups.collect())) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


def test_suggestions_need_enough_shops_and_skip_what_was_bought(spark):
    day = dt.datetime(2024, 1, 1)
    baskets = [("A", "B")] * 5 + [("A", "C")] * 4 + [(" a ",), ("Z",)]
    rows = [invoice(0, c, day, p) for c, basket in enumerate(baskets) for p in basket]
    found = suggestions.shop_product_suggestions(
        spark.createDataFrame(rows, schemas.INVOICES),
        spark.createDataFrame([shop(c) for c in range(len(baskets))], schemas.SHOPS))
    assert sorted(map(tuple, found.collect())) == [(c, 1, "b", 0.5) for c in range(5, 10)]


def test_a_viewer_sees_only_what_the_role_allows(spark):
    invoices, shops, accounts = frames(spark)
    live = {i for i in range(1, 14) if i not in (9, 10)}
    seen = {who: {r.invoice_id for r in facts.visible_invoices(accounts, shops, invoices, who).collect()}
            for who in (1, 2, 4)}
    assert seen == {1: live, 2: {1, 2, 3, 7, 8}, 4: set()}   # the admin, a rep, an inactive rep


def test_repeats_within_a_minute_and_late_entries(spark):
    rows = [invoice(1, 1, ts("2024-03-05 10:00:59")), invoice(2, 1, ts("2024-03-05 10:01:59")),
            invoice(3, 1, ts("2024-03-05 10:03:00")), invoice(4, 2, ts("2024-03-04 10:01:58"))]
    table = spark.createDataFrame(rows, schemas.INVOICES)
    assert [tuple(r) for r in quality.duplicate_submissions(table).collect()] == [(2, 1, 60_000_000)]
    assert [(r.invoice_id, r.high_water) for r in quality.late_invoices(table).collect()] == [
        (4, ts("2024-03-05 10:03:00"))]


def test_repeats_are_found_across_time_buckets_by_their_exact_texts(spark):
    edge = dt.datetime(1969, 12, 31, 23, 40)   # a bucket starts here
    note = "é" * 40   # longer than its digest
    digest = hashlib.sha256(note.encode()).hexdigest()
    # Made up for the test: invoice 5 is on file twice, and one note spells the digest of another.
    rows = [(i, client, amount, 1, None if at is None else edge + dt.timedelta(seconds=at), notes, "ATF", deleted)
            for i, client, amount, at, notes, deleted in [
                (1, 1, 10.0, -60, note, False), (2, 1, 10.0, 0.000001, note, False), (3, 1, 10.0, -0.5, note, False),
                (4, 2, 0.0, -60, None, False), (5, 2, -0.0, 0, None, False), (5, 2, -0.0, 0, None, False),
                (6, 2, 0.0, 1, "", False), (7, 3, 1.0, 5, note, False), (8, 3, 1.0, 6, digest, False),
                (9, 3, 1.0, 7, note + " ", False), (10, 3, 1.0, 8, digest, None), (11, 3, 1.0, 9, digest, False),
                (12, 4, 1.0, None, "", False), (13, 4, 1.0, None, "", False)]]
    found = quality.duplicate_submissions(spark.createDataFrame(rows, schemas.INVOICES))
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, 3, 500_001), (3, 1, 59_500_000), (5, 4, 60_000_000), (5, 5, 0), (11, 8, 3_000_000)]


def test_few_invoices_are_compared_in_two_time_buckets(spark):
    a_minute = 60_000_000
    times = spark.range(12_000).select((F.col("id") * 1_000_000).alias("_t"))   # ten buckets
    assert quality._in_buckets(times, a_minute).count() == 12_000 + 10 * 60
    plan = quality.duplicate_submissions(frames(spark)[0])._jdf.queryExecution().executedPlan().toString()
    assert "struct(" not in plan   # only plain columns are shuffled
