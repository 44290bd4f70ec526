"""Streaming jobs: split input into several files, stop and restart midway, and
compare the final result with the batch job over the whole table."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from fieldsales.operators import changes, performance
from fieldsales.sources.tables import Tables
from fieldsales.streaming import jobs as streaming


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files in ``key`` order (one file per arrival)."""
    # Test-sized input, so one ordered window is fine here.
    bounded = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        bounded.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:02d}"))


def _arrive(src, dst, names):
    # Make chosen arrival files visible to the stream, as an upstream writer would.
    os.makedirs(dst, exist_ok=True)
    for n in names:
        for f in os.listdir(os.path.join(src, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, n, f), os.path.join(dst, f"{n}-{f}"))


def _run_in_two_goes(spark, scratch, table, key, run, folder="sf0.001"):
    t = Tables(spark, data_dir(folder))
    staged, live = os.path.join(scratch, "staged"), os.path.join(scratch, "in")
    _split(getattr(t, table), staged, 4, key)
    names = sorted(os.listdir(staged))
    _arrive(staged, live, names[:2])
    run(live + "/")
    _arrive(staged, live, names[2:])
    run(live + "/")
    return t


def test_stream_create_invoices_survives_restart(spark, scratch):
    out = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")
    holder = {}

    def run(path):
        t = holder["t"]
        streaming.run_create_invoices(spark, path, t.shops, t.invoices, out, ck, max_files=1)

    holder["t"] = Tables(spark, data_dir("sf0.001"))
    t = _run_in_two_goes(spark, scratch, "invoice_requests", "seq", run)
    got = streaming.read_outcomes(spark, out).select("seq", "ok", "reject_reason", "invoice_id", "amount")
    want = changes.create_invoices(t.invoice_requests, t.shops, t.invoices).outcomes
    assert got.count() == t.invoice_requests.count()
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    # A batch rerun over the same requests appends nothing twice.
    streaming.apply_invoice_requests(spark, t.invoice_requests, t.shops, t.invoices, out, batch_id=99)
    assert spark.read.parquet(os.path.join(out, "outcomes")).where("batch_id = 99").count() == 0


def test_stream_soft_deletes_match_batch(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    t0 = Tables(spark, data_dir("sf0.001"))

    def run(path):
        streaming.run_soft_deletes(spark, path, t0.invoices, out, ck, max_files=1)

    t = _run_in_two_goes(spark, scratch, "invoice_deletes", "seq", run)
    got = streaming.read_outcomes(spark, out)
    want = changes.soft_delete_invoices(t.invoice_deletes, t.invoices).outcomes
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_stream_leaderboard_and_sheet_are_exactly_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "TOTALS_EVERY", 2)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    sheet, ck2 = os.path.join(scratch, "sheet"), os.path.join(scratch, "ck2")
    t0 = Tables(spark, data_dir("sf0.001"))

    def run(path):
        streaming.run_shop_totals(spark, path, out, ck, max_files=1)
        streaming.run_publish_append(spark, path, t0.shops, t0.accounts, sheet, ck2, max_files=1)

    t = _run_in_two_goes(spark, scratch, "invoices", "invoice_id", run)
    per_shop = streaming.read_sums(spark, os.path.join(out, "shop_totals"), ["client_id"])
    assert os.listdir(os.path.join(out, "shop_totals_so_far")) == ["before=2"]
    want = performance.per_shop_totals(t.invoices)
    assert same_rows([tuple(r) for r in per_shop.select(*want.columns).collect()],
                     [tuple(r) for r in want.collect()]) is None
    appended = spark.read.parquet(sheet)
    assert appended.count() == appended.select("invoice_id").distinct().count()
    from fieldsales.operators.facts import joined_live
    assert appended.count() == joined_live(t.invoices, t.shops, t.accounts).count()


def test_stream_daily_sales_counts_late_rows(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    t0 = Tables(spark, data_dir("sf0.001"))

    def run(path):
        streaming.run_daily_sales(spark, path, t0.shops, t0.accounts, out, ck, max_files=1)

    t = _run_in_two_goes(spark, scratch, "invoices", "invoice_id", run)
    got = streaming.read_sums(spark, os.path.join(out, "daily"), ["user_id", "day"])
    from fieldsales.operators.facts import joined_live
    want = (joined_live(t.invoices.where("created_at is not null"), t.shops, t.accounts)
            .groupBy(F.col("rep_id").alias("user_id"), F.to_date("created_at").alias("day"))
            .agg(F.sum("amount").alias("total_sales"), F.count(F.lit(1)).alias("invoice_count")))
    assert want.count() > 0
    assert same_rows([tuple(r) for r in got.select(*want.columns).collect()],
                     [tuple(r) for r in want.collect()]) is None


def test_stream_login_alerts_count_across_batches(spark, scratch):
    import datetime as dt

    from fieldsales.sources import schemas
    out, ck, live = (os.path.join(scratch, n) for n in ("out", "ck", "in"))
    good, bad = "ab" * 32, "cd" * 32
    # Made-up accounts and attempts: a burst of six failures split over two
    # arrivals, four failures for another name, and granted attempts.
    accounts = spark.createDataFrame([(1, "admin", good, "Admin", True), (2, "sami", good, "Rep", True)],
                                     schemas.ACCOUNTS)
    t0 = dt.datetime(2024, 1, 1, 9, 0)
    first = [(i, "admin", bad, t0 + dt.timedelta(minutes=i)) for i in range(1, 4)]
    first += [(10 + i, "sami", bad, t0 + dt.timedelta(minutes=i)) for i in range(4)]
    second = [(i, "admin", bad, t0 + dt.timedelta(minutes=i)) for i in range(4, 7)]
    second += [(20, "admin", good, t0 + dt.timedelta(minutes=8)), (21, "ADMIN", bad, t0 + dt.timedelta(minutes=30))]
    spark.createDataFrame(first, schemas.LOGIN_ATTEMPTS).coalesce(1).write.parquet(os.path.join(live, "a"))
    streaming.run_login_alerts(spark, live + "/*/", accounts, out, ck, max_files=1)
    spark.createDataFrame(second, schemas.LOGIN_ATTEMPTS).coalesce(1).write.parquet(os.path.join(live, "b"))
    streaming.run_login_alerts(spark, live + "/*/", accounts, out, ck, max_files=1)
    got = streaming.read_sums(spark, os.path.join(out, "failures"), ["username", "window_start"])
    alerts = [tuple(r) for r in got.where(F.col("failures") >= streaming.ALERT_FAILURES)
              .select("username", "window_start", "failures").collect()]
    assert alerts == [("admin", t0, 6)]


def test_rows_that_arrive_very_late_still_count(spark, scratch):
    import datetime as dt

    from fieldsales.sources import schemas
    out, ck, live = (os.path.join(scratch, n) for n in ("out", "ck", "in"))
    day = dt.datetime(2024, 9, 1, 12)
    # Made-up invoices: the second arrival is 200 days older than the first.
    accounts = spark.createDataFrame([(2, "sami", "ab" * 32, "Rep", True)], schemas.ACCOUNTS)
    shops = spark.createDataFrame([(1, "Shop", None, " ", 2, "C001", None)], schemas.SHOPS)
    for k, when in enumerate((day, day - dt.timedelta(days=200))):
        values = {"invoice_id": k, "client_id": 1, "amount": 5.0, "quantity": 1, "created_at": when,
                  "notes": "", "product_name": "", "is_deleted": False}
        rows = [tuple(values[f.name] for f in schemas.INVOICES.fields)]
        spark.createDataFrame(rows, schemas.INVOICES).coalesce(1).write.parquet(os.path.join(live, str(k)))
        streaming.run_daily_sales(spark, live + "/*/", shops, accounts, out, ck, max_files=1)
    got = streaming.read_sums(spark, os.path.join(out, "daily"), ["user_id", "day"])
    assert sorted(r.day for r in got.collect()) == [(day - dt.timedelta(days=200)).date(), day.date()]
