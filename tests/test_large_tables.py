"""Steps over all invoices keep a task's memory small: no sort of whole invoices, no merged partitions of large groups."""

from pyspark.sql import Window
from pyspark.sql import functions as F

import small_tables
from conftest import data_dir
from fieldsales.operators import facts, ordering, quality, trends
from fieldsales.sources import schemas
from fieldsales.streaming import jobs as streaming


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohorts_gather_shops_in_more_partitions_for_more_invoices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    invoices, shops, _ = small_tables.frames(spark)
    cohorts = trends.shop_cohorts(invoices, shops.union(shops))
    # 13 invoices; the shops are joined after the invoices of each shop and month were added up.
    assert "14), REPARTITION_BY_NUM" in _plan(cohorts) and "LeftSemi" not in _plan(cohorts)
    assert {(r.cohort_month, r.month): (r.active_shops, r.total_sales) for r in cohorts.collect()} == {
        ("2024-01", "2024-01"): (1, 100.0), ("2024-01", "2024-02"): (1, 50.0), ("2024-01", "2024-03"): (1, 30.0),
        ("2024-03", "2024-03"): (4, 351.0), ("2024-04", "2024-04"): (1, 60.0)}


def test_reorder_intervals_gather_shops_in_more_partitions_for_more_invoices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    invoices, shops, _ = small_tables.frames(spark)
    gaps = trends.shop_reorder_interval(invoices, shops.union(shops))
    assert "14), REPARTITION_BY_NUM" in _plan(gaps) and "LeftSemi" not in _plan(gaps)
    assert sorted(tuple(r) for r in gaps.collect()) == [(1, 2, 38.0), (3, 1, 1.0)]


def test_printing_does_not_sort_invoices(spark):
    plan = _plan(facts.printed_invoices(*small_tables.frames(spark)))
    assert "ShuffledHashJoin [client_id" in plan and "Sort [client_id" not in plan


def test_price_outliers_do_not_sort_the_invoices_of_a_product(spark):
    # Nine invoices of one product at 10 each and one at 100, made up for the test.
    rows = [(i, 1, 100.0 if i == 10 else 10.0, 1, None, None, "ATF", False) for i in range(1, 11)]
    found = quality.price_outliers(spark.createDataFrame(rows, schemas.INVOICES))
    assert "SortMergeJoin" not in _plan(found)
    assert [tuple(r) for r in found.collect()] == [(10, "ATF", 100.0, 10.0)]


def test_the_cumulative_sheet_does_not_sort_streamed_invoices(spark, monkeypatch, capsys):
    monkeypatch.setattr(streaming, "run_to_end", lambda writer, checkpoint: writer._df.explain())
    _, shops, accounts = small_tables.frames(spark)
    streaming.run_publish_append(spark, f"{data_dir('sf0.001')}/invoices.parquet", shops, accounts, "", "")
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [client_id" in plan and "Sort [client_id" not in plan


def _before_numbering(monkeypatch, spark, job):
    """The plan of the rows that ``job`` numbers."""
    monkeypatch.setattr(facts, "with_row_number", lambda df, *order, **options: df.withColumn("row_rank", F.lit(1)))
    return _plan(job(*small_tables.frames(spark)))


def test_the_fact_table_does_not_sort_invoices_by_shop(spark, monkeypatch):
    plan = _before_numbering(monkeypatch, spark, facts.invoice_facts)
    assert "ShuffledHashJoin [client_id" in plan and "Sort [client_id" not in plan


def test_numbering_cuts_more_slices_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    ids = spark.range(40).select("id", (-F.col("id")).alias("back"))
    numbered = ordering.with_row_number(ids, [F.col("back").asc()], rows=40).select("id", "row_rank").collect()
    assert sorted((r.row_rank, r.id) for r in numbered) == [(i + 1, 39 - i) for i in range(40)]
    slices = ordering._tag_sorted(ids, [F.col("back").asc()], 40).select("_slice").distinct().count()
    assert slices > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_invoice_histories_do_not_sort_invoices_by_shop(spark, monkeypatch):
    plan = _before_numbering(monkeypatch, spark, facts.invoices_by_rep)
    assert "ShuffledHashJoin [client_id" in plan and "Sort [client_id" not in plan


def test_the_ledger_does_not_sort_invoices_by_shop(spark, monkeypatch):
    plan = _before_numbering(monkeypatch, spark, facts.invoice_ledger)
    assert "ShuffledHashJoin [client_id" in plan and "Sort [client_id" not in plan


def test_looking_back_cuts_more_slices_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    # Every seventh row has a value, in falling order after the first half.
    value = F.when(F.col("id") % 7 == 0, F.struct(F.abs(20 - F.col("id")).alias("far"), "id"))
    found = ordering.with_prior_max(spark.range(40).withColumn("v", value), [F.col("id").asc()], "v", "top", rows=40)
    assert "41), REPARTITION_BY_NUM" in _plan(found)
    values = {i: (abs(20 - i), i) for i in range(0, 40, 7)}
    assert {r.id: r.top and tuple(r.top) for r in found.collect()} == {
        i: max((v for at, v in values.items() if at < i), default=None) for i in range(40)}


def test_numbering_within_groups_does_not_shuffle_the_rows_again(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1)
    # Group 0 has most rows, some rows have no group, and a few come twice.
    group = F.when(F.col("id") < 30, 0).when(F.col("id") % 4 > 0, F.col("id") % 4)
    rows = spark.range(50).union(spark.range(5)).select(group.alias("g"), (-F.col("id")).alias("back"))
    expected = sorted(map(str, rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("g").orderBy("back"))).collect()))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for most, shuffled in ((usual, False), ("-1", True)):   # as many groups as can be sent to all tasks, and more
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
            numbered = ordering.with_row_number(rows, [F.col("back").asc()], "n", ["g"], rows=55)
            assert ("Exchange hashpartitioning" in _plan(numbered)) == shuffled
            assert sorted(map(str, numbered.collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
