"""Global numbering and prefix maxima: the sliced path equals one ordered window."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from fieldsales.operators.ordering import dense_ids, with_prior_max, with_row_number
from fieldsales.sources.tables import Tables

# A row bound above the small-input limit; without a bound the sliced path is taken anyway.


@pytest.fixture(scope="module")
def invoices(spark):
    return Tables(spark, data_dir("sf0.01")).invoices.repartition(7)


def _pairs(df, key, col):
    return sorted((r[key], r[col]) for r in df.select(key, col).collect())


def test_sliced_numbering_matches_one_window(invoices):
    order = [F.col("created_at").desc_nulls_last(), F.col("invoice_id").desc()]
    sliced = with_row_number(invoices, order)
    exact = invoices.withColumn("row_rank", F.row_number().over(Window.orderBy(*order)))
    assert _pairs(sliced, "invoice_id", "row_rank") == _pairs(exact, "invoice_id", "row_rank")


def test_sliced_numbering_per_group_matches(invoices):
    order = [F.col("created_at").asc_nulls_first(), F.col("invoice_id").asc()]
    sliced = with_row_number(invoices, order, partition_by=["client_id"])
    exact = invoices.withColumn("row_rank", F.row_number().over(Window.partitionBy("client_id").orderBy(*order)))
    assert _pairs(sliced, "invoice_id", "row_rank") == _pairs(exact, "invoice_id", "row_rank")


def test_sliced_dense_ids_continue_from_base(invoices):
    ids = dense_ids(invoices.select("invoice_id"), [F.col("invoice_id").asc()], 1000, "new_id")
    got = sorted(r.new_id for r in ids.collect())
    assert got == list(range(1001, 1001 + invoices.count()))


def test_sliced_prior_max_matches_one_window(invoices):
    rows = invoices.select("invoice_id", "created_at")
    sliced = with_prior_max(rows, [F.col("invoice_id").asc()], "created_at", "hw")
    w = Window.orderBy("invoice_id").rowsBetween(Window.unboundedPreceding, -1)
    exact = rows.withColumn("hw", F.max("created_at").over(w))
    assert _pairs(sliced, "invoice_id", "hw") == _pairs(exact, "invoice_id", "hw")
