"""Display columns and report presets."""

import datetime as dt

from fieldsales.functions import labels


def test_display_columns(spark):
    df = spark.createDataFrame([(1234567.891, "amal", 2, True, ""), (5.0, "badr", 3, None, None)],
                               "amount double, username string, user_id long, is_active boolean, p string")
    out = df.select(labels.format_money("amount").alias("m"), labels.format_money("amount", False).alias("m2"),
                    labels.account_label().alias("l"), labels.active_label().alias("a"),
                    labels.or_default_text("p", labels.UNSPECIFIED_PRODUCT).alias("p")).collect()
    assert out[0].m == "1,234,567.89 ج.م" and out[0].m2 == "1234567.89 ج.م"
    assert out[0].l == "amal (ID: 2)" and out[0].a == "نعم" and out[1].a == "لا"
    assert out[0].p == out[1].p == "غير محدد"


def test_period_presets_are_inclusive_spans():
    d = dt.date(2024, 3, 31)
    assert labels.period_bounds("daily", d) == (d, d)
    assert labels.period_bounds("weekly", d) == (dt.date(2024, 3, 24), d)
    assert labels.period_bounds("monthly", d) == (dt.date(2024, 3, 1), d)
    assert labels.period_bounds("custom", "2024-03-31") == (dt.date(2024, 3, 24), d)


def test_sheet_headers(spark):
    df = spark.createDataFrame([(1, "x")], "invoice_id long, rep_name string")
    assert labels.with_sheet_headers(df).columns == ["رقم الفاتورة", "المندوب"]
