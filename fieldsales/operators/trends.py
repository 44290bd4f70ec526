"""Trends and buying rhythm: per-rep sales trend and forecast, reorder intervals,
churn risk.

All of these reduce invoices to one row per (rep, month) or (shop, day) first
with partial aggregation, then fit or score with closed-form aggregates; no
series is ever collected into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.functions.columns import col
from fieldsales.operators.facts import live_invoices
from fieldsales.operators.ordering import parts_for
from fieldsales.session import checkpoint_root
from fieldsales.operators.performance import _rep_month_sales


def _month_index(month: str | Column = "month") -> Column:
    d = F.to_date(F.concat(col(month), F.lit("-01")))
    return (F.year(d) * 12 + F.month(d) - 1).cast("long")


def _rep_series(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per rep: first and last month index, month count n, sums of y and x*y
    (x counted from the rep's first month) and the last month's sales.

    One aggregate of invoices per (rep, month); the first month comes from a
    window over those few rows per rep, so invoices are read once.
    """
    m = _rep_month_sales(invoices, shops, accounts).withColumn("_mi", _month_index())
    m = m.withColumn("_m0", F.min("_mi").over(Window.partitionBy("user_id")))
    g = m.groupBy("user_id").agg(
        F.first("_m0").alias("_m0"), F.max("_mi").alias("_m1"), F.sum("month_sales").alias("sy"),
        F.sum((F.col("_mi") - F.col("_m0")) * F.col("month_sales")).alias("sxy"),
        F.max_by("month_sales", "_mi").alias("_last"))
    return g.withColumn("_n", (F.col("_m1") - F.col("_m0") + 1).cast("double"))


def _fit(series: DataFrame) -> DataFrame:
    """Least-squares slope and intercept from the per-rep sums (n >= 2)."""
    n = F.col("_n")
    sx = n * (n - 1) / 2
    sxx = (n - 1) * n * (2 * n - 1) / 6
    slope = (n * F.col("sxy") - sx * F.col("sy")) / (n * sxx - sx * sx)
    with_slope = series.withColumn("slope", F.when(n >= 2, slope))
    return with_slope.withColumn("intercept", (F.col("sy") - F.col("slope") * sx) / n)


def sales_trend_per_rep(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Least-squares line through each rep's monthly sales, first to last month.

    Months without sales between the first and last count as 0.  Those zeros
    add nothing to the sums of y and x*y, and the sums over x depend only on
    the number of months n, so the fit needs no filled-in series:
    Sx = n(n-1)/2, Sxx = (n-1)n(2n-1)/6.
    """
    fit = _fit(_rep_series(invoices, shops, accounts))
    return fit.where(F.col("_n") >= 2).select(
        "user_id", F.col("_n").cast("long").alias("months"), "slope", "intercept")


FORECAST_MONTHS = 3


def monthly_sales_forecast(invoices: DataFrame, shops: DataFrame, accounts: DataFrame,
                           as_of=None, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Sales per rep in the ``horizon`` months after the month of ``as_of``, from its linear trend.

    All reps get the same months; without ``as_of`` they follow the last month
    in which any rep sold.  Reps whose series has two or more months extend
    their least-squares line (never below zero), where months without sales up
    to ``as_of`` count as 0; a rep with a single month repeats it.
    """
    checkpoint_root(invoices.sparkSession)
    if as_of is not None:
        invoices = invoices.where(F.col("created_at") < F.add_months(F.trunc(F.lit(str(as_of)).cast("date"), "month"), 1)
                                  .cast("timestamp_ntz"))
    series = _rep_series(invoices, shops, accounts).checkpoint(eager=True)
    last = (series.agg(F.max("_m1")).scalar() if as_of is None
            else _month_index(F.lit(str(as_of)[:7])))
    series = series.withColumn("_m1", last).withColumn("_n", (F.col("_m1") - F.col("_m0") + 1).cast("double"))
    fit = _fit(series)
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    x = (F.col("_m1") - F.col("_m0") + F.col("step")).cast("double")
    fitted = F.when(F.col("slope").isNotNull(),
                    F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x)) \
        .otherwise(F.col("_last"))
    target = F.col("_m1") + F.col("step")
    month = F.format_string("%04d-%02d", (target / 12).cast("int"), (target % 12 + 1).cast("int"))
    return steps.select("user_id", "step", month.alias("month"),
                        fitted.cast("double").alias("forecast_sales"),
                        F.when(F.col("slope").isNotNull(), F.lit("linear_trend"))
                        .otherwise(F.lit("last_value")).alias("method"))


def _timed_by_shop(invoices: DataFrame, *columns: Column | str) -> DataFrame:
    """``client_id`` and ``columns`` of live invoices with a time, those of a shop in one partition.

    What follows keeps an entry per shop and day or month in memory, about as
    many as there are invoices, so the number of partitions follows the table.
    """
    parts = parts_for(invoices.sparkSession, invoices.count())
    return (live_invoices(invoices).where(F.col("created_at").isNotNull())
            .select("client_id", *columns).repartition(parts, "client_id"))


def _of_known_shops(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Rows of ``df`` whose shop exists.

    Spark would move a semi join below the aggregates that made ``df``, where
    it sorts every invoice; an inner join with distinct ids stays in place.
    """
    return df.join(shops.select("client_id").distinct(), "client_id")


def _buying_days(invoices: DataFrame) -> DataFrame:
    """Distinct (client_id, day) of live invoices with a time."""
    return _timed_by_shop(invoices, F.to_date("created_at").alias("day")).distinct()


def shop_reorder_interval(invoices: DataFrame, shops: DataFrame) -> DataFrame:
    """Gaps and mean gap in days between each shop's distinct buying days.

    Shops of unknown id are left out (the shop must exist); shops with fewer
    than two buying days give no row.
    """
    g = _buying_days(invoices).groupBy("client_id").agg(F.count(F.lit(1)).alias("_d"), F.min("day").alias("_f"),
                                                        F.max("day").alias("_l"))
    g = _of_known_shops(g.where(F.col("_d") >= 2), shops)
    return g.select("client_id", (F.col("_d") - 1).cast("long").alias("gaps"),
                    (F.date_diff("_l", "_f") / (F.col("_d") - 1)).cast("double").alias("mean_gap_days"))


def shop_churn_risk(invoices: DataFrame, shops: DataFrame, as_of) -> DataFrame:
    """Churn risk per shop as of a date, from its own buying rhythm.

    ``expected_gap_days`` is the shop's mean gap between buying days (up to
    ``as_of``); ``overdue_ratio`` = idle days / expected gap.  The score
    1 - exp(-(ratio - 1)) for ratios above 1 (0 otherwise) rises towards 1 the
    longer a shop stays quiet beyond its usual rhythm.  Shops with one buying
    day use the median rhythm of all shops; shops that never bought score 1.
    Bands: high >= 0.8, medium >= 0.5, low otherwise.
    """
    as_of_d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    cut = F.lit(as_of_d.isoformat()).cast("date")
    days = _buying_days(invoices).where(F.col("day") <= cut)
    g = days.groupBy("client_id").agg(F.count(F.lit(1)).alias("buying_days"),
                                      F.min("day").alias("_f"), F.max("day").alias("last_day"))
    g = g.withColumn("_gap", F.when(F.col("buying_days") >= 2,
                                    F.date_diff("last_day", "_f") / (F.col("buying_days") - 1)))
    # One row per shop, used twice (the typical rhythm and the scores): computed once.
    checkpoint_root(g.sparkSession)
    g = g.checkpoint(eager=True)
    typical = g.agg(F.percentile_approx("_gap", 0.5, 1000)).scalar()
    out = shops.select("client_id", "rep_id").join(g, "client_id", "left")
    expected = F.greatest(F.lit(1.0), F.coalesce(F.col("_gap"), typical, F.lit(30.0)))
    idle = F.date_diff(cut, "last_day")
    ratio = idle / expected
    score = F.when(F.col("last_day").isNull(), F.lit(1.0)).otherwise(
        F.when(ratio > 1, 1 - F.exp(-(ratio - 1))).otherwise(F.lit(0.0)))
    out = out.select("client_id", "rep_id", "last_day",
                     F.coalesce("buying_days", F.lit(0)).cast("long").alias("buying_days"),
                     idle.cast("int").alias("idle_days"),
                     expected.cast("double").alias("expected_gap_days"),
                     ratio.cast("double").alias("overdue_ratio"), score.alias("risk_score"))
    return out.withColumn("risk_band", F.when(F.col("risk_score") >= 0.8, "high")
                          .when(F.col("risk_score") >= 0.5, "medium").otherwise("low"))



def shop_cohorts(invoices: DataFrame, shops: DataFrame) -> DataFrame:
    """Retention by first-purchase month: for each cohort (the month of a shop's
    first live invoice with a time) and each later month, how many of its shops
    bought, and their sales.

    Two aggregates keyed by shop (first month; per-month activity) and one by
    (cohort, month); nothing is collected per shop.
    """
    activity = _of_known_shops(
        _timed_by_shop(invoices, F.date_format("created_at", "yyyy-MM").alias("month"), "amount")
        .groupBy("client_id", "month").agg(F.sum("amount").alias("_s")), shops)
    # A shop's rows are its months with sales: a short window per shop.
    j = activity.withColumn("cohort_month", F.min("month").over(Window.partitionBy("client_id")))
    g = j.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_shops"),
                                               F.sum("_s").alias("total_sales"))
    since = (_month_index("month") - _month_index("cohort_month")).cast("int")
    return g.select("cohort_month", "month", since.alias("months_since"), "active_shops", "total_sales")
