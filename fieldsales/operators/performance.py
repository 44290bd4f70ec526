"""Sales aggregates: leaderboards, summaries, monthly series, product rankings.

Pattern used throughout: aggregate live invoices per shop first (Spark's
partial aggregation combines rows map-side, so a house account holding a large
share of invoices costs no more than any other key), then join the per-shop
totals, one row per shop, to shops and accounts.  The full invoice table is
never shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.functions.columns import month_key, on_days
from fieldsales.operators.facts import live_invoices
from fieldsales.session import checkpoint_root


def _totals(amount: str = "amount", qty: str = "quantity") -> list[Column]:
    return [F.sum(amount).alias("total_sales"), F.sum(qty).alias("total_qty"),
            F.count(F.lit(1)).alias("invoice_count")]


def _resum() -> list[Column]:
    return [F.sum("total_sales").alias("total_sales"), F.sum("total_qty").alias("total_qty"),
            F.sum("invoice_count").alias("invoice_count")]


def _zero_filled(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "total_sales": F.coalesce(F.col("total_sales"), F.lit(0.0)).cast("double"),
        "total_qty": F.coalesce(F.col("total_qty"), F.lit(0)).cast("long"),
        "invoice_count": F.coalesce(F.col("invoice_count"), F.lit(0)).cast("long"),
    })


def per_shop_totals(invoices: DataFrame) -> DataFrame:
    """Sales, units and count of live invoices per client_id (any shop id, known or not)."""
    return live_invoices(invoices).groupBy("client_id").agg(*_totals())


def per_rep_totals(invoices: DataFrame, shops: DataFrame) -> DataFrame:
    """Totals per current rep_id over the rep's shops (rep may be unknown)."""
    return (per_shop_totals(invoices)
            .join(shops.select("client_id", "rep_id"), "client_id")
            .groupBy("rep_id").agg(*_resum()))


def _position(order: list[Column], name: str = "position") -> Column:
    # Used only on results with one row per account, product or month label:
    # small, bounded tables.
    return F.row_number().over(Window.orderBy(*order)).cast("int").alias(name)


def rep_leaderboard(accounts: DataFrame, rep_totals: DataFrame) -> DataFrame:
    """One row per Rep account with zero-filled totals and its leaderboard position."""
    reps = accounts.where(F.col("role") == "Rep").select("user_id", "username")
    t = rep_totals.withColumnRenamed("rep_id", "user_id")
    out = _zero_filled(reps.join(t, "user_id", "left"))
    return out.select("user_id", "username", "total_sales", "total_qty", "invoice_count",
                      _position([F.col("total_sales").desc(), F.col("user_id").asc()]))


def rep_performance(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sales, units and invoice count for every Rep account (active or not), best first.

    The live test happens before the outer join, so a rep whose invoices are
    all deleted still appears with zeros.
    """
    return rep_leaderboard(accounts, per_rep_totals(invoices, shops))


def overall_summary(invoices: DataFrame) -> DataFrame:
    """Totals over every live invoice, orphans included; one row, zeros when empty."""
    return _zero_filled(live_invoices(invoices).agg(*_totals()))


def rep_sales_summary(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every account's own totals over its current shops (any role), zeros when none."""
    t = per_rep_totals(invoices, shops).withColumnRenamed("rep_id", "user_id")
    return _zero_filled(accounts.select("user_id").join(t, "user_id", "left")) \
        .select("user_id", "total_sales", "total_qty", "invoice_count")


def total_shops(shops: DataFrame) -> DataFrame:
    return shops.agg(F.count(F.lit(1)).alias("shop_count"))


def shops_per_rep(accounts: DataFrame, shops: DataFrame) -> DataFrame:
    """Number of shops each account owns, zero included."""
    counts = shops.groupBy("rep_id").agg(F.count(F.lit(1)).alias("shop_count"))
    return (accounts.select("user_id")
            .join(counts.withColumnRenamed("rep_id", "user_id"), "user_id", "left")
            .select("user_id", F.coalesce("shop_count", F.lit(0)).cast("long").alias("shop_count")))


def _joined_per_shop(invoices: DataFrame, shops: DataFrame, accounts: DataFrame,
                     keys: list[Column], aggs: list[Column]) -> DataFrame:
    """Pre-aggregate live invoices by (client_id, keys) before joining shop and rep."""
    pre = live_invoices(invoices).groupBy("client_id", *keys).agg(*aggs)
    sr = shops.select("client_id", "rep_id").join(
        accounts.select(F.col("user_id").alias("rep_id"), F.col("username").alias("rep_name")),
        "rep_id")
    return pre.join(sr, "client_id")


def sales_by_rep(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sales per account name over live joined invoices, highest first."""
    j = _joined_per_shop(invoices, shops, accounts, [], [F.sum("amount").alias("s")])
    agg = j.groupBy(F.col("rep_name").alias("username")).agg(F.sum("s").alias("total_sales"))
    return agg.select("username", "total_sales",
                      _position([F.col("total_sales").desc(), F.col("username").asc()]))


def monthly_sales(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sales per calendar month over live joined invoices; NULL times left out."""
    inv = invoices.where(F.col("created_at").isNotNull())
    j = _joined_per_shop(inv, shops, accounts, [month_key("created_at").alias("month")],
                         [F.sum("amount").alias("s")])
    return j.groupBy("month").agg(F.sum("s").alias("total_sales"))


def product_quantities(invoices: DataFrame) -> DataFrame:
    """Units per exact product string over all live invoices (no join)."""
    return live_invoices(invoices).groupBy("product_name").agg(F.sum("quantity").alias("total_qty"))


def best_selling_products(invoices: DataFrame, start_date, end_date, k: int = 5) -> DataFrame:
    """Top ``k`` products by units among live invoices on days in the period (no join)."""
    inv = invoices.where(on_days("created_at", start_date, end_date))
    agg = product_quantities(inv)
    top = agg.orderBy(F.col("total_qty").desc(), F.col("product_name").asc_nulls_first()).limit(k)
    return top.select("product_name", "total_qty",
                      _position([F.col("total_qty").desc(), F.col("product_name").asc_nulls_first()]))


def top_products(invoices: DataFrame, shops: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by units over live joined invoices; NULL product reads as ''."""
    j = _joined_per_shop(invoices, shops, accounts,
                         [F.coalesce("product_name", F.lit("")).alias("product_name")],
                         [F.sum("quantity").alias("q")])
    agg = j.groupBy("product_name").agg(F.sum("q").alias("total_qty"))
    order = [F.col("total_qty").desc(), F.col("product_name").asc()]
    return agg.orderBy(*order).limit(k).select("product_name", "total_qty", _position(order))


def rep_monthly_sales(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sales, units and count per (rep, month) over live joined invoices."""
    inv = invoices.where(F.col("created_at").isNotNull())
    j = _joined_per_shop(inv, shops, accounts, [month_key("created_at").alias("month")], _totals())
    return j.groupBy(F.col("rep_id").alias("user_id"), "month").agg(*_resum())


def product_monthly_quantities(invoices: DataFrame) -> DataFrame:
    """Units and sales per (month, exact product) over live invoices (no join)."""
    return (live_invoices(invoices).where(F.col("created_at").isNotNull())
            .groupBy(month_key("created_at").alias("month"), "product_name")
            .agg(F.sum("quantity").alias("total_qty"), F.sum("amount").alias("total_sales")))


def shop_activity(shops: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per shop: first and last purchase time, count, units and sales of live invoices."""
    agg = live_invoices(invoices).groupBy("client_id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), *_totals())
    out = _zero_filled(shops.select("client_id", "rep_id").join(agg, "client_id", "left"))
    return out.select("client_id", "rep_id", "first_at", "last_at", "invoice_count",
                      "total_qty", "total_sales")


PRESETS = (("daily", 0), ("weekly", 7), ("monthly", 30))


def rep_period_summary(accounts: DataFrame, shops: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """Per Rep account and report preset (daily, weekly, monthly as of a date): totals.

    One scan of the widest window (31 days) feeds all three presets through
    conditional sums; the presets are then unpivoted.
    """
    import datetime as dt
    as_of_d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    widest = max(d for _, d in PRESETS)
    inv = live_invoices(invoices).where(
        on_days("created_at", as_of_d - dt.timedelta(days=widest), as_of_d))
    aggs = []
    for name, days in PRESETS:
        inside = on_days("created_at", as_of_d - dt.timedelta(days=days), as_of_d)
        aggs += [F.sum(F.when(inside, F.col("amount"))).alias(f"{name}_s"),
                 F.sum(F.when(inside, F.col("quantity"))).alias(f"{name}_q"),
                 F.count_if(inside).alias(f"{name}_n")]
    per_shop = inv.groupBy("client_id").agg(*aggs)
    per_rep = (per_shop.join(shops.select("client_id", "rep_id"), "client_id")
               .groupBy(F.col("rep_id").alias("user_id"))
               .agg(*[F.sum(c).alias(c) for n, _ in PRESETS for c in (f"{n}_s", f"{n}_q", f"{n}_n")]))
    reps = accounts.where(F.col("role") == "Rep").select("user_id")
    wide = reps.join(per_rep, "user_id", "left")
    stacked = wide.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("preset"), F.col(f"{n}_s").alias("total_sales"),
                 F.col(f"{n}_q").alias("total_qty"), F.col(f"{n}_n").alias("invoice_count"))
        for n, _ in PRESETS])).alias("p")).select("user_id", "p.*")
    return _zero_filled(stacked)


def dormant_shops(shops: DataFrame, invoices: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Shops with no live invoice on days ``as_of - days``..``as_of``; later invoices ignored."""
    import datetime as dt
    as_of_d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    upto = live_invoices(invoices).where(
        F.col("created_at") < F.lit((as_of_d + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz"))
    last = upto.groupBy("client_id").agg(F.max("created_at").alias("last_at"))
    since = F.lit((as_of_d - dt.timedelta(days=days)).isoformat()).cast("timestamp_ntz")
    out = shops.select("client_id", "rep_id").join(last, "client_id", "left")
    out = out.where(F.col("last_at").isNull() | (F.col("last_at") < since))
    return out.select("client_id", "rep_id", "last_at",
                      F.date_diff(F.lit(as_of_d.isoformat()).cast("date"),
                                  F.to_date("last_at")).cast("int").alias("idle_days"))


def top_shops_per_rep(shops: DataFrame, invoices: DataFrame, accounts: DataFrame, k: int = 5) -> DataFrame:
    """Each account's ``k`` best shops by live sales (ties by client_id)."""
    per_shop = live_invoices(invoices).groupBy("client_id").agg(F.sum("amount").alias("total_sales"))
    owned = (shops.select("client_id", F.col("rep_id").alias("user_id"))
             .join(accounts.select("user_id"), "user_id")
             .join(per_shop, "client_id"))
    # One row per shop here; groups are a rep's shops, not its invoices.
    w = Window.partitionBy("user_id").orderBy(F.col("total_sales").desc(), F.col("client_id").asc())
    ranked = owned.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("user_id", "client_id", "total_sales", "position")


def _rep_month_sales(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    inv = invoices.where(F.col("created_at").isNotNull())
    j = _joined_per_shop(inv, shops, accounts, [month_key("created_at").alias("month")],
                         [F.sum("amount").alias("s")])
    return j.groupBy(F.col("rep_id").alias("user_id"), "month").agg(F.sum("s").alias("month_sales"))


def running_sales_per_rep(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Month-by-month cumulative sales per rep (one row per rep and month with sales)."""
    # Window input is one row per (rep, month): small and evenly spread.
    w = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    m = _rep_month_sales(invoices, shops, accounts)
    return m.withColumn("cumulative_sales", F.sum("month_sales").over(w))


def month_over_month_growth(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per rep and month with sales: previous calendar month's sales and relative change.

    The previous row in the rep's month order counts only when it is the
    calendar month just before (a gap month gives 0).  The window runs over
    one row per (rep, month).
    """
    m = _rep_month_sales(invoices, shops, accounts)
    w = Window.partitionBy("user_id").orderBy("month")
    just_before = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1), "yyyy-MM")
    prev = F.when(F.lag("month").over(w) == just_before, F.lag("month_sales").over(w)).otherwise(F.lit(0.0))
    out = m.withColumn("prev_sales", prev.cast("double"))
    return out.select("user_id", "month", "month_sales", "prev_sales",
                      F.when(F.col("prev_sales") != 0,
                             (F.col("month_sales") - F.col("prev_sales")) / F.col("prev_sales"))
                      .alias("growth"))


def admin_dashboard(invoices: DataFrame, shops: DataFrame, accounts: DataFrame, k: int = 10) -> DataFrame:
    """The three dashboard figures from one pass over the joined live invoices.

    One grouping-sets aggregate over the per-shop pre-aggregate computes sales
    per rep name, sales per month and units per product in a single shuffle.
    """
    pre = _joined_per_shop(
        invoices, shops, accounts,
        [month_key("created_at").alias("month"),
         F.coalesce("product_name", F.lit("")).alias("product")],
        [F.sum("amount").alias("s"), F.sum("quantity").alias("q")])
    g = pre.groupingSets([["rep_name"], ["month"], ["product"]], "rep_name", "month", "product") \
        .agg(F.sum("s").alias("s"), F.sum("q").alias("q"),
             F.grouping_id().alias("gid"))
    # grouping_id bits: rep_name (4), month (2), product (1); a set bit means "not grouped".
    gid = F.col("gid")
    stacked = g.where((gid != 5) | F.col("month").isNotNull()).select(
        F.when(gid == 3, F.lit("by_rep")).when(gid == 5, F.lit("by_month"))
        .otherwise(F.lit("top_products")).alias("figure"),
        F.when(gid == 3, F.col("rep_name")).when(gid == 5, F.col("month")).otherwise(F.col("product"))
        .alias("label"),
        F.when(gid == 6, F.col("q").cast("double")).otherwise(F.col("s")).alias("value"))
    # Product labels may be many, so their best are taken by a distributed top-k
    # before the ranking; reps and months are few.
    checkpoint_root(invoices.sparkSession)
    stacked = stacked.checkpoint(eager=True)
    products = F.col("figure") == "top_products"
    best = stacked.where(products).orderBy(F.col("value").desc(), F.col("label").asc()).limit(k)
    stacked = stacked.where(~products).unionByName(best)
    # Months rank by label; the other figures by value, then label.
    by_value = F.when(F.col("figure") != "by_month", -F.col("value"))
    w = Window.partitionBy("figure").orderBy(by_value.asc_nulls_first(), F.col("label").asc())
    return stacked.withColumn("position", F.row_number().over(w).cast("int"))


def rep_product_mix(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per rep and product (NULL read as ''): units, sales and the product's
    share of the rep's units, over live joined invoices.

    Pre-aggregated per (shop, product) before the joins; the share divides by
    the rep's total from a window over the per-(rep, product) rows, which are
    few per rep.
    """
    j = _joined_per_shop(invoices, shops, accounts,
                         [F.coalesce("product_name", F.lit("")).alias("product_name")],
                         [F.sum("quantity").alias("q"), F.sum("amount").alias("s")])
    g = j.groupBy(F.col("rep_id").alias("user_id"), "product_name").agg(
        F.sum("q").alias("total_qty"), F.sum("s").alias("total_sales"))
    rep_units = F.sum("total_qty").over(Window.partitionBy("user_id"))
    return g.withColumn("unit_share", F.when(rep_units != 0, F.col("total_qty") / rep_units))


def rep_daily_sales(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sales and invoice count per (rep, calendar day) over live joined invoices;
    the batch counterpart of the streaming daily figures."""
    inv = invoices.where(F.col("created_at").isNotNull())
    j = _joined_per_shop(inv, shops, accounts, [F.to_date("created_at").alias("day")],
                         [F.sum("amount").alias("s"), F.count(F.lit(1)).alias("n")])
    return j.groupBy(F.col("rep_id").alias("user_id"), "day").agg(
        F.sum("s").alias("total_sales"), F.sum("n").alias("invoice_count"))


def monthly_rep_ranking(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each month's rep ranking by sales (ties by user_id), with the rep's share
    of that month's sales.  The window runs over one row per (rep, month)."""
    m = _rep_month_sales(invoices, shops, accounts)
    by_month = Window.partitionBy("month")
    ranked = m.withColumn("position", F.row_number().over(
        by_month.orderBy(F.col("month_sales").desc(), F.col("user_id").asc())).cast("int"))
    total = F.sum("month_sales").over(by_month)
    return ranked.select("month", "user_id", "month_sales", "position",
                         F.when(total != 0, F.col("month_sales") / total).alias("sales_share"))
