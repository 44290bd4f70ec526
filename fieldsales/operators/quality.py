"""Data-quality findings: orphans, code clashes, double submissions, late entry,
price outliers, repeated sheet rows and published-report reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.functions.columns import (CLIENT_CODE_PATTERN, code_number, micros_between)
from fieldsales.operators.components import checkpointed
from fieldsales.operators.facts import live_invoices
from fieldsales.operators.ordering import with_prior_max
from fieldsales.session import checkpoint_root


def orphan_rows(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Invoices naming no shop, and shops naming no account (anti-joins)."""
    inv = invoices.join(shops.select("client_id"), "client_id", "left_anti").select(
        F.lit("invoice_without_shop").alias("kind"), F.col("invoice_id").alias("row_id"),
        F.col("client_id").alias("missing_ref"))
    shp = shops.join(accounts.select(F.col("user_id").alias("rep_id")), "rep_id", "left_anti").select(
        F.lit("shop_without_rep").alias("kind"), F.col("client_id").alias("row_id"),
        F.col("rep_id").alias("missing_ref"))
    return inv.unionByName(shp)


def malformed_client_codes(shops: DataFrame) -> DataFrame:
    """Codes that are not ``C`` + digits, and well-formed codes sharing a number.

    ``number`` is NULL for a shared number too long for a BIGINT.
    """
    s = shops.select("client_id", "client_code",
                     F.col("client_code").rlike(CLIENT_CODE_PATTERN).alias("_ok"),
                     code_number("client_code").alias("_num"))
    bad = s.where(~F.coalesce("_ok", F.lit(False))).select(
        "client_id", "client_code", F.lit("malformed").alias("problem"),
        F.lit(None).cast("long").alias("number"))
    shared = s.where("_ok").groupBy("_num").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    dup = s.where("_ok").join(shared, "_num", "left_semi").select(
        "client_id", "client_code", F.lit("duplicate_number").alias("problem"),
        F.col("_num").try_cast("long").alias("number"))
    return bad.unionByName(dup)


DUPLICATE_WINDOW_SECONDS = 60
# How many windows a time bucket spans: about one invoice in so many is offered to a second bucket.
WINDOWS_PER_BUCKET = 20
_CONTENT = ["client_id", "quantity", "amount", "product_name", "notes"]


def _text_or_digest(text: str) -> Column:
    """``text``, or its digest of 64 characters where that is shorter: equal for equal texts only."""
    return F.when(F.octet_length(text) < 64, F.col(text)).otherwise(F.sha2(text, 256)).alias(text)


def _in_buckets(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` in the time bucket ``_b`` of their time ``_t``; those of its last ``width`` also in the next one.

    A bucket is named by its start, which is after ``_t`` only in the next bucket.
    """
    span = WINDOWS_PER_BUCKET * width
    start = F.col("_t") - F.pmod("_t", F.lit(span))
    late = F.col("_t") >= start + F.lit(span - width)
    return rows.withColumn("_b", F.explode(F.when(late, F.array(start, start + F.lit(span))).otherwise(F.array(start))))


def duplicate_submissions(invoices: DataFrame, window_seconds: int = DUPLICATE_WINDOW_SECONDS) -> DataFrame:
    """Live invoices repeating an earlier invoice's content within ``window_seconds``.

    Each invoice B is matched with the latest A before it in (created_at,
    invoice_id) order that has equal content (NULL equals NULL) and is at most
    the window older.  Rows are grouped by content *and* time bucket; those of
    a bucket's last window are also offered as candidates to the next bucket,
    so no group ever holds all rows of a busy shop.  No pairs are built: the
    match is the row before.
    """
    width = window_seconds * 1_000_000
    live = live_invoices(invoices).where(F.col("created_at").isNotNull()).select(
        "invoice_id", "client_id", "quantity", "amount", _text_or_digest("product_name"), _text_or_digest("notes"),
        micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "created_at").alias("_t"))
    # Plain columns, not a struct of them: Spark would build it before the shuffle and send it along.
    w = Window.partitionBy(*_CONTENT, "_b").orderBy("_t", "invoice_id")
    found = _in_buckets(live, width).withColumns({
        "duplicate_of": F.lag("invoice_id").over(w), "gap_micros": F.col("_t") - F.lag("_t").over(w)})
    return found.where((F.col("_b") <= F.col("_t")) & (F.col("gap_micros") <= width)).select(
        "invoice_id", "duplicate_of", "gap_micros")


SHEET_COLUMNS = ["sheet_name", "invoice_id", "created_at", "client_name", "product_name",
                 "quantity", "amount", "rep_name", "uploaded_at"]


def report_sheet_dedup(sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows with the number of copies of each (NULL equals NULL)."""
    return sheet.groupBy(*SHEET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


LATE_AFTER_HOURS = 24


def late_invoices(invoices: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Invoices time-stamped more than ``hours`` before an invoice entered earlier.

    ``high_water`` is the greatest created_at among smaller invoice ids: a
    prefix maximum in id order, computed slice by slice (see ordering).
    """
    rows = invoices.select("invoice_id", "created_at")
    hw = with_prior_max(rows, [F.col("invoice_id").asc()], "created_at", "high_water")
    hw = hw.where(F.col("created_at").isNotNull() & F.col("high_water").isNotNull())
    hw = hw.withColumn("lag_micros", micros_between("created_at", "high_water"))
    return hw.where(F.col("lag_micros") > F.lit(hours * 3600 * 1_000_000)).select(
        "invoice_id", "created_at", "high_water", "lag_micros")


MEDIAN_ACCURACY = 100_000
# A hot group's rows are spread over this many join keys, by all their columns: one value may be most of a group.
SALTS = 16


def _with_group_values(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``df`` joined on ``key`` to ``groups``, of one row per key; a hot group's rows are joined by several tasks."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)).cast("int")
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return df.withColumn("_salt", salt).join(copies, [key, "_salt"]).drop("_salt")


def exact_median(df: DataFrame, key: str, value: str, name: str = "median",
                 accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values).

    Spark's ``median`` keeps every value of a group in one buffer, so a group
    holding a third of all rows would not fit.  Here a mergeable quantile
    sketch first brackets the middle ranks of each group (one pass); one more
    pass counts the values below the bracket and each distinct value inside it
    (a few per group), which locates the two middle values.  The per-group
    results are small and checkpointed.  Groups whose bracket misses the middle
    ranks are counted again with a wider one; the widest holds every value.
    """
    checkpoint_root(df.sparkSession)
    margin, found = 3.0 / accuracy, None
    while True:
        medians, missed = _bracketed_median(df, key, value, name, accuracy, margin)
        found = medians if found is None else found.unionByName(medians)
        if missed.isEmpty():
            return found
        df, margin = df.join(missed, key, "left_semi"), margin * 10


def _bracketed_median(df: DataFrame, key: str, value: str, name: str, accuracy: int,
                      margin: float) -> tuple[DataFrame, DataFrame]:
    """Medians of the groups whose middle ranks lie within ``margin`` of the sketch's, and the other keys."""
    stats = df.groupBy(key).agg(
        F.count(F.col(value)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy)
        .alias("_b"))
    stats = stats.select(key, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
                         F.floor((F.col("_n") + 1) / 2).alias("_r1"),
                         F.ceil((F.col("_n") + 1) / 2).alias("_r2")).checkpoint(eager=True)
    v = F.col(value)
    place = F.when(v < F.col("_lo"), F.lit(-1)).when(v > F.col("_hi"), F.lit(1)).otherwise(F.lit(0))
    counts = (_with_group_values(df.where(v.isNotNull()), stats.select(key, "_lo", "_hi"), key)
              .groupBy(key, place.alias("_place"), F.when(place == 0, v).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c"))
              .where(F.col("_place") <= 0)).checkpoint(eager=True)
    below = counts.where(F.col("_place") == -1).select(key, F.col("_c").alias("_below"))
    inside = counts.where(F.col("_place") == 0).select(key, F.col("_v").alias(value), "_c")
    # One row per distinct value inside the bracket: small per group.
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (inside.join(stats, key).join(below, key, "left")
              .withColumn("_before", F.coalesce("_below", F.lit(0)) + F.coalesce(F.sum("_c").over(w), F.lit(0))))

    def covers(r):
        return (F.col("_before") < F.col(r)) & (F.col("_before") + F.col("_c") >= F.col(r))

    picked = ranked.groupBy(key).agg(
        F.max(F.when(covers("_r1"), F.col(value))).alias("_v1"),
        F.max(F.when(covers("_r2"), F.col(value))).alias("_v2"))
    # Stored with its true size, so that a join with it need not sort the rows of ``df``.
    found = checkpointed(picked.where(F.col("_v1").isNotNull() & F.col("_v2").isNotNull()).select(
        key, ((F.col("_v1") + F.col("_v2")) / 2).alias(name)))
    missed = stats.where(F.col("_n") > 0).join(found, key, "left_anti").select(key)
    return found, missed


def price_outliers(invoices: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Live invoices whose unit price is below ``low`` or above ``high`` times the
    product's median unit price (exact median, mean of the middle two)."""
    base = live_invoices(invoices).where(
        (F.col("quantity") > 0) & F.col("product_name").isNotNull() & (F.col("product_name") != ""))
    base = base.select("invoice_id", "product_name",
                       (F.col("amount") / F.col("quantity")).alias("unit_price"))
    med = exact_median(base, "product_name", "unit_price", "median_price")
    out = _with_group_values(base, med, "product_name")
    return out.where((F.col("unit_price") < F.col("median_price") * low) |
                     (F.col("unit_price") > F.col("median_price") * high)).select(
        "invoice_id", "product_name", "unit_price", "median_price")


def reconcile_published_report(sheet: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each published (sheet, invoice) pair against the current invoice.

    Status: missing (no such invoice), deleted, changed (a line's quantity or
    amount differs, NULL differing from a value), else ok.
    """
    pairs = sheet.where(F.col("invoice_id").isNotNull())
    lines = pairs.groupBy("sheet_name", "invoice_id").agg(F.count(F.lit(1)).alias("lines"))
    shown = pairs.select("sheet_name", "invoice_id", F.col("quantity").alias("_sq"),
                         F.col("amount").alias("_sa")).distinct()
    inv = invoices.select("invoice_id", "quantity", "amount", "is_deleted",
                          F.lit(True).alias("_found"))
    j = shown.join(inv, "invoice_id", "left")
    differs = ~(F.col("_sq").eqNullSafe(F.col("quantity")) & F.col("_sa").eqNullSafe(F.col("amount")))
    flags = j.groupBy("sheet_name", "invoice_id").agg(
        F.max("_found").alias("_found"),
        F.max(F.col("is_deleted") == F.lit(True)).alias("_deleted"),
        F.max(differs).alias("_changed"))
    status = (F.when(F.col("_found").isNull(), F.lit("missing"))
              .when(F.coalesce("_deleted", F.lit(False)), F.lit("deleted"))
              .when(F.coalesce("_changed", F.lit(False)), F.lit("changed"))
              .otherwise(F.lit("ok")))
    return lines.join(flags, ["sheet_name", "invoice_id"]).select(
        "sheet_name", "invoice_id", status.alias("status"), "lines")
