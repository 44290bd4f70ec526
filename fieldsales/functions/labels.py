"""Display columns: money, account labels, fallbacks, report periods, sheet headers.

These produce the text the business shows to its Arabic-speaking staff; the
values below are the exact labels used on screen and in published sheets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.functions.columns import col

# Currency suffix shown after amounts (Egyptian pound).
CURRENCY = "ج.م"
# Yes / no shown for the account's active flag.
YES, NO = "نعم", "لا"
# Shown for an invoice whose product is missing or empty ("not specified").
UNSPECIFIED_PRODUCT = "غير محدد"
# Shown for an invoice without notes ("none").
NO_NOTES = "لا توجد"
# Parts of an invoice's title: "invoice number", "client" and "date".
TITLE_NUMBER, TITLE_CLIENT, TITLE_DATE = "فاتورة رقم ", " - العميل: ", " - التاريخ: "

# Published sheet headers, in sheet column order: invoice number, date, client,
# product, quantity, total, rep, upload date.
SHEET_HEADERS = {
    "invoice_id": "رقم الفاتورة",
    "created_at": "التاريخ",
    "client_name": "العميل",
    "product_name": "المنتج",
    "quantity": "العدد",
    "amount": "الإجمالي",
    "rep_name": "المندوب",
    "uploaded_at": "تاريخ_الرفع",
}

# Report period presets: days before the as-of date that the period starts.
PERIOD_PRESETS = {"daily": 0, "weekly": 7, "monthly": 30}


def format_money(amount: str | Column, grouped: bool = True) -> Column:
    """Two decimals plus the currency suffix; thousands separators when ``grouped``."""
    a = col(amount)
    text = F.format_number(a, 2) if grouped else F.format_string("%.2f", a)
    return F.concat(text, F.lit(" " + CURRENCY))


def account_label(username: str | Column = "username", user_id: str | Column = "user_id") -> Column:
    """``name (ID: n)``, as account pickers show it."""
    return F.concat(col(username), F.lit(" (ID: "), col(user_id).cast("string"), F.lit(")"))


def invoice_title(invoice_id: str | Column, client: str | Column, created_at: str | Column) -> Column:
    """Number, client and day of an invoice in one line; an unknown day is left out."""
    day = F.coalesce(F.to_date(col(created_at)).cast("string"), F.lit(""))
    return F.concat(F.lit(TITLE_NUMBER), col(invoice_id).cast("string"), F.lit(TITLE_CLIENT), col(client),
                    F.lit(TITLE_DATE), day)


def active_label(flag: str | Column = "is_active") -> Column:
    """Yes for an active account, no otherwise (NULL included)."""
    return F.when(col(flag) == F.lit(True), F.lit(YES)).otherwise(F.lit(NO))


def or_default_text(c: str | Column, default: str) -> Column:
    """The text, or ``default`` when it is NULL or empty."""
    return F.coalesce(F.nullif(col(c), F.lit("")), F.lit(default))


def period_bounds(preset: str, as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """First and last day (both inclusive) of a report preset ending on ``as_of``.

    'weekly' covers 8 calendar days and 'monthly' 31; any other name is a
    custom period, which starts out as the weekly one.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    back = PERIOD_PRESETS.get(preset, PERIOD_PRESETS["weekly"])
    return day - dt.timedelta(days=back), day


def with_sheet_headers(df: DataFrame) -> DataFrame:
    """Rename report columns to the published sheet's headers."""
    return df.withColumnsRenamed({c: h for c, h in SHEET_HEADERS.items() if c in df.columns})
