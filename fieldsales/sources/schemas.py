"""Declared schemas of the base tables, the request tables and the report store."""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, B, TS = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNTS = _schema(("user_id", L), ("username", S), ("password_hash", S), ("role", S),
                   ("is_active", B))

# The greatest account id issued up to each save, deleted accounts included.
ACCOUNT_ID_MARKS = _schema(("last_user_id", L), ("saved_at", TS))

SHOPS = _schema(("client_id", L), ("name", S), ("phone", S), ("address", S), ("rep_id", L),
                ("client_code", S), ("location", S))

INVOICES = _schema(("invoice_id", L), ("client_id", L), ("amount", D), ("quantity", L),
                   ("created_at", TS), ("notes", S), ("product_name", S), ("is_deleted", B))

# Export of the older database: no product or delete flag, time stored as text.
INVOICES_LEGACY = _schema(("invoice_id", L), ("client_id", L), ("amount", D), ("quantity", L),
                          ("created_at", S), ("notes", S))

# The published worksheet store, one row per report line.
REPORT_SHEET = _schema(("sheet_name", S), ("invoice_id", L), ("created_at", S),
                       ("client_name", S), ("product_name", S), ("quantity", L), ("amount", D),
                       ("rep_name", S), ("uploaded_at", S))

INVOICE_REQUESTS = _schema(("seq", L), ("client_id", L), ("quantity", L), ("unit_price", D),
                           ("product", S), ("custom_product", S), ("notes", S),
                           ("submitted_by", L), ("requested_at", TS))

SHOP_REQUESTS = _schema(("seq", L), ("action", S), ("client_id", L), ("name", S), ("phone", S),
                        ("address", S), ("location", S), ("rep_id", L), ("requested_at", TS))

ACCOUNT_REQUESTS = _schema(("seq", L), ("action", S), ("user_id", L), ("username", S),
                           ("password", S), ("role", S), ("is_active", B),
                           ("acting_user_id", L), ("requested_at", TS))

REP_TRANSFERS = _schema(("seq", L), ("old_rep_id", L), ("new_rep_id", L),
                        ("acting_user_id", L), ("offboard", B), ("requested_at", TS))

INVOICE_DELETES = _schema(("seq", L), ("invoice_id", L), ("requested_by", L),
                          ("requested_at", TS))

LOGIN_ATTEMPTS = _schema(("attempt_id", L), ("username", S), ("password_hash", S),
                         ("attempted_at", TS))

TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "account_id_marks": ACCOUNT_ID_MARKS,
    "shops": SHOPS,
    "invoices": INVOICES,
    "invoices_legacy": INVOICES_LEGACY,
    "report_sheet": REPORT_SHEET,
    "invoice_requests": INVOICE_REQUESTS,
    "shop_requests": SHOP_REQUESTS,
    "account_requests": ACCOUNT_REQUESTS,
    "rep_transfers": REP_TRANSFERS,
    "invoice_deletes": INVOICE_DELETES,
    "login_attempts": LOGIN_ATTEMPTS,
}

# Columns added to the base tables after their first release, with the value
# an older file gets when it lacks the column (a NULL in a present column stays).
UPGRADE_DEFAULTS: dict[str, dict[str, object]] = {
    "shops": {"location": ""},
    "invoices": {"product_name": "", "is_deleted": False},
}
