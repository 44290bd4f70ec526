"""A small hand-made business: six accounts, eight shops, thirteen invoices.

The rows are made up for the tests.  They cover an admin who owns a shop, an
inactive rep with sales, a rep without shops, a rep whose only invoice is
deleted, a shop whose rep does not exist, an invoice of an unknown shop, ties
on time, free samples, NULL and '' products, and invoices at the edges of the
daily, weekly and monthly report periods as of 2024-03-31.
"""

import datetime as dt

from fieldsales.sources import schemas


def ts(text):
    return dt.datetime.fromisoformat(text)


ACCOUNTS = [
    (1, "admin", "x", "Admin", True),
    (2, "amal", "x", "Rep", True),
    (3, "badr", "x", "Rep", True),
    (4, "dina", "x", "Rep", False),
    (5, "emad", "x", "Rep", True),
    (6, "fadi", "x", "Rep", True),
]

SHOPS = [
    (1, "Nile Motors", "0555001", "Cairo", 2, "C001", "Block 4"),
    (2, "ورشة النور", None, "Giza", 2, "C002", None),
    (3, 'Delta, "East"', "", "Tanta", 3, "C003", ""),
    (4, "Canal Trucks", None, "Suez", 4, "C004", ""),
    (5, "Quiet Garage", None, "Aswan", 6, "C005", ""),
    (6, "House Account", None, "Cairo", 1, "C006", ""),
    (7, "New Lead", None, "Luxor", 2, "C999", ""),
    (8, "Lost Owner", None, "Qena", 99, "C1000", ""),
]

INVOICES = [
    (1, 1, 100.00, 10, ts("2024-01-15 09:00:00"), "", "ATF", False),
    (2, 1, 50.00, 5, ts("2024-02-29 23:59:59.999999"), "", "Gear", False),
    (3, 2, 75.50, 3, ts("2024-03-01 00:00:00"), "cash", "Brake", False),
    (4, 3, 200.00, 8, ts("2024-03-23 23:59:59"), "", "Hydraulic", False),
    (5, 3, 25.50, 2, ts("2024-03-24 00:00:00"), None, None, False),
    (6, 4, 40.00, 4, ts("2024-03-30 12:00:00"), "", "", False),
    (7, 1, 0.00, 1, ts("2024-03-31 23:59:59.999999"), "sample", "ATF", False),
    (8, 1, 30.00, 3, ts("2024-03-31 23:59:59.999999"), "", "Gear", False),
    (9, 2, 999.00, 99, ts("2024-03-31 10:00:00"), "", "ATF", True),
    (10, 5, 500.00, 50, ts("2024-03-28 10:00:00"), "", "Gear", True),
    (11, 6, 60.00, 6, ts("2024-04-01 00:00:00"), "", "ATF", False),
    (12, 8, 10.00, 1, ts("2024-03-29 08:00:00"), "", "Coolant", False),
    (13, 77, 5.00, 1, ts("2024-03-29 09:00:00"), "", "Coolant", False),
]


def frames(spark):
    return (spark.createDataFrame(INVOICES, schemas.INVOICES),
            spark.createDataFrame(SHOPS, schemas.SHOPS),
            spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]
