"""Periods of steady sales: where a rep's weekly sales changed their level for good.

Invoices are summed by rep and week first, so one rep's series has as many
numbers as weeks have passed, whatever it sold.  Each series is then cut by
dynamic programming: the best cut of the first weeks extends to the best cut of more.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.operators.facts import live_invoices, shop_reps

SHORTEST = 4   # weeks in a period


def steady_periods(sales: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """First weeks of the periods that fit ``sales`` best, at a price for each cut.

    The price is twice the noise between neighbouring weeks times ln(n).  Of
    equally good ones the fewest cuts win, then the earliest.
    """
    n = len(sales)
    if n < 2 * shortest:
        return [0]
    centred = sales - sales.mean()   # smaller numbers keep more digits
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    price = np.mean(np.diff(sales) ** 2) * math.log(n)
    even = 1e-9 * (squares[-1] + price)   # costs this close are equal but for rounding
    best: list[tuple | None] = [None] * (n + 1)
    best[0] = (-price, -1, ())
    for end in range(shortest, n + 1):
        for start in range(end - shortest + 1):
            if best[start] is None:
                continue
            cost, cuts, starts = best[start]
            spread = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
            found = (cost + spread + price, cuts + 1, (*starts, start))
            if best[end] is None or found[0] < best[end][0] - even or (
                    found[0] <= best[end][0] + even and found[1:] < best[end][1:]):
                best[end] = found
    return list(best[n][2])


def sales_change_points(invoices: DataFrame, shops: DataFrame, accounts: DataFrame) -> DataFrame:
    """Periods of steady weekly sales per account: ``started_on``, ``weeks`` and mean ``weekly_sales``.

    A series runs from the account's first to its last week with a live
    invoice; weeks between without one count 0.  Below twice the shortest
    period it stays whole.
    """
    owners = shop_reps(shops.select("client_id", "rep_id"), accounts).select("client_id", F.col("rep_id").alias("user_id"))
    by_shop = live_invoices(invoices).where("created_at IS NOT NULL").groupBy(
        "client_id", F.date_trunc("week", "created_at").cast("date").alias("week")).agg(F.sum("amount").alias("sales"))
    weekly = by_shop.join(owners, "client_id").groupBy("user_id", "week").agg(F.sum("sales").alias("sales"))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        week = pd.to_datetime(rows["week"])
        series = pd.Series(rows["sales"].to_numpy(), week).resample("7D", origin=week.min()).sum()
        starts = steady_periods(series.to_numpy())
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({"user_id": rows["user_id"].iloc[0], "started_on": [series.index[a].date() for a in starts],
                             "weeks": [b - a for a, b in zip(starts, ends)],
                             "weekly_sales": [series.iloc[a:b].mean() for a, b in zip(starts, ends)]})

    return weekly.groupBy("user_id").applyInPandas(periods, "user_id long, started_on date, weeks int, weekly_sales double")
