"""Balanced territories and steady sales periods against plain loops.  All rows are made up."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from fieldsales.operators import levels, territories
from fieldsales.plans import jobs
from fieldsales.sources import schemas
from fieldsales.sources.tables import Tables


def check_territories(moves, invoices, shops, accounts):
    """The shops that reps give up are fixed; who gets them only has to fit."""
    reps = {a.user_id for a in accounts if a.role == "Rep" and a.is_active}
    sold = defaultdict(float)
    for i in invoices:
        if i.is_deleted is False:
            sold[i.client_id] += i.amount
    owned = {s.client_id: (s.rep_id, sold[s.client_id]) for s in shops if s.rep_id in reps}
    house = sum(x for _, x in owned.values()) / max(len(reps), 1)
    owned = {c: (r, x) for c, (r, x) in owned.items() if x <= house}
    load = dict.fromkeys(reps, 0.0)
    for r, x in owned.values():
        load[r] += x
    mean = sum(load.values()) / max(len(reps), 1)
    givers, want, after = {r for r in reps if load[r] > 1.1 * mean}, set(), dict(load)
    for r in givers:
        for x, c in sorted((-x, c) for c, (q, x) in owned.items() if q == r and 0 < x <= 0.1 * mean):
            if after[r] > 1.1 * mean:
                after[r] += x
                want.add((c, r))
    assert {(m.client_id, m.from_rep_id) for m in moves} == want and len(moves) == len(want)
    for m in moves:
        assert m.to_rep_id in reps - givers and m.sales == pytest.approx(owned[m.client_id][1])
        after[m.to_rep_id] += m.sales
    assert all(after[r] <= 1.1 * mean * (1 + 1e-9) for r in reps - givers)
    return len(want)


def test_territories_of_made_up_reps(spark):
    rng = random.Random(6)
    accounts = [(u, f"r{u}", "x", "Rep", u != 9) for u in range(1, 10)] + [(10, "a", "x", "Admin", True)]
    shops = [(c, "n", None, "a", rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 9, 10, 77]), f"C{c}", "") for c in range(1, 400)]
    invoices = [(i, rng.randint(1, 420), round(rng.expovariate(0.02), 2), 1, None, "", "ATF", rng.choice([False] * 9 + [None]))
                for i in range(3000)] + [(5000, 7, 1e6, 1, None, "", "ATF", False)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        (invoices, schemas.INVOICES), (shops, schemas.SHOPS), (accounts, schemas.ACCOUNTS))]
    moves = territories.rebalance_territories(*tables).collect()
    assert check_territories(moves, *[t.collect() for t in tables]) > 20


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_territories_of_stored_tables(spark, folder):
    t = Tables(spark, data_dir(folder))
    check_territories(jobs.rebalance_territories(spark, data_dir(folder)).collect(),
                      t.invoices.collect(), t.shops.collect(), t.accounts.collect())


def test_territories_without_reps(spark):
    empty = [spark.createDataFrame([], s) for s in (schemas.INVOICES, schemas.SHOPS, schemas.ACCOUNTS)]
    assert territories.rebalance_territories(*empty).count() == 0


def best_periods(sales):
    """Every way to cut the series, tried one by one."""
    n = len(sales)
    price = float(np.mean(np.diff(sales) ** 2)) * math.log(n) if n > 1 else 0
    options = []
    for cuts in range(n // 4 if n >= 8 else 1):
        for starts in itertools.combinations(range(4, n - 3), cuts):
            edges = [0, *starts, n]
            if all(b - a >= 4 for a, b in itertools.pairwise(edges)) or not cuts:
                cost = sum(float(((sales[a:b] - sales[a:b].mean()) ** 2).sum()) for a, b in itertools.pairwise(edges)) + price * cuts
                options.append((round(cost, 6), cuts, edges[:-1]))
    return min(options)[2]


def test_steady_periods_are_the_best():
    rng = np.random.default_rng(3)
    for n in (1, 5, 8, 9, 13, 17, 20):
        for _ in range(12):
            level = np.repeat(rng.integers(0, 4, n), rng.integers(1, 9))[:n] * 50.0
            sales = np.round(level + rng.normal(0, rng.choice([0, 5, 30]), n), 2)
            assert levels.steady_periods(sales) == best_periods(sales)
    assert levels.steady_periods(np.full(40, 100.1)) == [0]


def test_change_points_of_a_rep(spark):
    monday = dt.datetime(2024, 1, 1)
    weekly = [100, 110, 90, 105, 95, 100, 400, 410, 0, 395, 405, 400, 390, 400]
    invoices = [(k, 1, float(x), 1, monday + dt.timedelta(days=7 * k + k % 7, hours=23), "", "ATF", False)
                for k, x in enumerate(weekly) if x] + [(90, 1, 9e9, 1, monday, "", "ATF", None), (91, 1, 1.0, 1, None, "", "ATF", False),
                                                       (92, 2, 5.0, 1, monday, "", "ATF", False), (93, 8, 5.0, 1, monday, "", "ATF", False)]
    shops = [(1, "n", None, "a", 2, "C1", ""), (2, "n", None, "a", 3, "C2", ""), (8, "n", None, "a", 99, "C8", "")]
    accounts = [(2, "amal", "x", "Rep", True), (3, "badr", "x", "Admin", None), (4, "idle", "x", "Rep", True)]
    found = levels.sales_change_points(*[spark.createDataFrame(rows, schema) for rows, schema in (
        (invoices, schemas.INVOICES), (shops, schemas.SHOPS), (accounts, schemas.ACCOUNTS))]).collect()
    starts = best_periods(np.array(weekly, float))
    want = [
        (2, (monday + dt.timedelta(days=7 * a)).date(), b - a, pytest.approx(sum(weekly[a:b]) / (b - a)))
        for a, b in itertools.pairwise([*starts, len(weekly)])]
    assert sorted(map(tuple, found)) == [*want, (3, monday.date(), 1, 5.0)]
