"""Totals kept from changed invoices equal those of a full run.  All rows are made up."""

import os
import random

import pytest

from fieldsales.operators import performance, upkeep
from fieldsales.plans import jobs
from fieldsales.sources import schemas
from conftest import data_dir
from small_tables import frames


def test_totals_follow_edits_moves_and_deletions(spark):
    _, shops, accounts = frames(spark)
    rng = random.Random(1)
    table = {i: (i, rng.randint(1, 9), round(rng.random() * 99, 2), rng.randint(1, 9), None, "", "ATF", rng.choice([False, False, True, None]))
             for i in range(200)}

    def frame(rows):
        return spark.createDataFrame(list(rows), schemas.INVOICES)

    totals = performance.per_shop_totals(frame(table.values()))
    for _ in range(3):
        edited = {i: (i, rng.randint(1, 9), round(rng.random() * 99, 2), 1, None, "", "ATF", rng.choice([False, True])) for i in rng.sample(range(260), 60)}
        gone = [i for i in rng.sample(sorted(table), 20) if i not in edited]
        before = [table[i] for i in [*edited, *gone] if i in table]
        totals = upkeep.updated_totals(totals, frame(before), frame(edited.values()))
        table = {i: r for i, r in (table | edited).items() if i not in gone}
    found = upkeep.leaderboard(totals, shops, accounts).collect()
    full = performance.rep_performance(frame(table.values()), shops, accounts).collect()
    assert [(r.user_id, r.total_qty, r.invoice_count, r.position) for r in found] == [(r.user_id, r.total_qty, r.invoice_count, r.position) for r in full]
    assert [r.total_sales for r in found] == [pytest.approx(r.total_sales) for r in full]


def test_stored_totals_give_the_next_leaderboard(spark, scratch):
    root, path = data_dir("sf0.001"), os.path.join(scratch, "totals")
    first = jobs.leaderboard_changes(spark, root, out_path=path)
    # The requests are not applied to the table, so a run from the stored totals adds their invoices again.
    again = jobs.leaderboard_changes(spark, root, totals_path=path)
    assert {(r.user_id, r.position) for r in first.collect()} == {(r.user_id, r.former_position) for r in again.collect()}
