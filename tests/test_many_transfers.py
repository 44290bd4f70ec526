"""A thousand transfers, most of them back and forth between two reps, against a plain loop.  All rows are made up."""

import datetime as dt
import random

import pytest

from fieldsales.operators import changes, ownership, replay
from fieldsales.sources import schemas

START = dt.datetime(2024, 1, 1)
SHOPS = [(c, f"n{c}", None, "a", 1 + c % 5, f"C{c:03d}", "") for c in range(1, 21)]


@pytest.fixture(scope="module")
def transfers():
    rng = random.Random(4)
    pairs = [(1, 2) if k % 2 else (2, 1) for k in range(900)] + [(rng.randint(1, 5), rng.randint(1, 5)) for _ in range(100)]
    rng.shuffle(pairs)
    return [(k, old, new, 6, False, START + dt.timedelta(hours=k)) for k, (old, new) in enumerate(pairs, 1)]


def replayed(transfers):
    owner = {c: r for c, *_, r, _, _ in SHOPS}
    hops, history = dict.fromkeys(owner, 0), {(c, r, None) for c, r in owner.items()}
    for _, old, new, *_, at in transfers:
        for c in [c for c, r in owner.items() if r == old and old != new]:
            owner[c], hops[c] = new, hops[c] + 1
            history.add((c, new, at))
    return owner, hops, history


def test_final_owners_and_histories(spark, transfers):
    shops, requests = spark.createDataFrame(SHOPS, schemas.SHOPS), spark.createDataFrame(transfers, schemas.REP_TRANSFERS)
    owner, hops, history = replayed(transfers)
    found = {r.client_id: (r.final_rep_id, r.hops) for r in changes.transfer_chains(requests, shops).collect()}
    assert found == {c: (owner[c], hops[c]) for c in owner if hops[c]}
    rows = ownership.ownership_history(shops, requests, spark.createDataFrame([], schemas.SHOP_REQUESTS)).collect()
    assert {(r.client_id, r.rep_id, r.from_time) for r in rows} == history and len(rows) == len(history)


def test_replay_of_all_requests(spark, transfers):
    accounts = [(k, f"user{k}", "x", "Rep", True) for k in range(1, 7)]
    tables = {name: spark.createDataFrame(rows, getattr(schemas, name.upper())) for name, rows in (
        ("accounts", accounts), ("shops", SHOPS), ("invoices", []), ("account_requests", []), ("shop_requests", []),
        ("invoice_requests", []), ("rep_transfers", transfers), ("invoice_deletes", []))}
    found = replay.replay_changes(**tables).shops.collect()
    assert {r.client_id: r.rep_id for r in found} == replayed(transfers)[0]
