"""Replaying all request tables in time order on the small business."""

import datetime as dt
import random

from fieldsales.operators import replay
from fieldsales.sources import schemas
from small_tables import frames, rows


def ts(day, hour=9):
    return dt.datetime(2024, 5, day, hour)


def test_replay_respects_request_time(spark):
    inv, shops, acc = frames(spark)
    shop_req = spark.createDataFrame([
        (1, "add", None, "Oasis", None, "Siwa", None, 3, ts(2)),           # becomes shop 9
        (2, "update", 3, "Delta", None, "Tanta", None, 5, ts(6)),          # after the transfer below
        (3, "update", 9, "Oasis", "0100", "Siwa", None, None, ts(1, 8)),   # before shop 9 exists
    ], schemas.SHOP_REQUESTS)
    inv_req = spark.createDataFrame([
        (1, 9, 2, 5.0, "ATF", None, "", 3, ts(1)),   # shop 9 not added yet
        (2, 9, 2, 5.0, "ATF", None, "", 3, ts(3)),   # becomes invoice 14
    ], schemas.INVOICE_REQUESTS)
    deletes = spark.createDataFrame([
        (1, 14, 1, ts(1)),   # invoice 14 does not exist yet
        (2, 14, 1, ts(4)),
        (3, 1, 1, ts(4)),
    ], schemas.INVOICE_DELETES)
    transfers = spark.createDataFrame([
        (1, 3, 2, 1, False, ts(5)),   # shops 3 and 9 go to rep 2
        (2, 6, 5, 1, True, ts(8)),    # offboard fadi: shop 5 to emad
    ], schemas.REP_TRANSFERS)
    # Made-up account requests (names and password) for the test.
    acct_req = spark.createDataFrame([
        (1, "delete", 6, None, None, None, None, 1, ts(7)),                    # fadi still owns shop 5
        (2, "delete", 6, None, None, None, None, 1, ts(9)),                    # already offboarded
        (3, "create", None, "gala", "Passw0rd!", "Rep", None, None, ts(10)),   # id 7: 6 is never reused
        (4, "activate", 7, None, None, None, False, None, ts(9, 10)),           # before gala exists
        (5, "activate", 7, None, None, None, False, None, ts(11)),
    ], schemas.ACCOUNT_REQUESTS)
    r = replay.replay_changes(acc, shops, inv, acct_req, shop_req, inv_req, transfers, deletes)
    got = {(o.kind, o.seq): (o.ok, o.reject_reason) for o in r.outcomes.collect()}
    assert got[("invoice", 1)] == (False, "unknown_client") and got[("invoice", 2)] == (True, None)
    assert got[("shop", 3)] == (False, "not_found") and got[("shop", 1)] == (True, None)
    assert got[("delete", 1)] == (False, "not_found") and got[("delete", 2)] == (True, None)
    assert got[("account", 1)] == (False, "has_clients") and got[("account", 2)] == (False, "not_found")
    assert got[("transfer", 2)] == (True, None)
    assert got[("account", 4)] == (False, "not_found") and got[("account", 5)] == (True, None)
    owners = dict(rows(r.shops, "client_id", "rep_id"))
    assert owners[3] == 5 and owners[9] == 2 and owners[5] == 5 and owners[4] == 4
    accounts = {a.user_id: a for a in r.accounts.collect()}
    assert 6 not in accounts and accounts[7].username == "gala" and accounts[7].is_active is False
    flags = dict(rows(r.invoices, "invoice_id", "is_deleted"))
    assert flags[14] is True and flags[1] is True and flags[2] is False
    assert r.invoices.where("invoice_id = 14").first().created_at == ts(3)


def test_replay_without_requests_keeps_the_tables(spark):
    inv, shops, acc = frames(spark)

    def empty(name):
        return spark.createDataFrame([], schemas.TABLES[name])

    r = replay.replay_changes(acc, shops, inv, empty("account_requests"), empty("shop_requests"),
                              empty("invoice_requests"), empty("rep_transfers"), empty("invoice_deletes"))
    assert sorted(r.accounts.collect()) == sorted(acc.collect())
    assert sorted(r.shops.collect()) == sorted(shops.collect())
    assert sorted(r.invoices.collect()) == sorted(inv.collect())


def one_by_one(accounts, owners, requests):
    """The same rules for account requests and transfers, applied in a loop."""
    accounts = {a[0]: list(a) for a in accounts}
    last, outcomes = max(accounts), {}
    for _, rank, seq, action, r in sorted(requests, key=lambda x: x[:3]):
        reason = None
        if action == "create":
            if any(a[1] == r["username"] for a in accounts.values()):
                reason = "duplicate_username"
            else:
                last += 1
                accounts[last] = [last, r["username"], "", r["role"], True]
        elif action == "activate":
            if r["user_id"] not in accounts:
                reason = "not_found"
            else:
                accounts[r["user_id"]][4] = r["is_active"]
        elif action == "delete":
            if r["user_id"] in owners.values():
                reason = "has_clients"
            elif accounts.pop(r["user_id"], None) is None:
                reason = "not_found"
        else:
            old, new = r["old"], r["new"]
            if action == "offboard":
                if old not in accounts or accounts[old][3] != "Rep":
                    reason = "not_a_rep"
                elif new == old or new not in accounts or accounts[new][3] != "Rep" or not accounts[new][4]:
                    reason = "invalid_target"
                else:
                    del accounts[old]
            if reason is None:
                owners = {shop: new if rep == old else rep for shop, rep in owners.items()}
        outcomes["transfer" if rank else "account", seq] = reason
    return {(a[0], a[1], a[4]) for a in accounts.values()}, owners, outcomes


def test_requests_that_depend_on_each_other_match_a_loop(spark):
    # Requests drawn at random for the test; few ids and names, so that most depend on earlier ones.
    draw = random.Random(5)
    inv, shops, acc = frames(spark)
    requests, account_rows, transfer_rows = [], [], []
    for seq in range(1, 61):
        at = ts(1 + seq // 6)
        if draw.random() < 0.65:
            action = draw.choice(["create", "create", "activate", "delete"])
            r = {"user_id": draw.randint(2, 14), "username": f"rep{draw.randint(1, 6)}", "role": "Rep",
                 "is_active": draw.random() < 0.7}
            creates = action == "create"
            account_rows.append((seq, action, None if creates else r["user_id"], r["username"] if creates else None,
                                 "Passw0rd!" if creates else None, "Rep" if creates else None,
                                 r["is_active"] if action == "activate" else None, 1, at))
            requests.append((at, 0, seq, action, r))
        else:
            offboard, old, new = draw.random() < 0.6, draw.randint(2, 14), draw.randint(2, 14)
            transfer_rows.append((seq, old, new, 1, offboard, at))
            requests.append((at, 1, seq, "offboard" if offboard else "transfer", {"old": old, "new": new}))
    r = replay.replay_changes(
        acc, shops, inv, spark.createDataFrame(account_rows, schemas.ACCOUNT_REQUESTS),
        *[spark.createDataFrame([], schemas.TABLES[t]) for t in ("shop_requests", "invoice_requests")],
        spark.createDataFrame(transfer_rows, schemas.REP_TRANSFERS),
        spark.createDataFrame([], schemas.INVOICE_DELETES))
    accounts, owners, outcomes = one_by_one(
        [tuple(a) for a in acc.collect()], dict(rows(shops, "client_id", "rep_id")), requests)
    assert {(o.kind, o.seq): o.reject_reason for o in r.outcomes.collect()} == outcomes
    assert len(set(outcomes.values())) == 6
    assert set(rows(r.accounts, "user_id", "username", "is_active")) == accounts
    assert dict(rows(r.shops, "client_id", "rep_id")) == owners
