"""Change jobs on the small business: each case starts again from the same tables."""

import datetime as dt

import pytest

from fieldsales.functions.columns import UNLISTED_PRODUCT_LABEL
from fieldsales.operators import changes, directory, performance
from fieldsales.sources import schemas
from small_tables import frames, rows

NOW = dt.datetime(2024, 4, 2, 10, 0)


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def _acct_req(spark, reqs):
    full = [(seq, action, uid, name, pw, role, active, acting, NOW)
            for seq, action, uid, name, pw, role, active, acting in reqs]
    return spark.createDataFrame(full, schemas.ACCOUNT_REQUESTS)


def test_create_accounts_policy_order_and_ids(spark, t):
    _, _, acc = t
    # Made-up passwords, one per policy rule.
    req = _acct_req(spark, [
        (1, "create", None, "u1", "Ab1!", "Rep", None, None),
        (2, "create", None, "u2", "abcdefg1!", "Rep", None, None),
        (3, "create", None, "u3", "Abcdefgh!", "Rep", None, None),
        (4, "create", None, "u4", "Abcdefg1_", "Rep", None, None),
        (5, "create", None, "u5", "ABCDEFG1!", "Rep", None, None),
        (6, "create", None, "u6", "ABCDEFG1!", "Manager", None, None),
        (7, "create", None, "", "ABCDEFG1!", "Rep", None, None),
    ])
    ch = changes.create_accounts(req, acc)
    assert sorted(rows(ch.outcomes, "seq", "reject_reason", "user_id")) == [
        (1, "too_short", None), (2, "no_upper", None), (3, "no_digit", None), (4, "no_symbol", None),
        (5, None, 7), (6, "invalid_role", None), (7, "missing_field", None)]
    new = ch.table.where("user_id = 7").first()
    assert new.username == "u5" and new.is_active is True and len(new.password_hash) == 64
    assert "ABCDEFG1!" not in [v for r in ch.table.collect() for v in r]


def test_create_accounts_usernames_are_case_sensitive(spark, t):
    _, _, acc = t
    # Made-up user names and password for the test.
    req = _acct_req(spark, [(1, "create", None, "amal", "Passw0rd!", "Rep", None, None),
                            (2, "create", None, "Amal", "Passw0rd!", "Rep", None, None),
                            (3, "create", None, "Amal", "Passw0rd!", "Rep", None, None)])
    assert sorted(rows(changes.create_accounts(req, acc).outcomes, "seq", "reject_reason", "user_id")) == [
        (1, "duplicate_username", None), (2, None, 7), (3, "duplicate_username", None)]


def test_update_passwords_last_valid_wins(spark, t):
    _, _, acc = t
    # Made-up passwords for the test.
    req = _acct_req(spark, [(1, "password", 2, None, "First#Pass1", None, None, None),
                            (2, "password", 2, None, "Second#Pass2", None, None, None),
                            (3, "password", 2, None, "weak", None, None, None),
                            (4, "password", 42, None, "Other#Pass3", None, None, None)])
    ch = changes.update_passwords(req, acc)
    assert sorted(rows(ch.outcomes, "seq", "reject_reason")) == [
        (1, None), (2, None), (3, "too_short"), (4, "not_found")]
    import hashlib
    assert ch.table.where("user_id = 2").first().password_hash == hashlib.sha256(b"Second#Pass2").hexdigest()


def test_set_activation_leaves_sales_alone(spark, t):
    inv, shops, acc = t
    req = _acct_req(spark, [(1, "activate", 2, None, None, None, False, None),
                            (2, "activate", 99, None, None, None, True, None),
                            (3, "activate", 3, None, None, None, None, None)])
    ch = changes.set_activation(req, acc)
    assert sorted(rows(ch.outcomes, "seq", "reject_reason")) == [(1, None), (2, "not_found"), (3, "missing_field")]
    assert 2 not in [r.user_id for r in directory.active_reps(ch.table).collect()]
    before = rows(performance.rep_performance(inv, shops, acc), "user_id", "total_sales")
    after = rows(performance.rep_performance(inv, shops, ch.table), "user_id", "total_sales")
    assert sorted(before) == sorted(after)


def test_delete_accounts_guards(spark, t):
    _, shops, acc = t
    req = _acct_req(spark, [(1, "delete", 1, None, None, None, None, 1),
                            (2, "delete", 2, None, None, None, None, 1),
                            (3, "delete", 5, None, None, None, None, 1),
                            (4, "delete", 50, None, None, None, None, 1)])
    ch = changes.delete_accounts(req, acc, shops)
    assert sorted(rows(ch.outcomes, "seq", "reject_reason", "shop_count")) == [
        (1, "self_delete", None), (2, "has_clients", 3), (3, None, None), (4, "not_found", None)]
    assert sorted(r.user_id for r in ch.table.collect()) == [1, 2, 3, 4, 6]


def _shop_req(spark, reqs):
    return spark.createDataFrame([r + (NOW,) for r in reqs], schemas.SHOP_REQUESTS)


def test_add_shops_codes_continue_numerically(spark, t):
    _, shops, _ = t
    req = _shop_req(spark, [(1, "add", None, "", None, "Giza", None, 2),
                            (2, "add", None, " ", None, "Giza", None, 2),
                            (3, "add", None, "Oasis", "0100", "Siwa", "", 3),
                            (4, "add", None, "No Rep", None, "Siwa", None, None)])
    ch = changes.add_shops(req, shops)
    assert sorted(rows(ch.outcomes, "seq", "reject_reason", "client_id", "client_code")) == [
        (1, "missing_field", None, None), (2, None, 9, "C1001"), (3, None, 10, "C1002"),
        (4, "missing_field", None, None)]
    assert ch.table.count() == 10
    assert ch.table.where("client_id = 9").first().location == ""


def test_update_shops_keeps_location_and_rep_when_null(spark, t):
    _, shops, _ = t
    req = _shop_req(spark, [(1, "update", 1, "Nile Motors 2", None, "Cairo", None, None),
                            (2, "update", 404, "x", None, "y", None, None),
                            (3, "update", 3, None, None, "y", None, None),
                            (4, "update", 3, "Delta", None, "Tanta", "", 2),
                            (5, "update", 3, "Delta B", None, "Tanta", None, None)])
    ch = changes.update_shops(req, shops)
    assert sorted(rows(ch.outcomes, "seq", "reject_reason")) == [
        (1, None), (2, "not_found"), (3, "missing_field"), (4, None), (5, None)]
    one = ch.table.where("client_id = 1").first()
    assert (one.name, one.phone, one.location, one.rep_id, one.client_code) == (
        "Nile Motors 2", None, "Block 4", 2, "C001")
    three = ch.table.where("client_id = 3").first()
    assert (three.name, three.location, three.rep_id) == ("Delta B", "", 2)


def _transfers(spark, reqs):
    return spark.createDataFrame([r + (NOW,) for r in reqs], schemas.REP_TRANSFERS)


def test_transfer_moves_history_and_keeps_totals(spark, t):
    inv, shops, acc = t
    ch = changes.transfer_shops(_transfers(spark, [(1, 3, 2, 1, False)]), shops)
    perf = dict(rows(performance.rep_performance(inv, ch.table, acc), "username", "total_sales"))
    assert perf["amal"] == 481.0 and perf["badr"] == 0.0
    assert rows(performance.overall_summary(inv), "total_sales") == [(596.0,)]


def test_ambiguous_transfers_are_rejected(spark, t):
    _, shops, _ = t
    req = _transfers(spark, [(1, 2, 3, 1, False), (2, 2, 5, 1, False), (3, 3, 6, 1, False),
                             (4, 6, 6, 1, False), (5, 4, 5, 1, False)])
    ch = changes.transfer_shops(req, shops)
    assert sorted(rows(ch.outcomes, "seq", "reject_reason")) == [
        (1, "ambiguous_mapping"), (2, "ambiguous_mapping"), (3, "ambiguous_mapping"),
        (4, "ambiguous_mapping"), (5, None)]


def test_offboarding_checks_target_and_frees_the_id(spark, t):
    _, shops, acc = t
    bad = changes.offboard_reps(_transfers(spark, [(1, 3, 4, 1, True)]), shops, acc)
    assert rows(bad.outcomes, "seq", "reject_reason", "moved_shops") == [(1, "invalid_target", None)]
    good = changes.offboard_reps(_transfers(spark, [(1, 6, 5, 1, True), (2, 1, 2, 3, True),
                                                    (3, 2, 2, 2, True)]), shops, acc)
    assert sorted(rows(good.outcomes, "seq", "reject_reason", "moved_shops")) == [
        (1, None, 1), (2, "not_a_rep", None), (3, "self_delete", None)]
    assert 6 not in [r.user_id for r in good.accounts.collect()]
    assert good.shops.where("client_id = 5").first().rep_id == 5
    # Ids are never reused: the issued high-water mark (6) is kept beside the table.
    # The name and password are made up for the test.
    req = _acct_req(spark, [(1, "create", None, "gala", "Passw0rd!", "Rep", None, None)])
    high_water = acc.agg({"user_id": "max"}).first()[0]
    assert rows(changes.create_accounts(req, good.accounts, id_floor=high_water).outcomes, "user_id") == [(7,)]


def test_transfer_chains_follow_moves_in_order(spark, t):
    _, shops, _ = t
    req = _transfers(spark, [(1, 3, 4, 1, False), (2, 4, 4, 1, True), (3, 4, 6, 1, False),
                             (4, 2, 3, 1, False), (5, 6, 2, 1, True)])
    got = sorted(rows(changes.transfer_chains(req, shops), "client_id", "start_rep_id", "final_rep_id", "hops"))
    # Shop 3: 3 -> 4 (seq 1) -> 6 (seq 3) -> 2 (seq 5).  Shops of rep 2 move at seq 4 to 3 only.
    assert got == [(1, 2, 3, 1), (2, 2, 3, 1), (3, 3, 2, 3), (4, 4, 2, 2), (5, 6, 2, 1), (7, 2, 3, 1)]


def _inv_req(spark, reqs):
    return spark.createDataFrame(
        [(seq, cid, q, p, prod, custom, "", 2, NOW) for seq, cid, q, p, prod, custom in reqs],
        schemas.INVOICE_REQUESTS)


def test_create_invoices_order_of_checks_and_prices(spark, t):
    inv, shops, _ = t
    req = _inv_req(spark, [(1, 1, 0, -1.0, "ATF", None), (2, 1, 1, -1.0, "ATF", None),
                           (3, 77, 1, 1.0, "ATF", None), (4, 1, 3, 12.5, "ATF", None),
                           (5, 1, 1, 0.0, "ATF", None), (6, 1, 1, 1.0, UNLISTED_PRODUCT_LABEL, ""),
                           (7, 1, 1, 1.0, UNLISTED_PRODUCT_LABEL, "Filter"), (8, 1, 1, 1.0, "", None),
                           (9, None, 1, 1.0, "ATF", None)])
    b = changes.create_invoices(req, shops, inv)
    assert sorted(rows(b.outcomes, "seq", "reject_reason", "invoice_id", "amount")) == [
        (1, "bad_quantity", None, None), (2, "bad_price", None, None), (3, "unknown_client", None, None),
        (4, None, 14, 37.5), (5, None, 15, 0.0), (6, None, 16, 1.0), (7, None, 17, 1.0),
        (8, "missing_product", None, None), (9, "unknown_client", None, None)]
    products = dict(rows(b.new_invoices, "invoice_id", "product_name"))
    assert products[16] == UNLISTED_PRODUCT_LABEL and products[17] == "Filter"
    assert b.new_invoices.where("invoice_id = 14").first().created_at == NOW


def test_soft_delete_is_idempotent(spark, t):
    inv, shops, _ = t
    req = spark.createDataFrame([(1, 8, 1, NOW), (2, 9, 1, NOW), (3, 404, 1, NOW), (4, 8, 1, NOW)],
                                schemas.INVOICE_DELETES)
    ch = changes.soft_delete_invoices(req, inv)
    assert sorted(rows(ch.outcomes, "seq", "ok", "reject_reason", "changed")) == [
        (1, True, None, True), (2, True, None, False), (3, False, "not_found", None), (4, True, None, False)]
    again = changes.soft_delete_invoices(req, ch.table)
    assert sorted(rows(again.table, "invoice_id", "is_deleted")) == sorted(rows(ch.table, "invoice_id", "is_deleted"))
    assert dict(rows(directory.last_invoice_per_shop(shops, ch.table), "client_id", "invoice_id"))[1] == 7
