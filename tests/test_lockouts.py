"""Login lockouts against a plain loop, however the attempts are split into batches.  All attempts are made up."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from conftest import data_dir
from fieldsales.sources import schemas
from fieldsales.sources.tables import Tables
from fieldsales.streaming import lockouts

START, DAY = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
ACCOUNTS = [(1, "admin", "aa", "Admin", True), (2, "amal", "bb", "Rep", True), (3, "Amal", "cc", "Rep", None), (4, "quiet", "dd", "Rep", True)]


def expected(attempts, accounts):
    named, by_user, locks = {a[1]: a for a in accounts}, defaultdict(list), {}
    for attempt_id, username, digest, at in attempts:
        if username in named:
            by_user[username].append((at, attempt_id, digest))
    for name, rows in by_user.items():
        user, _, own, _, active = named[name]
        failures, lock = 0, None
        for at, attempt_id, digest in sorted(rows, key=lambda r: r[:2]):
            if lock and at < lock[2] + DAY:
                locks[lock] += 1
                continue
            if lock:
                lock, failures = None, 0
            failures = 0 if digest == own and active else failures + 1
            if failures == 5:
                lock = (user, attempt_id, at)
                locks[lock] = 0
    return {(*lock, n) for lock, n in locks.items()}


def made_up(n):
    rng = random.Random(2)
    times = sorted(START + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 12)) for _ in range(n))
    return [(i, rng.choice(["admin", "admin", "amal", "Amal", "AMAL ", "ghost"]), rng.choice(["aa", "bb", "cc", "x", "x", "x", None]), t)
            for i, t in enumerate(times)]


@pytest.mark.parametrize("late", [False, True])
def test_batches_do_not_change_the_locks(spark, scratch, late):
    attempts = made_up(600)
    accounts = spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS)
    want = expected(attempts, ACCOUNTS)
    assert len(want) > 10
    parts = [attempts[:1], attempts[1:290], [], attempts[290:]]
    if late:
        parts = [attempts[100:400], attempts[:100], attempts[400:]]
    for k, part in enumerate(parts):
        df = spark.createDataFrame(part, schemas.LOGIN_ATTEMPTS)
        for _ in range(2 if k == 1 else 1):      # a batch that runs again after a failure
            lockouts.follow_batch(spark, df, accounts, scratch, k)
    found = [tuple(r) for r in lockouts.read_lockouts(spark, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_over_stored_attempts(spark, scratch, folder):
    root = data_dir(folder)
    t = Tables(spark, root)
    attempts = [tuple(r) for r in t.login_attempts.select("attempt_id", "username", "password_hash", "attempted_at").collect()]
    want = expected(attempts, [tuple(r) for r in t.accounts.collect()])
    for _ in range(2):      # the second start finds nothing new
        found = lockouts.stream_login_lockouts(spark, root, out_root=os.path.join(scratch, "out"))
        assert {tuple(r) for r in found.collect()} == want
