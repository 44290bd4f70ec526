"""Misspelt shop names against a comparison of every pair of names.  All names are made up."""

import random
from collections import defaultdict

import pytest

from conftest import data_dir
from fieldsales.operators import spelling
from fieldsales.sources import schemas
from fieldsales.sources.tables import Tables


def one_error(a, b):
    """A letter missing, added or wrong, or swapped with its neighbour; digits and marks stay."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[i].isalpha() and b[:i] + b[i + 1:] == a for i in range(len(b)))
    d = [i for i in range(len(a)) if a[i] != b[i]]
    if len(d) == 1:
        return (a[d[0]] + b[d[0]]).isalpha()
    return (len(d) == 2 and (a[d[0]].isalpha() or b[d[0]].isalpha()) and d[1] == d[0] + 1 and
            a[d[0]] == b[d[1]] and a[d[1]] == b[d[0]])


def expected(rows):
    shops = defaultdict(list)
    for client_id, name in rows:
        shops[" ".join(name.lower().split())].append(client_id)
    rank = {n: (len(c), -min(c)) for n, c in shops.items() if len(n) >= 5}
    out = set()
    for n in rank:
        others = [(rank[m], m) for m in rank if m != n and rank[m] > rank[n] and one_error(n, m)]
        if others:
            (_, age), likely = max(others)
            out |= {(c, likely, -age) for c in shops[n]}
    return out


def test_every_pair_one_error_apart_is_found(spark):
    rng = random.Random(9)
    names = ["Falcon Parts", "Cedar Tyres 12", "Cedar Tyres 13", "Summit Motors", "ورشة النور", "Abba Oil", "bob", "bb"]
    rows = []
    for i in range(300):
        name = list(rng.choice(names))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            k, c = rng.randrange(len(name)), rng.choice("abnر1 ")
            rng.choice([lambda: name.insert(k, c), lambda: name.pop(k) if len(name) > 1 else None, lambda: name.__setitem__(k, c),
                        lambda: name.__setitem__(slice(k, k + 2), name[k:k + 2][::-1])])()
        rows.append((i, "".join(name)))
    shops = spark.createDataFrame([(i, n, None, "a", 1, f"C{i}", "") for i, n in rows], schemas.SHOPS)
    found = spelling.misspelt_duplicate_shops(shops).collect()
    assert len(found) == len({r.client_id for r in found}) > 50
    assert {(r.client_id, r.likely_name, r.likely_client_id) for r in found} == expected(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_names(spark, folder):
    shops = Tables(spark, data_dir(folder)).shops.where("name RLIKE '^[ -~]*$'")
    found = spelling.misspelt_duplicate_shops(shops).collect()
    assert {(r.client_id, r.likely_name, r.likely_client_id) for r in found} == expected(
        [tuple(r) for r in shops.select("client_id", "name").collect()])
