"""Near copies, repeated passages and shared passages against brute force."""

from __future__ import annotations

import random

import pytest

from fieldsales.llm import near_copies, passages, repeats
from tests.llm.rows import SCHEMA, documents, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def test_near_copy_groups_follow_every_link(docs):
    sets = {}
    for i, text, *_ in documents():
        if i is not None:
            w = words((text or "").replace("ONE", "one"))
            sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    rows = near_copies.near_copy_groups(docs.where("doc_id is not null"), near_copies.NearCopyRules(words=4)).collect()
    assert len(rows) == len(documents()) - 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_one_document_of_each_group_stays(docs):
    kept = near_copies.drop_near_copies(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len(ids) == len(set(ids)) and None in ids


def _windows(size, rows=None):
    first, last = {}, {}
    for i, text, *_ in rows or documents():
        w = words(text)
        for k in range(len(w) - size + 1 if i is not None else 0):
            key = tuple(w[k:k + size])
            first[key], last[key] = min(first.get(key, i), i), max(last.get(key, i), i)
    return first, last


def test_repeated_passages_are_cut(docs):
    first, _ = _windows(13)
    expected = {}
    for i, text, *_ in documents():
        w = words(text)
        gone = {x for k in range(len(w) - 12 if i is not None else 0) if first[tuple(w[k:k + 13])] < i for x in range(k, k + 13)}
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone], text if not gone else ...)
    rows = repeats.without_repeats(docs.withColumn("found", docs.lang)).collect()
    assert len(rows) == len(documents())
    for r in rows:
        n, gone, left, untouched = expected[r.doc_id]
        assert (r.n_words, r.n_removed, words(r.text)) == (n, gone, left)
        assert untouched is ... or r.text == untouched


def _mosaics():
    """Texts of overlapping cuts of few passages of few words, some under one id: matches end everywhere."""
    rng = random.Random(3)
    pool = [[f"w{rng.randrange(n)}" for _ in range(60)] for n in (2, 3, 3, 50, 50, 50)]
    rows = []
    for i in range(60):
        cuts = [(rng.choice(pool), rng.randrange(40)) for _ in range(rng.randint(1, 4))]
        rows.append((i if i % 7 else 3, " ".join(w for p, a in cuts for w in [*p[a:a + rng.randint(1, 40)], f"own{i}"][:rng.randint(5, 60)]),
                     None, None, 0, None))
    return rows


@pytest.mark.parametrize("rows, size", [(documents(), 50), (_mosaics(), 12)])
def test_shared_passages_are_found_whole(spark, rows, size):
    first, last = _windows(size, rows)
    expected = set()
    for i, text, *_ in rows:
        w = words(text)
        if i is None:
            continue
        keys = [tuple(w[k:k + size]) for k in range(len(w) - size + 1)]
        shared = {x for k, key in enumerate(keys) if first[key] < last[key] for x in range(k, k + size)}
        later = {x for k, key in enumerate(keys) if first[key] < i for x in range(k, k + size)}
        for a in sorted(shared):
            if a - 1 not in shared:
                b = next(x for x in range(a, len(w) + 1) if x not in shared)
                expected.add((i, a, b - a, len(later & set(range(a, b)))))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {tuple(r) for r in passages.shared_passages(docs, size).collect()} == expected
    assert len(expected) > 10


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.without_repeats(empty).count() == 0
    assert passages.shared_passages(empty).count() == 0
    assert near_copies.drop_near_copies(empty).count() == 0
