"""Quality rules, mixing, packing, sharding and fingerprints on small rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldsales.llm import mixing, packing, quality, sharding, sketches
from tests.llm.rows import SCHEMA, documents, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def test_quality_counts(docs):
    judged = {(r.doc.doc_id, r.doc.text): r.quality for r in quality.assess(docs).collect()}
    for i, text, *_ in documents():
        w, q = words(text), judged[i, text]
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {x for k, t in enumerate(zip(w, w[1:], w[2:])) if windows[t] > 1 for x in (k, k + 1, k + 2)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (q.n_words, q.word_chars, q.n_dup_lines, q.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))


def test_failing_lines_go_and_noise_is_rejected(spark):
    prose = " ".join(f"word{k}" for k in range(60)) + "."
    menu = "Home | News | Sport | Contact"
    noise = "\n".join(f"buy{k}### now{k}$$$ cheap{k}%%%" for k in range(40))
    rows = spark.createDataFrame([(1, f"{menu}\n{prose}\nAll rights reserved.", 9), (2, noise, 9), (3, prose, 9)],
                                 "doc_id long, text string, n_chars int")
    assert {r.doc_id: (r.text, r.n_chars) for r in quality.clean(rows).collect()} == {
        1: (prose, len(prose)), 3: (prose, len(prose))}


def test_mixture_follows_weights_and_repeats_itself(spark):
    rows = spark.range(6000).selectExpr(
        "id doc_id", "repeat('x', 99) text", "if(id % 10 < 8, 'big', 'small') source", "7 copy_number")
    mixed = mixing.mix_sources(rows, {"big": 1.0, "small": 1.0})
    first = [tuple(r) for r in mixed.collect()]
    share = Counter(r[2] for r in first)
    assert abs(share["small"] / len(first) - 0.5) < 0.03 and abs(len(first) / 6000 - 1) < 0.05
    assert sorted(first) == sorted(tuple(r) for r in mixing.mix_sources(rows, {"big": 1.0, "small": 1.0}).collect())
    counts = Counter(Counter(r[0] for r in first if r[2] == "small").values())
    assert abs(counts[2] / 1200 - np.exp(-2.5) * 2.5 ** 2 / 2) < 0.05


def test_packing_keeps_every_id_once(docs):
    path = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(str(path))
    expected = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])) for i, t, *_ in documents())
    pieces = packing.pack(docs, str(path), packing.PackingRules(length=512, stretch=3000)).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id, p.start].append((ids, p.doc_tokens))
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 512
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in expected.items())
    for (i, ids), n in expected.items():
        if n == 1 and sum(k[0] == i for k in expected) == 1:
            found = [x for s in sorted(s for d, s in texts if d == i) for x in texts[i, s][0][0]]
            assert tuple(found) == ids


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    places = np.unique(np.append(rng.integers(1, 60, 25), np.arange(5, 61, 5)))
    costs = rng.integers(0, 9, len(places)).astype(float)
    price = dict(zip(places.tolist(), costs.tolist()))

    best = {0: 0.0}
    for p in places.tolist():
        best[p] = min(best[q] + 12 - (p - q) + price[p] for q in best if p - q <= 12)
    cuts = packing.choose_cuts(places, costs, 12)
    total = sum(12 - (b - a) + price[b] for a, b in zip([0, *cuts], cuts))
    assert cuts[-1] == 60 and total == best[60]


def test_shards_are_even_and_keep_copies_together(docs):
    rows = sharding.assign_shards(docs, shards=5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(documents())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = Counter(t for _, t, *_ in documents() if t is not None).most_common(1)[0][0]
    ids = {i for i, t, *_ in documents() if t == copies}
    assert len({r.shard for r in rows if r.doc_id in ids}) == 1


def test_group_larger_than_a_shard_is_split(spark):
    rows = spark.range(90).selectExpr("id doc_id", "if(id < 60, 'same', string(id)) text")
    counts = Counter(r.shard for r in sharding.assign_shards(rows, shards=4).collect())
    assert sorted(counts.values()) == [22, 22, 23, 23]


def test_fingerprints_follow_order():
    import pyarrow as pa
    w = [f"word{k}" for k in range(200)]
    moved = w[100:] + w[:100]
    edited = w[:190] + ["other"] * 10
    same, close, swapped, reverse = sketches.fingerprints(pa.array([" ".join(x) for x in (w, edited, moved, w[::-1])]))
    assert sketches.likeness(same, same) == 1
    assert sketches.likeness(same, close) > 0.7 > sketches.likeness(same, swapped) > sketches.likeness(same, reverse)


def test_edited_texts_use_the_next_document(spark):
    rows = [(5, "abcdefgh"), (9, "xy"), (1, None), (12, "12345678é")]
    found = {r.doc_id: r for r in sketches.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    import hashlib
    expected = {1: "", 5: "abcdefxy", 9: "xy", 12: "1234567"}
    assert {i: r.edited_sha256 for i, r in found.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in expected.items()}
