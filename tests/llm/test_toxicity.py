"""Held-out accuracy of the toxicity score, its model against plain formulas, and odd inputs."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from fieldsales.llm import toxicity

# Made-up stand-ins for insults: stems that take many endings, as real ones do.
STEMS, ENDINGS = ("grobnak", "zultrop"), ("a", "en", "isch", "ov", "um", "ely", "ist", "or")


def texts(n, seed):
    rng = random.Random(seed)
    syllables = ["ta", "re", "mo", "li", "sun", "der", "gro", "zul", "nak", "é"]
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 200))]
        toxic = int(i % 6 == 0)
        for _ in range(toxic * max(2, len(words) // 25)):
            words[rng.randrange(len(words))] = rng.choice(STEMS) + rng.choice(ENDINGS)
        yield i, " ".join(words), toxic


@pytest.fixture(scope="module")
def judged(spark):
    rows = list(texts(900, 3))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(5000, None, ""), (5001, "", ""), (None, rows[0][1], "")],
                                 "doc_id long, text string, toxicity string").repartition(3)
    labels = spark.createDataFrame([(i, toxic, "x") for i, _, toxic in rows if i % 4] + [(7, None, "x"), (None, 1, "x"), (99999, 1, "x")],
                                   "doc_id long, toxic int, text string")
    return rows, toxicity.score_toxicity(docs, labels).collect()


def test_texts_never_learned_from_are_told_apart(judged):
    rows, found = judged
    score = {r.doc_id: r.toxicity for r in found}
    held_out = [(score[i] >= 0.3, bool(toxic)) for i, _, toxic in rows if i % 4 == 0]
    assert sum(a == b for a, b in held_out) / len(held_out) > 0.97


def test_odd_rows_have_scores(judged):
    rows, found = judged
    assert len(found) == len(rows) + 3 and all(0 <= r.toxicity <= 1 for r in found)
    score = {r.doc_id: r.toxicity for r in found}
    assert score[5000] == score[5001] == min(score.values())
    assert score[None] == score[0]


def test_log_ratios_follow_the_formulas():
    toxic, ordinary = Counter(), Counter()
    for _, text, kind in texts(40, 8):
        for g in toxicity.Letters([text.encode()]).grams.tolist():
            (toxic if kind else ordinary)[g] += 1
    grams = sorted(toxic | ordinary)

    def shared(letters):
        """Backoff after len(letters) - 1 letters: each distinct longer context counts once."""
        if not letters:
            return 1 / 64
        level = len(letters)
        pairs = {g & ((1 << 6 * (level + 1)) - 1) for g in grams}
        after = Counter(p & ((1 << 6 * level) - 1) for p in pairs)
        context = sum(x << 6 * (level - 1 - k) for k, x in enumerate(letters[:-1])) >> 6 if level > 1 else 0
        here = {k: n for k, n in after.items() if k >> 6 == context}
        total, backoff = sum(here.values()), shared(letters[1:])
        own = context << 6 | letters[-1]
        return (max(here.get(own, 0) - 0.75, 0) + 0.75 * len(here) * backoff) / total if total else backoff

    def probability(counts, g):
        here = {k: n for k, n in counts.items() if k >> 6 == g >> 6}
        total, backoff = sum(here.values()), shared([g >> 12 & 63, g >> 6 & 63, g & 63])
        return (max(here.get(g, 0) - 0.75, 0) + 0.75 * len(here) * backoff) / total if total else backoff

    seen, unseen = toxicity.log_ratios(np.array(grams), *[np.array([c[g] for g in grams]) for c in (toxic, ordinary)])
    for k in range(0, len(grams), 7):
        g = grams[k]
        assert seen[k] == pytest.approx(math.log(probability(toxic, g) / probability(ordinary, g)), abs=1e-4)
        free = next(x for x in range(64) if (g >> 6 << 6 | x) not in toxic | ordinary)
        other = g >> 6 << 6 | free
        assert unseen[g >> 6] == pytest.approx(math.log(probability(toxic, other) / probability(ordinary, other)), abs=1e-4)


def test_without_one_of_the_classes(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r.toxicity for r in toxicity.score_toxicity(docs, labels).collect()] == [pytest.approx(1 / 3)] * 2
    assert [r.toxicity for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()] == [0.5] * 2
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_long_text_is_scored_in_pieces(spark):
    text = " ".join(t for _, t, _ in texts(60, 4))
    whole, parts = toxicity.Letters([text.encode()]), []
    for piece in toxicity.text_pieces(text.encode(), 5000):
        parts.append(toxicity.Letters([piece]).grams)
    assert len(parts) > 5 and np.array_equal(np.concatenate(parts), whole.grams)
