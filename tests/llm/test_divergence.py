"""Source divergence against exact whole-number arithmetic in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from fieldsales.llm import divergence
from tests.llm.rows import SCHEMA, documents

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    documents_with, occurrences, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        found = Counter(TERM.findall((text or "").translate(LOWER)))
        documents_with[lang or ""].update(found.keys())
        occurrences[lang or "", source or ""].update(found)
    for lang, docs in documents_with.items():
        kept = [w for w, n in docs.items() if n >= min_docs]
        groups = {s: n for (g, s), n in occurrences.items() if g == lang}

        def shares(n):
            total = sum(n[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (n[w] + 1) // total for w in kept}

        p, q = {s: shares(n) for s, n in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum((p[s][w] - p[t][w]) ** 2 // p[t][w] for w in kept), t) for t in groups if t != s]
            terms = [((p[s][w] - q[w]) ** 2 // q[w], w) for w in kept if groups[s][w] and p[s][w] > q[w]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                values.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, v, k + 1) for k, (v, item) in enumerate(values[:most])}
    return out


def test_every_value_and_rank(spark):
    rows = [*documents(), (500, "Straße, STRASSE straße. nul\x00byte a1b2", "de", "s1", 0, ""), (501, "straße", "de", "s2", 0, ""),
            (502, "(Straße)", "de", None, 0, ""), (503, None, "fr", "s0", 0, ""), (504, "", "fr", "s1", 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for min_docs, top in ((3, 200), (1, 5)):
        found = [tuple(r) for r in divergence.source_divergence(docs, min_docs=min_docs, top_terms=top).collect()]
        assert len(found) == len(set(found))
        assert set(found) == expected(rows, min_docs, top)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_text_is_counted_in_pieces(spark):
    text = "word " * 1_200_000
    docs = spark.createDataFrame([(1, text, "en", "a", 0, "")], SCHEMA)
    assert [tuple(r) for r in divergence.common_terms(docs, 1).collect()] == [("en", "word", 1_200_000, {"a": 1_200_000})]
    assert divergence.common_terms(docs, 2).count() == 0
