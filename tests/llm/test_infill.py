"""Fill-in-the-middle text against slices of Python strings, and its exact return to the original."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldsales.llm import infill
from tests.llm.rows import SCHEMA, documents, words


@given(st.text(alphabet="aé字😀 \n", max_size=2000), st.sampled_from(["character", "word"]), st.integers(0, 2100))
def test_tree_finds_every_cut(text, unit, k):
    blocks = infill.TextBlocks(text.encode(), unit)
    starts = [i for i, c in enumerate(text) if unit == "character" or i == 0 or (not c.isspace() and text[i - 1].isspace())]
    assert blocks.n_units == len(starts)
    assert blocks.characters_before(k) == (starts[k] if k < len(starts) else len(text))


def test_documents_are_cut_by_their_hashes(spark):
    rows = [*documents(), (1001, "has <S> inside", None, None, 3, "x"), (1002, "<P", "en", "s", 2, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("form", F.lit("clash"))
    made = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("text"), F.col("form")))
    expected = []
    for i, text, *_ in rows:
        text, digest = text or "", hashlib.sha256(f"1:{'' if i is None else i}".encode()).hexdigest()
        h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
        if not text or "<S>" in text or h[2] % 100 >= 90:
            expected.append((i, text, "plain", len(text), None, None, text))
        else:
            form, new = ("spm", s + p + m) if h[3] % 100 < 20 else ("psm", p + s + m)
            expected.append((i, new, form, len(text), a, b - a, text))
    found = made.select("doc_id", "text", "form", "n_units", "prefix_chars", "middle_chars", "back").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert made.columns == [*docs.drop("form").columns, *infill.ADDED, "back"]


def test_words_stay_whole(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    made = infill.fill_in_middle(docs, unit="word", plain_percent=0).where("form <> 'plain'").collect()
    for r in made:
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        t = texts[r.doc_id]
        assert words(t[:a]) + words(t[a:b]) + words(t[b:]) == words(t)


def test_empty_table_and_bad_settings(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        infill.Markers("<P>", "<S>", "<<")
    with pytest.raises(ValueError):
        infill.Markers("<P>", "<P>", "<M>")
    with pytest.raises(ValueError):
        infill.fill_in_middle(spark.createDataFrame([], SCHEMA), unit="line")
