"""Frequent keys stay spread when documents exchange them."""

from __future__ import annotations

import numpy as np

from fieldsales.llm.exchange import pack


def test_a_key_of_every_document_adds_one_entry_to_its_part():
    ids = np.arange(1000, dtype=np.int64)
    for only_later in (False, True):
        packed = pack(np.full(1000, 12345, np.uint64), None, ids, 8, only_later).to_pylist()
        size = {(r["settled"], r["part"]): len(r["keys"]) // 8 for r in packed}
        open_parts = {p: n for (settled, p), n in size.items() if not settled}
        assert list(open_parts.values()) == [1]
        settled = {p: n for (settled, p), n in size.items() if settled}
        assert len(settled) == 8 and max(settled.values()) < 200 and not set(settled) & set(open_parts)
