"""Token ids of many texts at once, with each distinct word encoded once.

The tokenizers served here drop white space and never join a token across it,
so a text's ids are those of its words in a row.  Words repeat far more often
than texts do; a table from word hashes to ids replaces most of the encoding.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from fieldsales.llm.words import Words

MOST_WORDS = 2_000_000   # the table starts anew beyond this size


class WordEncoder:
    """Encodes texts with a tokenizer given as its JSON text."""

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        # Words of plain letters in lower case need neither normalising nor splitting.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.marks = {m: self._encode(self.full, [m])[0] for m in ",."}
        ends = [i for token, i in self.full.get_vocab().items() if set(token.removesuffix("</w>")) & set(".!?")]
        self.sentence_end = np.zeros(max(self.full.get_vocab().values()) + 1, bool)
        self.sentence_end[ends] = True
        self._clear()

    def _clear(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    @staticmethod
    def _encode(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
        # An encoding is far larger than its ids, so only some exist at a time.
        return [x.ids for k in range(0, len(words), 2048)
                for x in tokenizer.encode_batch_fast(words[k:k + 2048], add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        stems, rest = {}, {}
        split = []
        for word in words:
            mark = word[-1] if word[-1] in self.marks else ""
            stem = (word[:-1] if mark else word).lower()
            # Below U+0250 every letter is in composed form already.
            if stem.isalpha() and max(word) < "ɐ":
                stems.setdefault(stem, len(stems))
                split.append((True, stem, mark))
            else:
                rest.setdefault(word, len(rest))
                split.append((False, word, ""))
        plain, full = self._encode(self.plain, list(stems)), self._encode(self.full, list(rest))
        return [plain[stems[w]] + self.marks.get(mark, []) if is_plain else full[rest[w]]
                for is_plain, w, mark in split]

    def _learn(self, words: Words, keys: np.ndarray, example: np.ndarray) -> None:
        data = words.data.tobytes()
        ids = self._encode_words([data[a:b].decode() for a, b in zip(words.start[example].tolist(), words.end[example].tolist())])
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(length.sum()))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(length) - length)
        self.place = np.append(self.place, np.arange(len(self.length), len(self.length) + len(keys)))
        self.length, self.ids = np.append(self.length, length), np.append(self.ids, flat)
        self.keys = np.append(self.keys, keys)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.place = self.keys[order], self.place[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (with the end of the last)."""
        words = Words(texts)
        distinct, example, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) > MOST_WORDS:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        if not known.all():
            self._learn(words, distinct[~known], example[~known])
            at = np.searchsorted(self.keys, distinct)
        place = self.place[at][which] if len(which) else np.zeros(0, np.int64)
        length = self.length[place]
        ends = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(self.start[place] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[words.first]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process; its table serves every task that runs here."""
    return WordEncoder(definition)
