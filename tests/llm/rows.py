"""Small documents for the tests of the text operators, odd rows included.  All texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"
PASSAGE = " ".join(f"shared{k}" for k in range(70))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents() -> list[tuple]:
    """Copies, near copies, shared passages, runs of one word, and empty, null and long texts."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["the", "of", "été", "Straße"]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice((" ", " ", "\n", ". ")) for _ in range(n))

    base = prose(120)
    texts = [prose(rng.randint(5, 150)) for _ in range(40)]
    texts += [base] * 6
    for changes in (1, 2, 4, 7, 9, 12):
        edited = base.split(" ")
        for _ in range(changes):
            edited[rng.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited))
    texts += [prose(20) + PASSAGE + " " + prose(20) for _ in range(5)]
    texts += ["run " * 40, "run " * 25 + "end", "a b " * 30, None, "", " \n\t ", "one", "ONE", prose(6000), None]
    rng.shuffle(texts)
    rows = [(i * 3, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[4], (None, texts[5], None, "s0", 1, None)]
