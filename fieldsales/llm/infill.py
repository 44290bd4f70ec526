"""Fill-in-the-middle training text: cut each text twice and move its middle to the end.

A text is laid out in fixed blocks.  A Fenwick tree over the blocks holds how
many units (characters or words) begin in each and how many characters each
has.  A descent through the tree finds the block of a cut in a logarithmic number
of steps; the place inside the block is then counted directly.  Cuts and forms
follow from a hash of the key, so a rerun makes the same training text.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.tables import read
from fieldsales.llm.words import word_starts

BLOCK = 256   # bytes
ADDED = ("form", "n_units", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Markers:
    """What stands before each part.  No marker may begin as another ends, so that parts can be found again."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = astuple(self)
        overlap = any(a.endswith(b[:k]) for a in marks for b in marks for k in range(1, len(b) + (a != b)))
        if overlap or len(set(filter(None, marks))) < 3:
            raise ValueError("markers must differ, and none may be empty or end as one begins")


class TextBlocks:
    """Counts of units and characters in the blocks of one text."""

    def __init__(self, text: bytes, unit: str = "character"):
        data = np.frombuffer(text, np.uint8)
        self.characters = (data & 0xC0) != 0x80
        self.units = self.characters if unit == "character" else word_starts(data)
        edges = np.arange(0, len(data), BLOCK)
        counts = np.stack([np.add.reduceat(x, edges, dtype=np.int64) if len(data) else np.zeros(0, np.int64)
                           for x in (self.units, self.characters)])
        self.n_units, self.n_characters = counts.sum(axis=1).tolist()
        step = 1
        while step < len(edges):
            parents = counts[:, 2 * step - 1::2 * step]
            parents += counts[:, step - 1::2 * step][:, :parents.shape[1]]
            step *= 2
        self.tree = counts.T.tolist()

    def characters_before(self, unit: int) -> int:
        """Characters before the unit of this number, counted from 0."""
        if unit >= self.n_units:
            return self.n_characters
        block = units = characters = 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step <= len(self.tree) and units + self.tree[block + step - 1][0] <= unit:
                block += step
                units += self.tree[block - 1][0]
                characters += self.tree[block - 1][1]
        low = block * BLOCK
        place = int(np.flatnonzero(self.units[low:low + BLOCK])[unit - units])
        return characters + int(np.count_nonzero(self.characters[low:low + place]))


def _cuts(unit: str):
    @F.arrow_udf("n_units long, prefix_chars long, middle_chars long")
    def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        rows = []
        for text, a, b in zip(texts, first.to_pylist(), second.to_pylist()):
            blocks = TextBlocks(text.as_buffer(), unit)
            low, high = sorted((a % (blocks.n_units + 1), b % (blocks.n_units + 1)))
            low, high = blocks.characters_before(low), blocks.characters_before(high)
            rows.append((blocks.n_units, low, high - low))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))],
                                          ["n_units", "prefix_chars", "middle_chars"])
    return cuts


def restored(text: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text as it was before ``fill_in_middle``, from its new text and its form."""
    parts = F.split(text, "|".join(f"\\Q{m}\\E" for m in astuple(markers)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", unit: str = "character", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20, markers: Markers = Markers()) -> DataFrame:
    """``docs`` with prefix, suffix and middle of ``text`` in training order, and how each row was cut.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``.  Plain rows keep their text and have null counts: a share of
    ``plain_percent``, empty texts and texts that hold a marker already.  A null
    text counts as empty, a null key as an empty one; rows with equal keys and
    texts are cut alike.  A word, as ``unit``, includes the white space after
    it; white space at the start is a unit of its own.  Columns named like the
    added ones are replaced.
    """
    if unit not in ("character", "word"):
        raise ValueError(f"unit must be character or word, not {unit!r}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)

    def number(k: int) -> Column:
        return F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long")

    kept = [c for c in docs.columns if c not in ADDED]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), digest.alias("_digest"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    whole = F.col("_text")
    plain = (whole == "") | (number(2) % 100 >= 100 - plain_percent)
    for marker in astuple(markers):
        plain = plain | whole.contains(marker)
    rows = rows.withColumn("_form", F.when(plain, "plain").when(number(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = rows.withColumn("_cut", _cuts(unit)(whole.cast("binary"), number(0), number(1)))
    low, length = F.col("_cut.prefix_chars").cast("int"), F.col("_cut.middle_chars").cast("int")
    prefix = F.concat(F.lit(markers.prefix), F.substring(whole, F.lit(1), low))
    middle = F.concat(F.lit(markers.middle), F.substring(whole, low + 1, length))
    suffix = F.concat(F.lit(markers.suffix), F.substring(whole, low + length + 1, F.length(whole)))
    moved = (F.when(F.col("_form") == "psm", F.concat(prefix, suffix, middle))
             .when(F.col("_form") == "spm", F.concat(suffix, prefix, middle)).otherwise(whole))
    cut = F.col("_form") != "plain"
    return rows.select(
        *[(moved if c == text else F.col(f"_row.`{c}`")).alias(c) for c in kept], F.col("_form").alias("form"),
        "_cut.n_units", *[F.when(cut, F.col(f"_cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")])


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document was cut, with digests of its new text and of the text restored from it."""
    made = fill_in_middle(read(spark, root, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
