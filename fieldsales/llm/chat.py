"""One chat template for records of many layouts.

Collections of chats name their fields differently: lists of messages, prompts
with completions, instructions with inputs.  The set of nested field paths in a
record tells its layout; its hash selects a mapping that lists where the turns
stand.  Records then become canonical turns and one text, with the spans of the
assistant's words that training should learn.

A turn is written as ``<turn ROLE>``, a line feed, its text, ``</turn>`` and a
line feed.  Where a text holds the start of such a mark, a backslash goes after
its ``<``, one more than stands there already, so every text reads back as it was.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = re.compile(r"<(\\*)(?=/?turn)")
_ESCAPED = re.compile(r"<\\(\\*)(?=/?turn)")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)

FORMATTED = "conv_id long, layout string, text string, loss_spans array<struct<start:long,end:long>>"


@dataclass(frozen=True)
class Layout:
    """Where a record's turns stand.

    ``messages`` is a list field with ``role`` and ``text`` fields inside.
    Without it, ``turns`` pairs each role with the fields that make its text,
    joined by blank lines.  ``roles`` renames roles to the canonical ones.
    """

    name: str
    messages: str = ""
    role: str = ""
    text: str = ""
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> frozenset[str]:
        if self.messages:
            return frozenset({self.messages, f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"})
        return frozenset(f for _, fields in self.turns for f in fields)

    def read(self, record: dict) -> list[tuple[str, str]]:
        """The record's turns; a missing or null text is empty, any other that is no text is a ``ValueError``."""
        if self.messages:
            messages = record[self.messages]
            if not isinstance(messages, list) or not all(isinstance(m, dict) for m in messages):
                raise ValueError(f"{self.messages} is no list of messages")
            roles = [_words(m, self.role) for m in messages]
            return [(self.roles.get(role, role), _words(m, self.text)) for role, m in zip(roles, messages)]
        return [(role, "\n\n".join(_words(record, f) for f in fields)) for role, fields in self.turns]


def _words(record: dict, name: str) -> str:
    value = record.get(name)
    if value is not None and not isinstance(value, str):
        raise ValueError(f"{name} is no text")
    return value or ""


LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("exchanges", "conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}),
    Layout("completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", turns=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction with input", turns=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("instruction with system", turns=(
        ("system", ("system",)), ("user", ("instruction",)), ("assistant", ("output",)))),
)


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all fields in a JSON value; list items share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            here = f"{path}.{name}" if path else name
            yield here
            yield from field_paths(inner, here)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def escape(text: str) -> str:
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def write_turns(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted text and the spans (in characters) of the assistant's words."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        opening, body = f"<turn {quote(role, safe='')}>\n", escape(text)
        if role == "assistant":
            spans.append({"start": at + len(opening), "end": at + len(opening) + len(body)})
        parts.append(f"{opening}{body}</turn>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text, as they were before ``write_turns``."""
    return [(unquote(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _turns(record: str | None, known: dict[str, Layout], fields: frozenset[str]) -> tuple[str | None, list[tuple[str, str]]]:
    """Layout name and turns of a record; no name where none fits.  Fields of no layout do not count."""
    try:
        value = json.loads(record or "null")
        layout = known[fingerprint(fields.intersection(field_paths(value)))]
        return layout.name, layout.read(value)
    except (ValueError, KeyError, RecursionError):
        return None, []


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = {fingerprint(layout.paths()): layout for layout in LAYOUTS}
    # An empty list of messages has no inner paths.
    known |= {fingerprint([layout.messages]): layout for layout in LAYOUTS if layout.messages}
    fields = frozenset().union(*(layout.paths() for layout in LAYOUTS))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        rows = []
        for record in batch.column("record").to_pylist():
            name, turns = _turns(record, known, fields)
            rows.append((name, *write_turns(turns)) if name else (None, None, None))
        names, texts, losses = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(names, pa.string()), pa.array(texts, pa.string()), pa.array(losses, spans)],
            ["conv_id", "layout", "text", "loss_spans"])


def format_records(records: DataFrame) -> DataFrame:
    """Chat texts of ``records`` (``conv_id`` and ``record``, a JSON object).

    Returns ``conv_id``, the ``layout`` found, the formatted ``text`` and
    ``loss_spans``.  A null text or role counts as empty.  A record of unknown
    layout, of broken JSON or null keeps its row with nulls, to be looked at.
    """
    return records.select(F.col("conv_id").cast("long").alias("conv_id"), "record").mapInArrow(_format, FORMATTED)


def gather_turns(rows: DataFrame) -> DataFrame:
    """Records in the layout ``messages`` from one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Turns without a number come first; equal numbers go by role, then text.
    """
    turn = F.struct("turn", "role", F.col("text").alias("content"))
    messages = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["content"]))
    return rows.groupBy("conv_id").agg(F.to_json(
        F.struct(messages.alias("messages")), {"ignoreNullFields": "false"}).alias("record"))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for conv_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_spans"))):
            turns = read_turns(text or "")
            learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans or ())
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                        hashlib.sha256(learned.encode()).hexdigest(), len(text or "")))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, kinds)], [
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted chats read back as: turn counts and digests of turns and learned text."""
    return formatted.select("conv_id", "text", "loss_spans").mapInArrow(_digest, (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
