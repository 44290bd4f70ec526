"""Finding keys that several documents hold, without sending every occurrence.

Each task sorts the keys it has read and decides what it can: a key held by two
of its own documents needs no other task.  Of every key one entry, that of the
smallest id, goes on to the part of the key range where all tasks' entries
meet.  A key that a third of all documents hold thus costs one entry per task.
Entries travel as packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.tables import text_slices
from fieldsales.llm.words import mix

PART_BYTES = 64 << 20       # text whose keys meet in one group
PACKED = "part int, settled boolean, keys binary, checks binary, which binary, ids binary, later binary"


def part_count(docs: DataFrame) -> int:
    """Parts of the key range: as many as shuffles have, and more for larger texts."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // PART_BYTES + 1)


def with_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the rows that have a ``doc_id``."""
    return text_slices((b.filter(b.column("doc_id").is_valid()) for b in batches), max_bytes=2 << 20)


def _groups(keys: np.ndarray, checks: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct entries in order, whether each opens its key's group, and the group's least and greatest id."""
    order = np.lexsort((ids, checks, keys))
    keys, checks, ids = keys[order], checks[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])
    distinct = new.copy()
    distinct[1:] |= ids[1:] != ids[:-1]
    keys, checks, ids, new = keys[distinct], checks[distinct], ids[distinct], new[distinct]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(keys)))
    return keys, checks, ids, new, np.repeat(ids[starts], sizes), np.repeat(ids[starts + sizes - 1], sizes)


def _share(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges each hash lies in."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def pack(keys: np.ndarray, checks: np.ndarray | None, ids: np.ndarray, parts: int, only_later: bool) -> pa.RecordBatch:
    """One task's entries: those decided already, and one of each key for the rest.

    ``checks`` are further bits of the keys, for exact answers.
    """
    exact = checks is not None
    keys, checks, ids, new, least, most = _groups(keys, checks if exact else np.zeros(len(keys), np.uint64), ids)
    rows = []
    for settled, chosen in ((True, ids > least if only_later else least < most), (False, new)):
        k, c, i, later = keys[chosen], checks[chosen], ids[chosen], (ids > least)[chosen]
        # What is decided already goes by document, so that a frequent key's part has one entry of each task.
        part = _share(mix(i.view(np.uint64)) if settled else k, parts) + parts * settled
        order = np.argsort(part, kind="stable")
        part, k, c, i, later = (x[order] for x in (part, k, c, i, later))
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(k))):
            names, which = np.unique(i[a:b], return_inverse=True)
            rows.append({
                "part": int(part[a]), "settled": settled, "keys": k[a:b].tobytes(),
                "checks": c[a:b].tobytes() if exact and not settled else b"",
                "which": which.astype(np.uint16 if len(names) < 65536 else np.uint32).tobytes(),
                "ids": names.tobytes(), "later": later[a:b].tobytes() if settled else b""})
    return pa.RecordBatch.from_pylist(rows, pa.schema(
        [("part", pa.int32()), ("settled", pa.bool_()), *[(c, pa.binary()) for c in ("keys", "checks", "which", "ids", "later")]]))


def _resolve(entries: pa.Table, only_later: bool, buckets: int) -> pa.Table:
    """Ids and their keys in this part that other ids hold too, packed by buckets of ids."""
    open_entries, found = [], []
    for row in entries.to_pylist():
        keys, names = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["ids"], np.int64)
        ids = names[np.frombuffer(row["which"], np.uint16 if len(names) < 65536 else np.uint32)]
        if row["settled"]:
            found.append((ids, keys, np.frombuffer(row["later"], bool)))
        else:
            checks = np.frombuffer(row["checks"], np.uint64) if row["checks"] else np.zeros(len(keys), np.uint64)
            open_entries.append((keys, checks, ids))
    if open_entries:
        keys, _, ids, _, least, most = _groups(*map(np.concatenate, zip(*open_entries)))
        chosen = ids > least if only_later else least < most
        found.append((ids[chosen], keys[chosen], (ids > least)[chosen]))
    ids, keys, later = map(np.concatenate, zip(*found))
    bucket = _share(mix(ids.view(np.uint64)), buckets)
    order = np.argsort(bucket, kind="stable")
    bucket, ids, keys, later = (x[order] for x in (bucket, ids, keys, later))
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    return pa.Table.from_pylist(
        [{"bucket": int(bucket[a]), "ids": ids[a:b].tobytes(), "keys": keys[a:b].tobytes(), "later": later[a:b].tobytes()}
         for a, b in zip(cuts, np.append(cuts[1:], len(keys)))],
        pa.schema([("bucket", pa.int32()), *[(c, pa.binary()) for c in ("ids", "keys", "later")]]))


def _by_document(found: pa.Table) -> pa.Table:
    """One row for each id of a bucket, with its keys from all parts."""
    ids, keys, later = (np.frombuffer(b"".join(found[c].to_pylist()), kind)
                        for c, kind in (("ids", np.int64), ("keys", np.uint64), ("later", bool)))
    order = np.argsort(ids, kind="stable")
    ids, keys, later = ids[order], keys[order], later[order]
    cuts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    spans = list(zip(cuts, np.append(cuts[1:], len(keys))))
    return pa.table({
        "doc_id": pa.array(ids[cuts], pa.int64()),
        "found": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        "later": pa.array([keys[a:b][later[a:b]].tobytes() for a, b in spans], pa.binary())})


def meet(packed: DataFrame, parts: int, only_later: bool) -> DataFrame:
    """Per ``doc_id``: packed keys that another document holds (``found``).

    ``later`` has those of them that a smaller id holds; with ``only_later``
    there are no others.
    """
    def resolve(entries: pa.Table) -> pa.Table:
        return _resolve(entries, only_later, parts)

    def by_document(found: pa.Table) -> pa.Table:
        return _by_document(found)

    return (packed.groupBy("part").applyInArrow(resolve, "bucket int, ids binary, keys binary, later binary")
            .groupBy("bucket").applyInArrow(by_document, "doc_id long, found binary, later binary"))


def listed(lists: pa.Array, row: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key is among the packed keys in ``lists`` for its row."""
    found = [np.frombuffer(x or b"", np.uint64) for x in lists.to_pylist()]
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    place = mix(np.arange(len(found) + 1, dtype=np.uint64))
    return np.isin(keys ^ place[row], np.concatenate([*found, np.zeros(0, np.uint64)]) ^ place[rows])
