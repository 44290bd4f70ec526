"""Reading, intermediate tables and Arrow batches shared by the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fieldsales.session import scratch_path

_GAP = re.compile(rb"[ \t-\r]")

def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors and gives Spark the exact
    size of the table when it chooses how to join it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``max_bytes`` of text.

    A longer text makes a piece of its own, so no text is ever cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for i, n in enumerate(sizes):
            if held and held + n > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(n)
        yield batch.slice(start)
    # Python workers stay alive between tasks; what they no longer use goes back to the machine.
    pa.default_memory_pool().release_unused()


def text_pieces(text: bytes, size: int = 1 << 22) -> Iterator[bytes]:
    """Parts of a text of about ``size`` bytes, cut after a space, tab or line end.

    Without one in reach, a part goes on to the next, so no word is ever cut.
    """
    start = 0
    while len(text) - start > size:
        gap = _GAP.search(text, start + size)
        if not gap:
            break
        yield text[start:gap.end()]
        start = gap.end()
    yield text[start:]
