"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept.  Its result is written as Parquet and read again, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.mixing import mix_sources
from fieldsales.llm.near_copies import drop_near_copies
from fieldsales.llm.packing import pack
from fieldsales.llm.quality import clean
from fieldsales.llm.repeats import without_repeats
from fieldsales.llm.tables import read, saved


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut failing lines and drop the documents that the rules reject."""
    return clean(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document left without words goes."""
    cut = without_repeats(docs).where("n_words > n_removed")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", length).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to their sources' rates and shuffle the mixture."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return pack(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", remove_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
