"""Shops that were probably entered more than once."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldsales.operators.components import checkpointed, components

# Digits at the end of a phone number that identify the line.
PHONE_DIGITS = 10


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Canonical composition (NFC), which Spark has no function for."""
    return text.str.normalize("NFC")


def plain_text(text: str) -> Column:
    """The text without differences of accent encoding, case and spacing."""
    return F.trim(F.regexp_replace(F.lower(composed(F.col(text))), r"[ \t\r\n]+", " "))


def duplicate_shops(shops: DataFrame) -> DataFrame:
    """Groups of shop records that name the same shop, with the record to keep.

    Records are linked by the last ten digits of their phones, or by equal
    name and address; links carry on.  Every record is linked to the smallest
    id of each key that it shares, so a phone shared by very many shops costs
    one link per shop.  Missing phones, names and addresses link nothing.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    texts = shops.select("client_id", phone.alias("phone"), plain_text("name").alias("name"),
                         plain_text("address").alias("address"))
    # Neither text holds a line break any more, so it separates them; a digest keeps the key short.
    place = F.when((F.col("name") != "") & (F.col("address") != ""),
                   F.sha2(F.concat_ws("\n", "name", "address"), 256))
    keyed = checkpointed(texts.select(
        "client_id", F.explode(F.array_compact(F.array("phone", place))).alias("key")))
    shared = keyed.groupBy("key").agg(F.min("client_id").alias("b"), F.max("client_id").alias("_last")) \
        .where("b < _last").drop("_last")
    groups = checkpointed(components(keyed.join(shared, "key").select(F.col("client_id").alias("a"), "b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("id").alias("client_id"), F.col("component").alias("keeper_id"), "group_size")
