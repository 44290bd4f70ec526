"""Shop names that are probably misspellings of another name on file.

Two names differ by one typing error exactly if they become equal once each
loses at most one letter in the right places.  So every name is filed under all
that is left of it without one letter, and names meet in these files: no name is
ever compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.operators.components import checkpointed
from fieldsales.operators.duplicates import plain_text

SHORTEST = 5   # shorter names often differ by one letter on purpose

# ``side`` says which names of a file are one error apart: those on its two sides.  A wrong letter puts a name on both
# sides; a missing one puts the whole name opposite the longer ones; two swapped letters each stand on one side.
FILES = """
flatten(transform(filter(sequence(1, length(name)), i -> substring(name, i, 1) rlike '\\\\p{L}'), i -> transform(
    array(struct(concat('wrong ', i), 0), struct(concat('wrong ', i), 1), struct('missing', 0),
          struct(concat('swapped ', i, substring(name, i, 1)), 0), struct(concat('swapped ', i - 1, substring(name, i, 1)), 1)),
    f -> struct(concat(f.col1, '\\n', substring(name, 1, i - 1), substring(name, i + 1)) AS key, f.col2 AS side))))
"""


def misspelt_duplicate_shops(shops: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Shops with a name one typing error away from a more common one.

    An error is a letter missing, added or wrong, or swapped with its neighbour;
    digits must agree, and case, spacing and accent encoding do not matter.
    ``likely_name`` is the spelling that most shops bear among those one error
    away (ties: the one with the lowest ``client_id``, given as
    ``likely_client_id``), if it is more common, or older, than the shop's own.
    """
    named = checkpointed(shops.select("client_id", "name", plain_text("name").alias("plain")))
    names = named.where(F.length("plain") >= shortest).groupBy(F.col("plain").alias("name")).agg(
        F.struct(F.count(F.lit(1)).alias("shops"), (-F.min("client_id")).alias("age")).alias("rank"))
    filed = names.select("name", "rank", F.explode(F.expr(FILES)).alias("file")).select("name", "rank", "file.*")
    whole = names.select("name", "rank", F.concat(F.lit("missing\n"), "name").alias("key"), F.lit(1).alias("side"))
    filed = checkpointed(filed.unionByName(whole))
    first = F.max(F.struct("rank", "name"))
    facing = filed.groupBy("key", (1 - F.col("side")).alias("side")).agg(first.alias("other"))
    better = filed.join(facing, ["key", "side"]).where("other.rank > rank").groupBy("name").agg(F.max("other").alias("other"))
    return named.join(better.withColumnRenamed("name", "plain"), "plain").select(
        "client_id", "name", F.col("other.name").alias("likely_name"), (-F.col("other.rank.age")).alias("likely_client_id"))
