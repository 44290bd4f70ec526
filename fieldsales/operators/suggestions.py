"""Products to offer a shop next, from what shops with the same purchases also buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.functions.columns import UNLISTED_PRODUCT_LABEL
from fieldsales.operators.components import checkpointed
from fieldsales.operators.facts import live_invoices


BASKET_SHARE = 1000   # products of a basket that one key pairs with all its others


def shop_product_suggestions(invoices: DataFrame, shops: DataFrame, k: int = 3,
                             min_shops: int = 5) -> DataFrame:
    """Each shop's ``k`` best products that it never bought.

    A product scores by the greatest share, over the products that the shop
    bought, of their buyers who also bought it; only pairs bought by at least
    ``min_shops`` shops count.

    Products with fewer buyers can be in no such pair and leave first.  Shops
    that bought the same products get the same suggestions, so the work on
    pairs runs once per distinct basket, weighted by its number of shops.  A
    basket is known by two 64-bit hashes of its products and their number.
    """
    product = F.trim(F.regexp_replace(F.lower("product_name"), r"\s+", " "))
    bought = (live_invoices(invoices).select("client_id", product.alias("product"))
              .where((F.col("product") != "") & (F.col("product") != UNLISTED_PRODUCT_LABEL)).distinct()
              .join(shops.select("client_id"), "client_id", "left_semi"))
    bought = checkpointed(bought)
    buyers = checkpointed(bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shops))
    bought = bought.join(buyers, "product", "left_semi")

    basket = ["h1", "h2", "items"]
    of_shop = checkpointed(bought.groupBy("client_id").agg(
        F.bit_xor(F.xxhash64("product")).alias("h1"), F.bit_xor(F.xxhash64(F.lit(1), "product")).alias("h2"),
        F.count(F.lit(1)).alias("items")))
    baskets = of_shop.groupBy(*basket).agg(F.min("client_id").alias("client_id"), F.count(F.lit(1)).alias("shops"))
    items = checkpointed(bought.join(baskets, "client_id").select(*basket, "product", "shops"))

    other = items.select(*basket, F.col("product").alias("offer"))
    # The pairs of a large basket are spread over several keys: each of its products meets all others at one of them.
    shares = F.expr(f"items div {BASKET_SHARE} + 1")
    spread = items.withColumn("share", F.pmod(F.xxhash64("product"), shares))
    met = other.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), shares - 1)))
    together = (spread.join(met, [*basket, "share"]).where(F.col("product") < F.col("offer"))
                .groupBy("product", "offer").agg(F.sum("shops").alias("both")).where(F.col("both") >= min_shops))
    pairs = together.union(together.select("offer", "product", "both"))
    rules = pairs.join(buyers, "product").select("product", "offer", (F.col("both") / F.col("n")).alias("score"))

    scored = (items.join(rules, "product").groupBy(*basket, "offer").agg(F.max("score").alias("score"))
              .join(other, [*basket, "offer"], "left_anti"))
    best = Window.partitionBy(*basket).orderBy(F.col("score").desc(), "offer")
    top = scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return of_shop.join(top, basket).select("client_id", "position", F.col("offer").alias("product"), "score")
