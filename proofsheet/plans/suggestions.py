"""Items that a store hasn't bought yet but is likely to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from proofsheet.functions import normalize_key
from proofsheet.operators import top_k_per_group
from proofsheet.operators.windows import positions_in_order
from proofsheet.plans.sales import dated

# Purchases of the average store that are added to each store's own when its taste is judged.
PRIOR_PURCHASES = 100.0
# The list of all items, beside one list per category.
ALL = "*"


def suggest_items(current: DataFrame, start: str, k: int = 10) -> DataFrame:
    """Up to ``k`` items for each store that others bought before ``start`` and it didn't.

    An item's score is the number of its purchases times how much more the store
    buys of the item's category than stores do on average.

    Stores and items are never all paired. Items are listed by purchases, for
    each category and for all together. A store that has bought b items of a
    list finds k new ones among the first b + k of it, and no later one can
    score higher. So the candidates grow with what stores have bought.
    """
    bought = (dated(current).filter((F.col("sale_date") < F.to_date(F.lit(start))) & (F.col("bottles_sold") > 0))
              .select("store_number", "item_number", F.coalesce(normalize_key(F.col("category_name")), F.lit("")).alias("category")))
    pairs = bought.groupBy("store_number", "item_number").agg(F.count("*").alias("lines"), F.max("category").alias("category"))
    items = pairs.groupBy("item_number").agg(F.sum("lines").alias("purchases"), F.max("category").alias("category"))
    lists = F.explode(F.array(F.concat(F.lit("="), "category"), F.lit(ALL))).alias("list")
    listed = positions_in_order(items.select("item_number", "purchases", (-F.col("purchases")).alias("_rarity"), lists),
                                "list", ["_rarity", "item_number"]).drop("_rarity")

    usual = listed.groupBy("list").agg(F.sum("purchases").alias("_usual"))
    everyone = usual.filter(F.col("list") == ALL).select("_usual").scalar()
    shares = usual.select("list", (F.col("_usual") / everyone).alias("_share"))
    own = (pairs.drop("category").join(items.select("item_number", "category"), "item_number")
           .select("store_number", "lines", lists).groupBy("store_number", "list")
           .agg(F.count("*").alias("_items"), F.sum("lines").alias("_lines")))
    total = F.max("_lines").over(Window.partitionBy("store_number"))
    # A category the store never bought counts as the prior alone, as does the list of all items.
    extra = F.when(F.col("list") == ALL, 0.0).otherwise(F.col("_lines") / F.col("_share"))
    tastes = own.join(shares, "list").select(
        "store_number", "list", ((extra + PRIOR_PURCHASES) / (total + PRIOR_PURCHASES)).alias("_taste"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_items") + k)).alias("_pos"))
    candidates = (tastes.join(listed, ["list", "_pos"]).groupBy("store_number", "item_number")
                  .agg(F.max(F.col("_taste") * F.col("purchases")).alias("score"))
                  .join(pairs.select("store_number", "item_number"), ["store_number", "item_number"], "left_anti"))
    ranked = top_k_per_group(candidates, ["store_number"], [F.col("score").desc(), F.col("item_number")], k)
    return ranked.select("store_number", "rank", "item_number", "score")
