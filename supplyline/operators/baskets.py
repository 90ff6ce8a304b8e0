"""Products that are often ordered together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(order_items: DataFrame, one_in: int = 20_000, min_orders: int = 2) -> DataFrame:
    """All sets of two or more products that at least ``min_orders`` orders, and one in ``one_in``, have in common.

    ``order_count`` is the exact number of orders with all of them. ``lift`` compares it
    with what chance would give: above 1, they are ordered together more often.
    The sets come from a frequent-pattern tree, which Spark grows in parts by
    product, so no pairs are listed for each order.
    """
    baskets = order_items.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    n = baskets.count()
    least = max(min_orders, math.ceil(n / one_in))
    found = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    sets = found.filter(F.size("items") > 1).select(F.sort_array("items").alias("products"), F.col("freq").alias("order_count"))
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("product"), (F.col("freq") / n).alias("share"))
    by_chance = sets.withColumn("product", F.explode("products")).join(single, "product").groupBy("products", "order_count").agg(
        F.product("share").alias("by_chance"))
    return by_chance.select("products", "order_count", (F.col("order_count") / n / F.col("by_chance")).alias("lift"))
