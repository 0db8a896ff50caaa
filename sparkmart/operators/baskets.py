"""Market-basket reports: which products are bought together.

An order's basket is its set of product names. Orders are first reduced to their
baskets and identical baskets are counted together, so the work downstream is per
distinct basket, not per order line. A basket holds each product once, so its size
is bounded by the catalog, never by the number of rows.
"""

from __future__ import annotations

from decimal import Decimal
import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(stg: DataFrame) -> DataFrame:
    """One row per order id: its product names, distinct and sorted by code point."""
    items = (stg.filter(F.col("product_name").isNotNull())
             .select("order_id", "product_name").distinct())
    return items.groupBy("order_id").agg(F.array_sort(F.collect_list("product_name")).alias("items"))


def basket_pairs(stg: DataFrame) -> DataFrame:
    """How many orders contain each unordered pair of different products."""
    kinds = (baskets(stg).filter(F.size("items") >= 2)
             .groupBy("items").agg(F.count(F.lit(1)).alias("_orders")))
    items = F.col("items")
    n = F.size(items)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.slice(items, i + 1, n),
                              lambda b: F.struct(F.element_at(items, i).alias("product_a"),
                                                 b.alias("product_b")))))
    return (kinds.select(F.explode(pairs).alias("p"), "_orders")
            .groupBy(F.col("p.product_a").alias("product_a"), F.col("p.product_b").alias("product_b"))
            .agg(F.sum("_orders").alias("orders")))


def frequent_product_sets(stg: DataFrame, min_support: float | str = "0.001") -> DataFrame:
    """Every product set contained in at least ``min_support`` x (number of orders)
    baskets, mined with Spark's parallel FP-growth.

    The support threshold is applied exactly: the count threshold is the exact
    ceiling of ``min_support x N``, and the miner runs just below it so rounding in
    its own threshold can never drop a qualifying set."""
    b = baskets(stg)
    n_baskets = b.count()
    if n_baskets == 0:
        return b.select(F.col("items"), F.lit(0).alias("size"), F.lit(0).cast("bigint").alias("orders")).limit(0)
    threshold = max(1, math.ceil(Decimal(str(min_support)) * n_baskets))
    miner = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / n_baskets, minConfidence=1.0)
    sets = miner.fit(b).freqItemsets
    return (sets.filter(F.col("freq") >= threshold)
            .select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                    F.col("freq").cast("bigint").alias("orders")))
