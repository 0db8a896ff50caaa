"""Approximate reports that stay cheap over the whole history.

Only the measured values are approximate; groups and keys are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions import month_start


def approx_distinct_customers(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month and region (HyperLogLog++)."""
    return (stg.groupBy(month_start("order_date").alias("month"), "region")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def approx_revenue_percentiles(stg: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of row revenue per category, each an actual
    revenue value with rank error at most 1/accuracy."""
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (stg.filter(F.col("revenue").isNotNull()).groupBy("category").agg(q.alias("_q"))
            .select("category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_customers(stg: DataFrame, min_share: float = 0.01, counters: int = 8192) -> DataFrame:
    """Customers holding at least ``min_share`` of the rows, from one aggregation.

    A sketch of at most ``counters`` items follows the most frequent customers; its counts
    are off by a few rows in ``counters`` at most, so no customer well above the share is missed."""
    most = int(1 / min_share) + 1
    top = F.expr(f"approx_top_k(customer_id, {most}, {counters})")
    found = stg.agg(top.alias("_top"), F.count("*").alias("_n")).select(F.explode("_top").alias("_c"), "_n")
    return (found.select(F.col("_c.item").alias("customer_id"), (F.col("_c.count") / F.col("_n")).alias("share"))
            .where(F.col("share") >= min_share))
