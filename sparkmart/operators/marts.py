"""The analytics marts over staged sales, plus the lake-level summaries.

Every mart is one aggregation over staged rows (partial aggregation happens before
the shuffle, so hot keys are combined map-side). Windows run only over the already
aggregated rows, which are small. Money is summed as exact decimals and rounded
half-up once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.sources.files import checkpointed
from sparkmart.functions import exact_mean, money, money_double, month_diff, month_start
from sparkmart.schemas import ANONYMOUS


def revenue_sum(col: str = "revenue") -> Column:
    """Exact sum of a money column (nulls skipped; null when all are null)."""
    return F.sum(money(col))


def revenue_count(col: str = "revenue") -> Column:
    return F.count(money(col))


def known_customers(stg: DataFrame) -> DataFrame:
    """Staged rows of identified customers (``ANONYMOUS`` left out)."""
    return stg.filter(F.col("customer_id") != F.lit(ANONYMOUS))


def mart_sales_by_region(stg: DataFrame) -> DataFrame:
    """Per month, region and category: distinct orders and customers, units, revenue,
    mean row revenue, and each region's running revenue total.

    The running total orders a region's groups by month, then category (nulls first),
    so it is deterministic; a region's last value is its total.
    """
    groups = (
        stg.groupBy(month_start("order_date").alias("month"), "region", "category")
        .agg(F.countDistinct("order_id").alias("total_orders"),
             F.countDistinct("customer_id").alias("unique_customers"),
             F.sum("quantity").alias("total_units_sold"),
             revenue_sum().alias("_rev"),
             revenue_count().alias("_n")))
    running = (Window.partitionBy("region")
               .orderBy(F.col("month").asc(), F.col("category").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return groups.select(
        "month", "region", "category", "total_orders", "unique_customers",
        "total_units_sold",
        money_double(F.col("_rev")).alias("total_revenue"),
        exact_mean(F.col("_rev"), F.col("_n")).alias("avg_order_value"),
        money_double(F.sum("_rev").over(running)).alias("cumulative_revenue"))


def mart_product_performance(stg: DataFrame) -> DataFrame:
    """Per product and category: orders, units, revenue, mean row revenue, mean
    discount (one place), buyers and revenue rank within the category.

    Equal revenue shares a rank and leaves a gap; products without revenue rank last.
    """
    groups = (
        stg.groupBy("product_name", "category")
        .agg(F.countDistinct("order_id").alias("total_orders"),
             F.sum("quantity").alias("units_sold"),
             revenue_sum().alias("_rev"),
             revenue_count().alias("_n"),
             F.sum("discount_pct").alias("_disc"),
             F.count("discount_pct").alias("_ndisc"),
             F.countDistinct("customer_id").alias("unique_buyers")))
    by_revenue = Window.partitionBy("category").orderBy(F.col("_rev").desc_nulls_last())
    return groups.select(
        "product_name", "category", "total_orders", "units_sold",
        money_double(F.col("_rev")).alias("total_revenue"),
        exact_mean(F.col("_rev"), F.col("_n")).alias("avg_order_value"),
        exact_mean(F.col("_disc"), F.col("_ndisc"), places=1, scale=0).alias("avg_discount_pct"),
        "unique_buyers",
        F.rank().over(by_revenue).alias("revenue_rank_in_category"))


def first_purchase(stg: DataFrame) -> DataFrame:
    """Each known customer's cohort: the month of their first staged purchase."""
    return (known_customers(stg).groupBy("customer_id")
            .agg(month_start(F.min("order_date")).alias("cohort_month")))


def cohort_activity(stg: DataFrame) -> DataFrame:
    """Staged rows of known customers tagged with cohort month, activity month and
    whole months since the first purchase.

    First purchases are stored before the join, so that adaptive execution can split
    a hot customer's rows over tasks."""
    known = known_customers(stg)
    return (known.join(checkpointed(first_purchase(stg)), "customer_id", "inner")
            .select("cohort_month",
                    month_start("order_date").alias("activity_month"),
                    month_diff("cohort_month", month_start("order_date")).alias("months_since_first"),
                    "customer_id", "revenue"))


def mart_customer_cohorts(stg: DataFrame) -> DataFrame:
    """Per cohort month and age in months: active customers, revenue and mean row
    revenue. Months without activity have no row.

    Rows are first reduced to one per customer and month (exact revenue sum and
    count), so the first-purchase lookup and the join see at most one row per
    customer-month however many rows a key account has; a customer is then counted
    once per (cohort, age) group by construction."""
    monthly = (known_customers(stg)
               .groupBy("customer_id", month_start("order_date").alias("activity_month"))
               .agg(revenue_sum().alias("_rev"), revenue_count().alias("_n")))
    first = monthly.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    return (monthly.join(first, "customer_id", "inner")
            .groupBy("cohort_month",
                     month_diff("cohort_month", "activity_month").alias("months_since_first"))
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.sum("_rev").alias("_rev"), F.sum("_n").alias("_n"))
            .select("cohort_month", "months_since_first", "active_customers",
                    money_double(F.col("_rev")).alias("cohort_revenue"),
                    exact_mean(F.col("_rev"), F.col("_n")).alias("avg_revenue_per_customer")))


def daily_sales_summary(fact: DataFrame) -> DataFrame:
    """Per date, region and category: distinct orders, revenue, mean row revenue and
    distinct customers (counts as int, as the warehouse table declares them)."""
    return (fact.groupBy(F.col("order_date").alias("summary_date"), "region", "category")
            .agg(F.countDistinct("order_id").cast("int").alias("total_orders"),
                 revenue_sum().alias("_rev"), revenue_count().alias("_n"),
                 F.countDistinct("customer_id").cast("int").alias("unique_customers"))
            .select("summary_date", "region", "category", "total_orders",
                    money_double(F.col("_rev")).alias("total_revenue"),
                    exact_mean(F.col("_rev"), F.col("_n")).alias("avg_order_value"),
                    "unique_customers"))


def revenue_by_region(lake: DataFrame) -> DataFrame:
    """Total cleaned revenue per region as stored, highest first (unrounded)."""
    return (lake.groupBy("region")
            .agg(F.sum(money("revenue_clean")).cast("double").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last()))


def monthly_trend(lake: DataFrame) -> DataFrame:
    """Rows and revenue per year and month of the lake, in calendar order."""
    return (lake.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money_double(F.sum(money("revenue_clean"))).alias("revenue"))
            .orderBy("year", "month"))


def in_report_order(mart: DataFrame, name: str) -> DataFrame:
    """A mart in its reading order: month then region (regional), revenue highest
    first (products), cohort then age (cohorts). Stored tables keep no order; this is
    for the returned frame."""
    orders = {
        "mart_sales_by_region": [F.col("month"), F.col("region").asc_nulls_first(),
                                 F.col("category").asc_nulls_first()],
        "mart_product_performance": [F.col("total_revenue").desc_nulls_last()],
        "mart_customer_cohorts": [F.col("cohort_month"), F.col("months_since_first")],
    }
    return mart.orderBy(*orders[name])
