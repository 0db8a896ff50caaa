"""Further reports over staged and clean sales.

All are declarative aggregations; top-k reports use a ranking window that Spark
turns into a per-partition group limit before the shuffle, and period-over-period
reports join already aggregated (small) monthly rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions import exact_mean, money, money_double, month_start, ratio_half_up
from sparkmart.operators.marts import known_customers, revenue_count, revenue_sum


def _cents(c: Column) -> Column:
    """An exact 2-place decimal as integer cents."""
    return (c * F.lit(100)).cast("decimal(38,0)")


def payment_mode_mix(stg: DataFrame) -> DataFrame:
    """Rows and revenue per month and payment mode (as stored)."""
    return (stg.groupBy(month_start("order_date").alias("month"), "payment_mode")
            .agg(F.count(F.lit(1)).alias("rows"), money_double(revenue_sum()).alias("revenue")))


def weekday_revenue(stg: DataFrame) -> DataFrame:
    """Rows, revenue and mean row revenue per day of the week."""
    return (stg.groupBy("day_of_week")
            .agg(F.count(F.lit(1)).alias("rows"), revenue_sum().alias("_rev"),
                 revenue_count().alias("_n"))
            .select("day_of_week", "rows", money_double(F.col("_rev")).alias("revenue"),
                    exact_mean(F.col("_rev"), F.col("_n")).alias("avg_revenue")))


def customer_summary(stg: DataFrame) -> DataFrame:
    """Lifetime summary per known customer."""
    return (known_customers(stg).groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.countDistinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("units"),
                 money_double(revenue_sum()).alias("revenue")))


def order_totals(stg: DataFrame) -> DataFrame:
    """One row per order id: lines, units, revenue, first date and customers."""
    return (stg.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                 money_double(revenue_sum()).alias("revenue"),
                 F.min("order_date").alias("first_order_date"),
                 F.countDistinct("customer_id").alias("customers")))


def cohort_retention(cohorts: DataFrame) -> DataFrame:
    """Share of each cohort active N months after its first purchase.

    The cohort size is the month-0 row of the same cohort, joined from the (small)
    cohort mart itself."""
    size = (cohorts.filter(F.col("months_since_first") == 0)
            .select("cohort_month", F.col("active_customers").alias("cohort_size")))
    return (cohorts.join(size, "cohort_month", "left")
            .select("cohort_month", "months_since_first", "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def top_customers_by_region(stg: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known customers with the highest revenue in each region."""
    per = (known_customers(stg).filter(F.col("revenue").isNotNull())
           .groupBy("region", "customer_id").agg(revenue_sum().alias("_rev")))
    w = Window.partitionBy("region").orderBy(F.col("_rev").desc(), F.col("customer_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("region", "rank", "customer_id", money_double(F.col("_rev")).alias("revenue")))


def top_products_by_month(stg: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units in each month."""
    per = (stg.filter(F.col("product_name").isNotNull())
           .groupBy(month_start("order_date").alias("month"), "product_name")
           .agg(F.sum("quantity").alias("units")))
    w = Window.partitionBy("month").orderBy(F.col("units").desc(), F.col("product_name").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("month", "rank", "product_name", "units"))


def _region_months(stg: DataFrame) -> DataFrame:
    return (stg.groupBy("region", month_start("order_date").alias("month"))
            .agg(revenue_sum().alias("_rev")))


def _prior(per: DataFrame, months_back: int) -> DataFrame:
    """Join each region-month to the same region ``months_back`` months earlier."""
    cur = per.alias("cur")
    prev = per.alias("prev")
    cond = (F.col("cur.region").eqNullSafe(F.col("prev.region"))
            & (F.col("prev.month") == F.add_months(F.col("cur.month"), -months_back)))
    return cur.join(prev, cond, "left").select(
        F.col("cur.region").alias("region"), F.col("cur.month").alias("month"),
        F.col("cur._rev").alias("_rev"), F.col("prev._rev").alias("_prev"))


def region_month_yoy(stg: DataFrame) -> DataFrame:
    """Monthly revenue per region against the same month a year earlier."""
    j = _prior(_region_months(stg), 12)
    return j.select("region", "month", money_double(F.col("_rev")).alias("revenue"),
                    money_double(F.col("_prev")).alias("prev_year_revenue"),
                    money_double(F.col("_rev") - F.col("_prev")).alias("change"))


def monthly_growth(stg: DataFrame) -> DataFrame:
    """Month-over-month revenue growth per region, in percent of the prior month."""
    j = _prior(_region_months(stg), 1)
    growth = ratio_half_up(_cents(F.col("_rev") - F.col("_prev")) * F.lit(100),
                           _cents(F.col("_prev")), 2)
    return j.select("region", "month", money_double(F.col("_rev")).alias("revenue"),
                    money_double(F.col("_prev")).alias("prev_revenue"),
                    growth.cast("double").alias("growth_pct"))


def region_category_rollup(stg: DataFrame) -> DataFrame:
    """Monthly revenue and distinct orders with subtotals per region and per month and
    a grand total. ``level`` tells grouping levels apart: 3 is month, region and
    category; 0 is all rows. Real null regions or categories stay their own groups."""
    rolled = (stg.rollup(month_start("order_date").alias("month"), "region", "category")
              .agg(F.grouping_id().alias("_gid"),
                   F.countDistinct("order_id").alias("orders"),
                   money_double(revenue_sum()).alias("revenue")))
    level = (F.lit(3) - (F.col("_gid").bitwiseAND(1) + F.shiftright("_gid", 1).bitwiseAND(1)
                         + F.shiftright("_gid", 2).bitwiseAND(1))).cast("int")
    return rolled.select(level.alias("level"), "month", "region", "category", "orders", "revenue")


def revenue_mismatch_summary(clean: DataFrame) -> DataFrame:
    """Per region: accepted rows, till/recomputed disagreements, unknowns and the gap.

    The gap needs the till amount, so the input carries ``revenue`` next to the
    clean columns."""
    gap = F.when(F.col("revenue_mismatch"),
                 F.abs(money("revenue") - money("revenue_clean")))
    return (clean.groupBy("region")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("revenue_mismatch")).alias("mismatches"),
                 F.count_if(F.col("revenue_mismatch").isNull()).alias("unknown"),
                 F.coalesce(F.sum(gap), F.lit(0).cast("decimal(30,2)")).alias("_gap"))
            .select("region", "rows", "mismatches", "unknown",
                    money_double(F.col("_gap")).alias("gap")))


def price_band_outliers(stg: DataFrame, bands: DataFrame) -> DataFrame:
    """Per listed product: staged rows priced below, inside and above its band.

    The price list is a fixed catalog; the join is on exact product names."""
    b = bands.select("product_name", "category", "min_price", "max_price")
    j = stg.select("product_name", "unit_price").join(b, "product_name", "inner")
    price = F.col("unit_price")
    return (j.groupBy("product_name", "category")
            .agg(F.count_if(price < F.col("min_price")).alias("below"),
                 F.count_if((price >= F.col("min_price")) & (price <= F.col("max_price"))).alias("inside"),
                 F.count_if(price > F.col("max_price")).alias("above")))


def category_consistency(stg: DataFrame) -> DataFrame:
    """Products sold under more than one category after cleaning."""
    kept = stg.filter(F.col("product_name").isNotNull() & F.col("category").isNotNull())
    return (kept.groupBy("product_name")
            .agg(F.array_sort(F.collect_set("category")).alias("categories"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.size("categories") >= 2))
