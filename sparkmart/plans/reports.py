"""Named report queries over a dataset folder (one function per report)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators import analytics as A
from sparkmart.operators import approx as X
from sparkmart.operators import baskets as B
from sparkmart.operators import checks as K
from sparkmart.operators import clean as C
from sparkmart.operators import forecast, keys, segments
from sparkmart.operators import landing as L
from sparkmart.operators import marts as M
from sparkmart.operators import quality as Q
from sparkmart.plans.sales import accepted_sales, cleaned_sales, staged_sales
from sparkmart.sources import tables


def payment_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.payment_mode_mix(staged_sales(spark, folder))


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return A.weekday_revenue(staged_sales(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_summary(staged_sales(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.customer_segments(customer_summary(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.demand_forecast(staged_sales(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return A.cohort_retention(M.mart_customer_cohorts(staged_sales(spark, folder)))


def top_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_customers_by_region(staged_sales(spark, folder))


def top_products_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_products_by_month(staged_sales(spark, folder))


def region_month_yoy(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_month_yoy(staged_sales(spark, folder))


def monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_growth(staged_sales(spark, folder))


def region_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return A.region_category_rollup(staged_sales(spark, folder))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_totals(staged_sales(spark, folder))


def revenue_mismatch_summary(spark: SparkSession, folder: str) -> DataFrame:
    clean = C.clean_sales(accepted_sales(spark, folder), keep=["revenue"])
    return A.revenue_mismatch_summary(clean)


def price_band_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_band_outliers(staged_sales(spark, folder), tables.product_bands(spark, folder))


def category_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_consistency(staged_sales(spark, folder))


def region_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return K.region_spelling_variants(tables.raw_sales(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_customers(staged_sales(spark, folder))


def approx_revenue_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_revenue_percentiles(staged_sales(spark, folder))


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_heavy_customers(staged_sales(spark, folder))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return B.basket_pairs(staged_sales(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return B.frequent_product_sets(staged_sales(spark, folder))


def audit_raw(spark: SparkSession, folder: str) -> DataFrame:
    return K.audit_raw(tables.raw_sales(spark, folder))


def audit_clean(spark: SparkSession, folder: str) -> DataFrame:
    return K.audit_clean(cleaned_sales(spark, folder))


def region_counts(spark: SparkSession, folder: str) -> DataFrame:
    return K.value_counts(cleaned_sales(spark, folder), "region")


def profile(spark: SparkSession, folder: str) -> DataFrame:
    """The landed rows as they are stored, not as jobs read them."""
    return K.profile(tables.read_table(spark, folder, "sale_rows"))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["order_id", "order_date", "customer_id", "product_name", "revenue_clean"]
    return K.preview(tables.lake_rows(spark, folder), cols, 10)


def varchar_width_violations(spark: SparkSession, folder: str) -> DataFrame:
    return K.varchar_width_violations(C.loaded(cleaned_sales(spark, folder)))


def not_null_tests(clean: DataFrame, stg: DataFrame) -> DataFrame:
    """The seven declared not-null tests: the loaded source and the three marts."""
    return K.check_not_null({
        "sales_raw": (C.loaded(clean), ["order_id", "unit_price"]),
        "mart_sales_by_region": (M.mart_sales_by_region(stg), ["month", "region", "total_revenue"]),
        "mart_product_performance": (M.mart_product_performance(stg), ["product_name"]),
        "mart_customer_cohorts": (M.mart_customer_cohorts(stg), ["cohort_month"]),
    })


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    clean = cleaned_sales(spark, folder)
    return not_null_tests(clean, C.stg_sales(clean, renormalize=False))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return keys.fact_sales(staged_sales(spark, folder))


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    # The summary reads fact rows; their surrogate key plays no part in it, so the
    # staged rows (the fact rows without the key) feed it directly.
    return M.daily_sales_summary(staged_sales(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    stg = staged_sales(spark, folder)
    fact = K.primary_key_report(keys.fact_sales(stg), "fact_sales", ["sale_key"])
    summary = K.primary_key_report(M.daily_sales_summary(stg), "daily_sales_summary",
                                   ["summary_date", "region", "category"])
    return fact.unionByName(summary)


def latest_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_file_versions(tables.sale_rows(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.exact_duplicate_rows(tables.sale_rows(spark, folder))


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.duplicate_order_ids(tables.sale_rows(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_rows(tables.sale_rows(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.quarantine_summary(tables.sale_rows(spark, folder))


def file_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return L.file_quality_scorecard(tables.sale_rows(spark, folder), tables.landed_objects(spark, folder))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return L.feed_freshness(tables.landed_objects(spark, folder))


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return L.file_inventory(tables.landed_objects(spark, folder))


def quarantine_recovered(spark: SparkSession, folder: str) -> DataFrame:
    return L.quarantine_recovered(tables.sale_rows(spark, folder))


def lake_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return L.lake_dedupe(tables.lake_rows(spark, folder))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return K.mart_reconciliation(tables.raw_sales(spark, folder), staged_sales(spark, folder))



def generate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """1,500 seeded rows from the folder's product price list."""
    from sparkmart.operators import synth
    return synth.generate_sales(spark, tables.product_bands(spark, folder))


def inject_defects(spark: SparkSession, folder: str) -> DataFrame:
    """The generated rows with the default defect shares applied."""
    from sparkmart.operators import synth
    return synth.inject_defects(synth.generate_sales(spark, tables.product_bands(spark, folder)))


def reupload_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return L.reupload_diffs(tables.sale_rows(spark, folder))


def late_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_revenue_by_month(tables.sale_rows(spark, folder))


__all__ = [
    "approx_distinct_customers",
    "approx_heavy_customers",
    "approx_revenue_percentiles",
    "audit_clean",
    "audit_raw",
    "basket_pairs",
    "category_consistency",
    "check_not_null",
    "check_primary_key",
    "cohort_retention",
    "customer_segments",
    "customer_summary",
    "demand_forecast",
    "daily_sales_summary",
    "duplicate_order_ids",
    "exact_duplicate_rows",
    "fact_sales",
    "feed_freshness",
    "feed_stall_alerts",
    "file_inventory",
    "file_quality_scorecard",
    "frequent_product_sets",
    "generate_sales",
    "inject_defects",
    "lake_dedupe",
    "late_revenue_by_month",
    "late_rows",
    "latest_file_versions",
    "mart_reconciliation",
    "monthly_growth",
    "order_totals",
    "payment_mode_mix",
    "preview",
    "price_band_outliers",
    "profile",
    "quarantine_recovered",
    "quarantine_summary",
    "region_category_rollup",
    "region_counts",
    "region_month_yoy",
    "region_spelling_variants",
    "reupload_diffs",
    "revenue_mismatch_summary",
    "top_customers_by_region",
    "top_products_by_month",
    "varchar_width_violations",
    "weekday_revenue",
]


def feed_stall_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return L.feed_stall_alerts(tables.landed_objects(spark, folder))
