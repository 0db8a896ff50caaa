"""Named queries over the landed sales of a dataset folder.

Each function takes a session and a folder holding the input tables and returns a
lazy DataFrame. The staged chain is shared: landed rows -> validity split -> clean
rows -> staged rows -> marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.operators import clean as C
from sparkmart.operators import marts as M
from sparkmart.operators import quality as Q
from sparkmart.schemas import RAW_COLUMNS
from sparkmart.sources import tables


def accepted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sale rows passing every validity rule, unchanged."""
    return Q.accepted(tables.raw_sales(spark, folder))


def quarantined_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sale rows failing a validity rule, with the first failed rule."""
    return Q.quarantined(tables.raw_sales(spark, folder)).select(*RAW_COLUMNS, Q.REASON)


def cleaned_sales(spark: SparkSession, folder: str, processed_at=None) -> DataFrame:
    """Accepted rows cleaned into the lake layout."""
    return C.clean_sales(accepted_sales(spark, folder), processed_at)


def staged_sales(spark: SparkSession, folder: str, processed_at=None) -> DataFrame:
    """Loaded clean rows prepared for analytics."""
    return C.stg_sales(cleaned_sales(spark, folder, processed_at), renormalize=False)


def sales_by_region_mart(spark: SparkSession, folder: str) -> DataFrame:
    mart = M.mart_sales_by_region(staged_sales(spark, folder))
    return M.in_report_order(mart, "mart_sales_by_region")


def product_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    mart = M.mart_product_performance(staged_sales(spark, folder))
    return M.in_report_order(mart, "mart_product_performance")


def customer_cohorts_mart(spark: SparkSession, folder: str) -> DataFrame:
    mart = M.mart_customer_cohorts(staged_sales(spark, folder))
    return M.in_report_order(mart, "mart_customer_cohorts")


def customer_first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return M.first_purchase(staged_sales(spark, folder))


def customer_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    return M.cohort_activity(staged_sales(spark, folder))


def lake_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return M.revenue_by_region(tables.lake_rows(spark, folder))


def lake_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return M.monthly_trend(tables.lake_rows(spark, folder))
