"""Column layouts of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 columns of a landed sales file, in file order. Every column is nullable:
# landed files are dirty, and bad cells must not stop a read.
RAW_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_name", "category", "region",
    "quantity", "unit_price", "discount_pct", "revenue", "payment_mode",
]

RAW_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_pct", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("payment_mode", T.StringType()),
])

# Where a landed row came from: the object key, its data-row number and landing time.
LANDING_COLUMNS = ["source_file", "line_no", "landed_at"]

SALE_ROWS_SCHEMA = T.StructType(RAW_SCHEMA.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The cleaned lake layout (19 columns).
CLEAN_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_name", "category", "region",
    "quantity", "unit_price", "discount_pct", "payment_mode", "year", "month", "day",
    "day_of_week", "is_weekend", "revenue_clean", "revenue_mismatch", "processed_at",
    "pipeline_version",
]

CLEAN_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount_pct", T.IntegerType()),
    T.StructField("payment_mode", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("revenue_clean", T.DoubleType()),
    T.StructField("revenue_mismatch", T.BooleanType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("pipeline_version", T.StringType()),
])

# Staged sales: the analytics-facing view of loaded rows (15 columns).
STG_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_name", "category", "region",
    "quantity", "unit_price", "discount_pct", "payment_mode", "day_of_week",
    "is_weekend", "revenue", "processed_at", "pipeline_version",
]

# Fact rows: a surrogate key, then staged columns without the version tag.
FACT_COLUMNS = ["sale_key"] + STG_COLUMNS[:-1]

# Warehouse column widths (characters) that loads must respect.
VARCHAR_WIDTHS = {
    "order_id": 20,
    "customer_id": 20,
    "product_name": 100,
    "category": 50,
    "region": 50,
    "payment_mode": 50,
    "day_of_week": 20,
    "pipeline_version": 10,
}

PIPELINE_VERSION = "v1.0"
ANONYMOUS = "ANONYMOUS"
