"""Small builders of made-up rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkmart.schemas import RAW_SCHEMA, SALE_ROWS_SCHEMA

RUN_AT = dt.datetime(2024, 7, 1, 0, 0, 0)


def raw_row(order_id="O1", order_date="2024-01-02", customer_id="C1", product="Mouse",
            category="Peripherals", region="Delhi", quantity=1, price=10.0, discount=0,
            revenue=10.0, payment="UPI"):
    return (order_id, order_date, customer_id, product, category, region, quantity, price,
            discount, revenue, payment)


def raw_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMA)


def landed_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (raw_row(...), source_file, line_no, landed_at)."""
    return spark.createDataFrame([r[0] + (r[1], r[2], r[3]) for r in rows], SALE_ROWS_SCHEMA)
