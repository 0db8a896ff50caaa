"""Cleaning accepted rows into the lake layout, and staging lake rows for analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions import (
    fill_anonymous, is_weekend, net_revenue, normalize_region, parse_order_date,
    revenue_mismatch, trim_spaces, weekday_name,
)
from sparkmart.schemas import PIPELINE_VERSION


def audit_stamp(processed_at: dt.datetime | Column | None = None,
                version: str = PIPELINE_VERSION) -> list[Column]:
    """``processed_at`` (the run time unless injected) and ``pipeline_version``."""
    if processed_at is None:
        ts = F.current_timestamp()
    elif isinstance(processed_at, Column):
        ts = processed_at
    else:
        ts = F.lit(processed_at).cast("timestamp")
    return [ts.alias("processed_at"), F.lit(version).alias("pipeline_version")]


def clean_sales(df: DataFrame, processed_at: dt.datetime | Column | None = None,
                version: str = PIPELINE_VERSION, keep: list[str] | None = None) -> DataFrame:
    """Accepted raw rows to the 19-column lake layout, in one projection (no shuffle).

    The business date is parsed strictly; its parts and weekday follow it and are
    null with it. Region is stripped and title-cased per word, product stripped,
    missing customers become ``ANONYMOUS``. Revenue is recomputed exactly from
    quantity, price and discount and compared with the till amount. ``keep`` lists
    extra input columns (for example ``source_file``) carried after the 19.
    """
    d = parse_order_date("order_date")
    revenue_clean = net_revenue("quantity", "unit_price", "discount_pct")
    cols = [
        F.col("order_id"),
        d.alias("order_date"),
        fill_anonymous("customer_id").alias("customer_id"),
        trim_spaces("product_name").alias("product_name"),
        F.col("category"),
        normalize_region("region").alias("region"),
        F.col("quantity"),
        F.col("unit_price"),
        F.col("discount_pct"),
        F.col("payment_mode"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        weekday_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
        revenue_clean.cast("double").alias("revenue_clean"),
        revenue_mismatch("revenue", revenue_clean).alias("revenue_mismatch"),
        *audit_stamp(processed_at, version),
    ]
    return df.select(*cols, *(keep or []))


def loaded(clean: DataFrame) -> DataFrame:
    """Clean rows that reach the warehouse: those with a valid business date."""
    return clean.filter(F.col("order_date").isNotNull())


def stg_sales(clean: DataFrame, renormalize: bool = True) -> DataFrame:
    """Staged sales: loaded rows with an order id, a positive price and a positive
    quantity. Zero prices drop here without quarantine. Text is normalized (category
    stripped, case kept) and ``revenue_clean`` is renamed ``revenue``.

    ``renormalize`` re-applies the product and region rules, for lake rows written by
    other loaders; rows fresh from :func:`clean_sales` already carry them.
    """
    kept = clean.filter(
        F.col("order_date").isNotNull() & F.col("order_id").isNotNull()
        & (F.col("unit_price") > 0) & (F.col("quantity") > 0))
    product = trim_spaces("product_name") if renormalize else F.col("product_name")
    region = normalize_region("region") if renormalize else F.col("region")
    return kept.select(
        "order_id", "order_date", fill_anonymous("customer_id").alias("customer_id"),
        product.alias("product_name"), trim_spaces("category").alias("category"),
        region.alias("region"), "quantity", "unit_price", "discount_pct", "payment_mode",
        "day_of_week", "is_weekend", F.col("revenue_clean").alias("revenue"),
        "processed_at", "pipeline_version")

