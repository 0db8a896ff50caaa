"""Validity rules that split landed rows into accepted and quarantined.

The rules are checked in a fixed order and the first failing rule names the reason.
Both sides come from one tagged projection, so a single scan feeds the quarantine
store and the lake; ``accepted`` and ``quarantined`` are exact complements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions import valid_order_date

REASON = "quarantine_reason"

# Reason codes in the order the rules are applied.
NULL_ORDER_ID = "null_order_id"
NULL_UNIT_PRICE = "null_unit_price"
NEGATIVE_UNIT_PRICE = "negative_unit_price"
NULL_QUANTITY = "null_quantity"
ZERO_OR_NEGATIVE_QUANTITY = "zero_or_negative_quantity"
INVALID_ORDER_DATE = "invalid_order_date"


def quarantine_reason(check_dates: bool = False) -> Column:
    """The first rule a raw row fails, or null when it passes them all.

    Empty or blank text counts as present; a zero price passes; NaN prices count as
    missing. With ``check_dates`` a last rule rejects business dates that do not
    parse, so such rows are kept in quarantine instead of being lost downstream.
    """
    price = F.col("unit_price")
    qty = F.col("quantity")
    reason = (
        F.when(F.col("order_id").isNull(), F.lit(NULL_ORDER_ID))
        .when(price.isNull() | F.isnan(price), F.lit(NULL_UNIT_PRICE))
        .when(price < 0, F.lit(NEGATIVE_UNIT_PRICE))
        .when(qty.isNull(), F.lit(NULL_QUANTITY))
        .when(qty <= 0, F.lit(ZERO_OR_NEGATIVE_QUANTITY))
    )
    if check_dates:
        reason = reason.when(~valid_order_date("order_date"), F.lit(INVALID_ORDER_DATE))
    return reason


def tag_reasons(df: DataFrame, check_dates: bool = False) -> DataFrame:
    """Add ``quarantine_reason`` (null for valid rows)."""
    return df.withColumn(REASON, quarantine_reason(check_dates))


def quarantined(df: DataFrame, check_dates: bool = False) -> DataFrame:
    """Rows failing a rule, unchanged, plus the reason of the first failed rule."""
    return tag_reasons(df, check_dates).filter(F.col(REASON).isNotNull())


def accepted(df: DataFrame, check_dates: bool = False) -> DataFrame:
    """Rows passing every rule, unchanged (the exact complement of ``quarantined``)."""
    return df.filter(quarantine_reason(check_dates).isNull())
