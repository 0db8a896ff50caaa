"""Upkeep of a stored lake: changes to rows in place that rewrite only the months they touch."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import is_weekend, net_revenue, normalize_region, trim_spaces, weekday_name
from sparkmart.functions.columns import ANONYMOUS
from sparkmart.operators.clean import audit_stamp
from sparkmart.schemas import CLEAN_COLUMNS, PIPELINE_VERSION
from sparkmart.sources import files

Months = list[tuple[int | None, int | None]]


def _months(places: DataFrame) -> Months:
    """The distinct (year, month) pairs; their number is bounded by the calendar."""
    return [tuple(row) for row in places.select("year", "month").distinct().collect()]


def _within(months: Months) -> Column:
    """Partition filter for the given months."""
    held = F.lit(False)
    for year, month in months:
        held = held | (F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month)))
    return held


def reprocess_old_versions(spark: SparkSession, lake: str, version: str = PIPELINE_VERSION,
                           processed_at: dt.datetime | None = None) -> Months:
    """Clean lake rows of any other pipeline version anew, by the current rules; returns the months rewritten.

    Date parts, region, product name and revenue are worked out again from the stored values. The
    till's amount isn't stored, so ``revenue_mismatch`` stays. A row whose date belongs to another
    month moves there. Months without old or moved rows keep their files, and a second run changes nothing.
    """
    rows = files.read_lake(spark, lake)
    old = ~F.col("pipeline_version").eqNullSafe(F.lit(version))
    date = F.col("order_date")
    stands, belongs = F.struct("year", "month"), F.struct(F.year(date).alias("year"), F.month(date).alias("month"))
    months = _months(rows.where(old).select(F.explode(F.array(stands, belongs)).alias("place")).select("place.*"))
    if not months:
        return []
    stamp, label = audit_stamp(processed_at, version)
    anew = {
        "year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date), "day_of_week": weekday_name(date), "is_weekend": is_weekend(date),
        "region": normalize_region("region"), "product_name": trim_spaces("product_name"),
        "revenue_clean": net_revenue("quantity", "unit_price", "discount_pct").cast("double"),
        "processed_at": stamp, "pipeline_version": label,
    }
    current = rows.where(_within(months)).select(*(
        F.when(old, anew[name]).otherwise(F.col(name)).alias(name) if name in anew else F.col(name) for name in CLEAN_COLUMNS))
    files.replace_partitions(current, lake, months)
    return months


def anonymise_inactive_customers(spark: SparkSession, lake: str, keep_months: int = 24) -> Months:
    """Replace the ids of customers without a purchase in the last ``keep_months`` months; returns the months rewritten.

    The period ends with the lake's latest order. Ids that differ only in case or outer spaces are one
    customer; one without any dated order isn't inactive. Sales and all other values stay, and a second run changes nothing.
    """
    rows = files.read_lake(spark, lake)
    latest = rows.agg(F.max("order_date")).first()[0]
    if latest is None:
        return []
    person = F.lower(F.trim("customer_id"))
    # Kept in the executors, not in the checkpoint folder, where the ids would outlive this job.
    inactive = (rows.where(F.col("customer_id").isNotNull()).groupBy(person.alias("person")).agg(F.max("order_date").alias("last_order"))
                .where(F.col("last_order") < F.add_months(F.lit(latest), -keep_months)).select("person").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        named = rows.where(F.col("customer_id") != ANONYMOUS)
        months = _months(named.join(inactive, person == inactive["person"], "left_semi"))
        if months:
            marked = rows.where(_within(months)).join(inactive, person == inactive["person"], "left")
            hidden = F.when(F.col("person").isNotNull(), F.lit(ANONYMOUS)).otherwise(F.col("customer_id"))
            files.replace_partitions(marked.withColumn("customer_id", hidden).select(*CLEAN_COLUMNS), lake, months)
        return months
    finally:
        inactive.unpersist()
