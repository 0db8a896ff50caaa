"""Surrogate keys for the fact table.

Keys count from 1 in business-date order. A global ``row_number`` would run in one
task, so the work is split instead: each date is cut into hash buckets sized from
its row count, rows are numbered inside their bucket, and each bucket's offset is a
running sum over the small table of bucket counts. A hot date therefore spreads over
as many tasks as its size needs. The same sales always get the same keys, whenever
they were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_sequential_key(df: DataFrame, order_col: str, key: str = "sale_key",
                        rows_per_bucket: int = 1_000_000,
                        ignore: tuple[str, ...] = ()) -> DataFrame:
    """Add ``key`` = 1..N, smaller for an earlier ``order_col``; ties broken by the
    row content, leaving out the ``ignore`` columns (such as a run stamp)."""
    cols = df.columns
    content = [c for c in cols if c not in ignore]
    per_value = (df.groupBy(order_col).agg(F.count(F.lit(1)).alias("_n"))
                 .select(order_col, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket)))
                         .cast("int").alias("_nb")))
    tagged = (df.join(per_value, order_col, "inner")
              .withColumn("_b", F.pmod(F.xxhash64(*content), F.col("_nb")).cast("int"))
              .drop("_nb"))
    counts = tagged.groupBy(order_col, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy(order_col, "_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(order_col, "_b",
                            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(order_col, "_b").orderBy(*[F.col(c).asc_nulls_first() for c in content])
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    return (numbered.join(offsets, [order_col, "_b"], "inner")
            .select((F.col("_off") + F.col("_rn")).cast("bigint").alias(key), *cols))


def fact_sales(stg: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Fact rows: a surrogate key counting from 1 in date order, then the staged
    columns without the version tag. Order id and date are required."""
    rows = (stg.filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
            .drop("pipeline_version"))
    return with_sequential_key(rows, "order_date", "sale_key", rows_per_bucket, ignore=("processed_at",))
