"""Seeded synthetic sales and controlled defects, for load tests and demos.

Every value is a hash draw of (seed, row number, field), so a row depends only on
the seed and its number: any partitioning produces the same table, and the table
can be any size without a driver-side random stream.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmart.functions import net_revenue
from sparkmart.schemas import RAW_COLUMNS

# Default sales regions and payment modes of generated rows.
REGIONS = ["Chennai", "Mumbai", "Delhi", "Bangalore", "Hyderabad"]
PAYMENT_MODES = ["UPI", "Credit Card", "Debit Card", "Net Banking", "COD"]
# Whole-percent discounts a generated row may carry.
DISCOUNTS = [0, 5, 10, 15, 20]
# Default shares of rows receiving each defect.
DEFECT_RATES = {
    "null_customer": 0.03,
    "negative_price": 0.01,
    "zero_quantity": 0.01,
    "lower_region": 0.05,
    "padded_product": 0.03,
}


def draw(seed: int, key: Column, field: str, modulus: Column | int) -> Column:
    """A uniform integer in [0, modulus) from a hash of (seed, key, field)."""
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(field)), m.cast("long"))


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def generate_sales(spark: SparkSession, bands: DataFrame, n: int = 1500, seed: int = 42,
                   start: dt.date = dt.date(2024, 1, 1), days: int = 365,
                   regions: list[str] | None = None, payment_modes: list[str] | None = None,
                   customers: int = 200, num_partitions: int | None = None,
                   id_prefix: str = "ORD-", id_width: int = 5,
                   price_band: tuple[float, float] | None = None) -> DataFrame:
    """``n`` raw sales rows drawn from the price list ``bands`` (product, category,
    min and max price). Prices are whole cents inside the product's band (or inside
    ``price_band`` for every product); revenue follows the cleaning rule; no value is
    null. Order ids are ``id_prefix`` plus the row number padded to ``id_width``
    digits, wider when needed."""
    regions = regions or REGIONS
    payment_modes = payment_modes or PAYMENT_MODES
    catalog = bands.select("product_name", "category", "min_price", "max_price")
    size = catalog.count()
    if size == 0:
        raise ValueError("the price list is empty")
    indexed = catalog.select(
        (F.row_number().over(Window.orderBy("product_name")) - 1).alias("_p"), "product_name", "category",
        F.round(F.col("min_price") * 100).cast("long").alias("_lo"),
        F.round(F.col("max_price") * 100).cast("long").alias("_hi"))
    width = max(id_width, len(str(n)))
    if price_band is not None:
        indexed = (indexed.withColumn("_lo", F.lit(round(price_band[0] * 100)).cast("long"))
                   .withColumn("_hi", F.lit(round(price_band[1] * 100)).cast("long")))
    i = F.col("id")
    rows = spark.range(1, n + 1, numPartitions=num_partitions).select(
        i, draw(seed, i, "product", size).alias("_p"),
        F.concat(F.lit(id_prefix), F.lpad(i.cast("string"), width, "0")).alias("order_id"),
        F.date_format(F.date_add(F.lit(start), draw(seed, i, "date", days).cast("int")), "yyyy-MM-dd")
        .alias("order_date"),
        F.concat(F.lit("CUST-"), F.lpad((draw(seed, i, "customer", customers) + 1).cast("string"), 4, "0"))
        .alias("customer_id"),
        _pick(regions, draw(seed, i, "region", len(regions))).alias("region"),
        (draw(seed, i, "quantity", 5) + 1).cast("int").alias("quantity"),
        _pick(DISCOUNTS, draw(seed, i, "discount", len(DISCOUNTS))).cast("int").alias("discount_pct"),
        _pick(payment_modes, draw(seed, i, "payment", len(payment_modes))).alias("payment_mode"))
    priced = (rows.join(indexed, "_p")
              .withColumn("unit_price", ((F.col("_lo") + draw(seed, i, "price", F.col("_hi") - F.col("_lo") + 1))
                                         / F.lit(100)).cast("double")))
    return (priced.withColumn("revenue", net_revenue("quantity", "unit_price", "discount_pct").cast("double"))
            .select(*RAW_COLUMNS))


def _count_for(rate: float, n: int) -> int:
    return int((Decimal(str(rate)) * n).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def mark_smallest(df: DataFrame, draw_col: str, tie_col: str, k: int, flag: str,
                  bucket_bits: int = 20) -> DataFrame:
    """Flag exactly the ``k`` rows with the smallest (draw, tie) values.

    Draws are spread over 2^bucket_bits buckets by their top bits. A small table of
    bucket counts locates the bucket holding the k-th row; rows of earlier buckets
    are flagged, and only that one bucket is ranked row by row."""
    if k <= 0:
        return df.withColumn(flag, F.lit(False))
    bucket = F.shiftright(F.col(draw_col), 64 - bucket_bits)
    tagged = df.withColumn("_bk", bucket)
    counts = tagged.groupBy("_bk").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, 0)
    cut = (counts.withColumn("_cum", F.sum("_c").over(upto))
           .filter(F.col("_cum") >= k).orderBy("_bk").limit(1)
           .select("_bk", (F.lit(k) - (F.col("_cum") - F.col("_c"))).alias("_need")).first())
    if cut is None:
        return df.withColumn(flag, F.lit(True))
    in_cut = (tagged.filter(F.col("_bk") == cut["_bk"])
              .withColumn("_r", F.row_number().over(Window.orderBy(draw_col, tie_col)))
              .filter(F.col("_r") <= cut["_need"]).select(tie_col).withColumn("_in", F.lit(True)))
    return (tagged.join(in_cut, tie_col, "left")
            .withColumn(flag, (F.col("_bk") < F.lit(cut["_bk"])) | F.coalesce(F.col("_in"), F.lit(False)))
            .drop("_bk", "_in"))


def inject_defects(df: DataFrame, seed: int = 42, rates: dict[str, float] | None = None,
                   key: str = "order_id") -> DataFrame:
    """Corrupt exactly round(rate x n) rows per defect, each set chosen by its own
    seeded draw on the row key (so defects may overlap): null customer, price -999,
    zero quantity, lower-case region, product padded with two spaces each side."""
    rates = {**DEFECT_RATES, **(rates or {})}
    n = df.count()
    out = df
    for name, rate in rates.items():
        out = out.withColumn(f"_d_{name}", F.xxhash64(F.lit(seed), F.lit(name), F.col(key)))
        out = mark_smallest(out, f"_d_{name}", key, _count_for(rate, n), f"_is_{name}").drop(f"_d_{name}")
    fixes = {
        "customer_id": F.when(F.col("_is_null_customer"), F.lit(None).cast("string")).otherwise(F.col("customer_id")),
        "unit_price": F.when(F.col("_is_negative_price"), F.lit(-999.0)).otherwise(F.col("unit_price")),
        "quantity": F.when(F.col("_is_zero_quantity"), F.lit(0)).otherwise(F.col("quantity")),
        "region": F.when(F.col("_is_lower_region"), F.lower("region")).otherwise(F.col("region")),
        "product_name": F.when(F.col("_is_padded_product"), F.concat(F.lit("  "), F.col("product_name"), F.lit("  ")))
        .otherwise(F.col("product_name")),
    }
    return out.select(*[fixes.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS])
