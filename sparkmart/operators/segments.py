"""Customer segments: fifths of all customers by recency, frequency and money."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.sources.files import checkpointed

FIFTHS = 5


def fifth_bounds(values: DataFrame) -> dict[str, list[float | None]]:
    """For each ``measure``, the values at one to four fifths of its ``value``s in ascending order (nulls first).

    Values are exact at any size, without sorting all of them in one task: equal ones are
    counted first, the rest are sorted in ranges, and each range starts from the count of those before it.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = checkpointed(counts.repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("measure", "part").agg(F.sum("n").alias("held"))
              .select("measure", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"),
                      F.sum("held").over(Window.partitionBy("measure")).alias("total")))
    upto = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("start") + F.sum("n").over(upto)
    place = F.expr(f"(fifth * total + {FIFTHS - 1}) div {FIFTHS}")
    bounds = (ranges.join(starts, ["measure", "part"]).withColumn("last", last)
              .select("*", F.explode(F.sequence(F.lit(1), F.lit(FIFTHS - 1))).alias("fifth"))
              .where((place <= F.col("last")) & (place > F.col("last") - F.col("n")))
              .select("measure", "fifth", "value").collect())  # four rows for each measure
    found: dict[str, list[float | None]] = {}
    for row in sorted(bounds, key=lambda row: row["fifth"]):
        found.setdefault(row["measure"], []).append(row["value"])
    return found


def customer_segments(summary: DataFrame) -> DataFrame:
    """Scores each customer of a customer summary from 1 to 5 (best) by last order, orders and revenue.

    A score is 1 plus the number of whole fifths of all customers with a smaller value, so
    equal values share a score. A missing revenue is below every other.
    """
    number = {"recency_score": F.unix_date("last_order_date").cast("double"), "frequency_score": F.col("orders").cast("double"),
              "money_score": F.col("revenue")}
    customers = checkpointed(summary.select("customer_id", *(value.alias(score) for score, value in number.items())))
    bounds = fifth_bounds(customers.select(F.explode(F.array(*(
        F.struct(F.lit(score).alias("measure"), F.col(score).alias("value")) for score in number))).alias("x")).select("x.*"))

    def above(score: str, bound: float | None):
        more = F.col(score).isNotNull() if bound is None else F.coalesce(F.col(score) > bound, F.lit(False))
        return more.cast("int")

    return customers.select("customer_id", *(
        sum((above(score, bound) for bound in bounds.get(score, [])), F.lit(1)).alias(score) for score in number))
