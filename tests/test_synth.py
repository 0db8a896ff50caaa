"""Generated sales and injected defects: exact shares, same rows at any partitioning."""


from pyspark.sql import functions as F

from sparkmart.operators import synth
from sparkmart.sources import tables


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_generate_is_partition_independent(spark, sf001):
    bands = tables.product_bands(spark, sf001)
    a = synth.generate_sales(spark, bands, n=300, num_partitions=1)
    b = synth.generate_sales(spark, bands, n=300, num_partitions=7)
    assert _sorted(a) == _sorted(b)
    checked = a.join(bands, ["product_name", "category"]).agg(
        F.count_if((F.col("unit_price") < F.col("min_price")) | (F.col("unit_price") > F.col("max_price"))),
        F.countDistinct("order_id"), F.min("quantity"), F.max("quantity"),
        F.count_if(F.abs(F.col("unit_price") * 100 - F.round(F.col("unit_price") * 100)) > 1e-6)).first()
    assert tuple(checked) == (0, 300, 1, 5, 0)
    assert a.filter(F.col("order_id") == "ORD-00001").count() == 1
    assert all(v is not None for r in a.collect() for v in r)


def test_order_ids_widen_past_five_digits(spark, sf001):
    rows = synth.generate_sales(spark, tables.product_bands(spark, sf001), n=100_001)
    assert rows.filter(F.col("order_id") == "ORD-100001").count() == 1
    assert rows.filter(F.col("order_id") == "ORD-000001").count() == 1


def test_defects_hit_exact_shares(spark, sf001):
    clean = synth.generate_sales(spark, tables.product_bands(spark, sf001), n=1500)
    dirty = synth.inject_defects(clean)
    counts = dirty.agg(F.count_if(F.col("customer_id").isNull()), F.count_if(F.col("unit_price") == -999),
                       F.count_if(F.col("quantity") == 0), F.count_if(F.col("product_name").startswith("  ")),
                       F.count_if(F.col("region") != F.initcap("region"))).first()
    assert tuple(counts) == (45, 15, 15, 45, 75)
    again = synth.inject_defects(clean.repartition(5))
    assert _sorted(dirty) == _sorted(again)
    assert dirty.select("order_id").subtract(clean.select("order_id")).count() == 0


def test_mark_smallest_is_exact_when_buckets_collide(spark):
    df = spark.range(1000).withColumn("d", F.xxhash64("id")).withColumn("k", F.col("id").cast("string"))
    marked = synth.mark_smallest(df, "d", "k", 37, "hit", bucket_bits=2)
    want = {r["k"] for r in df.orderBy("d", "k").limit(37).collect()}
    assert {r["k"] for r in marked.filter("hit").collect()} == want
