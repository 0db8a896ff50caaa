"""Basket reports against brute force; approximate reports against exact answers."""

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from sparkmart.operators import approx, baskets
from sparkmart.plans.sales import staged_sales


def _python_baskets(stg):
    by_order = {}
    for r in stg.filter(F.col("product_name").isNotNull()).select("order_id", "product_name").collect():
        by_order.setdefault(r["order_id"], set()).add(r["product_name"])
    return by_order


def test_basket_pairs_brute_force(spark, odd):
    stg = staged_sales(spark, odd)
    want = Counter()
    for items in _python_baskets(stg).values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] += 1
    got = {(r["product_a"], r["product_b"]): r["orders"] for r in baskets.basket_pairs(stg).collect()}
    assert got == dict(want)


def test_frequent_sets_brute_force(spark, sf001):
    stg = staged_sales(spark, sf001)
    found = _python_baskets(stg)
    n = len(found)
    support = 0.004
    threshold = math.ceil(support * n)
    counts = Counter()
    for items in found.values():
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    want = {k: v for k, v in counts.items() if v >= threshold}
    got = {tuple(r["items"]): (r["size"], r["orders"])
           for r in baskets.frequent_product_sets(stg, support).collect()}
    assert got == {k: (len(k), v) for k, v in want.items()}


def test_approximations_within_bounds(spark, sf01):
    stg = staged_sales(spark, sf01).cache()
    exact = {(r["m"], r["region"]): r["n"] for r in stg.groupBy(
        F.trunc("order_date", "month").alias("m"), "region").agg(F.countDistinct("customer_id").alias("n")).collect()}
    for r in approx.approx_distinct_customers(stg).collect():
        n = exact[(r["month"], r["region"])]
        assert abs(r["approx_customers"] - n) <= (1 if n < 20 else 0.05 * n)

    values = {}
    for r in stg.filter(F.col("revenue").isNotNull()).select("category", "revenue").collect():
        values.setdefault(r["category"], []).append(r["revenue"])
    for r in approx.approx_revenue_percentiles(stg).collect():
        vs = sorted(values[r["category"]])
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vs
            assert sum(x <= v for x in vs) / len(vs) >= q - 0.01
            assert sum(x < v for x in vs) / len(vs) <= q + 0.01

    total = stg.count()
    shares = {r["customer_id"]: r["count"] / total for r in stg.groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r["share"] for r in approx.approx_heavy_customers(stg.repartition(6)).collect()}
    for cust, share in shares.items():
        if share >= 0.01:
            assert cust in got and abs(got[cust] - share) <= 0.1 * share
        if share < 0.009:
            assert cust not in got


def test_heavy_hitters_with_tiny_summaries(spark, sf01):
    stg = staged_sales(spark, sf01)
    total = stg.count()
    shares = {r["customer_id"]: r["count"] / total for r in stg.groupBy("customer_id").count().collect()}
    got = {r["customer_id"] for r in approx.approx_heavy_customers(stg.repartition(4), counters=500).collect()}
    heavy = {c for c, s in shares.items() if s >= 0.01}
    assert heavy <= got
