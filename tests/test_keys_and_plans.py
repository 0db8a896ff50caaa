"""Surrogate keys, and the shape of the physical plans (pruning, pushdown, no
Python, no needless shuffles)."""

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.operators import analytics, keys
from sparkmart.operators import landing as L
from sparkmart.plans import reports
from sparkmart.plans.sales import cleaned_sales, sales_by_region_mart, staged_sales
from tests.helpers import landed_df, raw_row


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_keys_dense_and_date_ordered(spark, sf001):
    stg = staged_sales(spark, sf001)
    fact = keys.fact_sales(stg, rows_per_bucket=7).cache()
    rows = fact.select("sale_key", "order_date").collect()
    n = stg.count()
    assert sorted(r["sale_key"] for r in rows) == list(range(1, n + 1))
    by_key = [r["order_date"] for r in sorted(rows, key=lambda r: r["sale_key"])]
    assert by_key == sorted(by_key)
    again = keys.fact_sales(stg.repartition(3), rows_per_bucket=7)
    cols = [c for c in fact.columns if c != "processed_at"]
    assert sorted(map(tuple, fact.select(*cols).collect())) == sorted(map(tuple, again.select(*cols).collect()))


def test_cleaning_is_one_narrow_projection(spark, sf001):
    plan = _plan(cleaned_sales(spark, sf001))
    assert "Exchange" not in plan and "Python" not in plan


def test_mart_prunes_columns_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(sales_by_region_mart(spark, sf001))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("payment_mode", "source_file", "landed_at", "line_no"):
        assert unused not in read_schema
    assert "IsNotNull(order_id)" in plan
    assert "Python" not in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    df = analytics.top_customers_by_region(staged_sales(spark, sf001))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_reports_run_without_python_workers(spark, sf001):
    for name in ("customer_summary", "region_category_rollup", "basket_pairs", "late_rows",
                 "file_quality_scorecard", "quarantine_recovered"):
        assert "Python" not in _plan(getattr(reports, name)(spark, sf001)), name


def _landed(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    return landed_df(spark, [(raw_row("A"), "f1", 1, at(2)), (raw_row("A"), "f1", 1, at(2)), (raw_row("B"), "f1", 1, at(3)),
                             (raw_row("C"), "f1", 2, at(3)), (raw_row("D"), "f2", 1, at(2))])


def test_current_rows_are_dealt_out_before_repeats_are_removed(spark):
    current = L.latest_file_versions(_landed(spark))
    assert sorted(r["order_id"] for r in current.collect()) == ["B", "C", "D"]
    assert "REPARTITION_BY_COL" in _plan(current)


def test_repeated_rows_are_counted_after_they_are_dealt_out(spark):
    repeats = L.exact_duplicate_rows(_landed(spark))
    assert [(r["source_file"], r["line_no"], r["copies"]) for r in repeats.collect()] == [("f1", 1, 2)]
    assert "REPARTITION_BY_COL" in _plan(repeats)


def test_reupload_diffs_shuffle_only_files_that_landed_again(spark):
    diffs = L.reupload_diffs(_landed(spark))
    assert [(r["source_file"], r["lines_added"], r["lines_removed"]) for r in diffs.collect()] == [("f1", 1, 0)]
    assert "LeftSemi, BuildRight" in _plan(diffs)


def test_rows_of_copies_delivered_once_stay_where_they_were_read(spark):
    landed = landed_df(spark, [(raw_row(f"O{i}"), f"f{i % 5}", i, dt.datetime(2024, 1, 2)) for i in range(40)]
                       + [(raw_row("R"), "again", 1, dt.datetime(2024, 1, 2))] * 2).repartition(4, "line_no").localCheckpoint()
    before = {r["order_id"]: r["at"] for r in landed.select("order_id", F.spark_partition_id().alias("at")).collect()}
    after = L.latest_file_versions(landed).select("order_id", F.spark_partition_id().alias("at")).collect()
    assert len(after) == 41 and {r["order_id"]: r["at"] for r in after if r["order_id"] != "R"} == {k: v for k, v in before.items() if k != "R"}


def test_few_rows_have_the_same_current_copies(spark):
    landed = _landed(spark)
    assert sorted(L.latest_file_versions(landed, few=True).collect()) == sorted(L.latest_file_versions(landed).collect())


def test_a_task_reads_a_bounded_part_of_a_large_table(spark, tmp_path):
    spark.range(0, 9_000_000, 1, 8).select(F.rand(1)).write.parquet(str(tmp_path / "t"))  # eight files of 9 MB
    assert spark.read.parquet(str(tmp_path / "t")).rdd.getNumPartitions() >= 8
