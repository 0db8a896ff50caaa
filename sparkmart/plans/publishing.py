"""Publishing marts only if their tests pass.

Each run stores new versions of the marts and tests them. A published mart is a view over the
version that passed last; pointing it at a new one is a single step for its readers. A mart whose
tests fail keeps its last good version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions import money, money_double
from sparkmart.operators import checks as K
from sparkmart.operators import clean as C
from sparkmart.plans import warehouse as W

LOADED = "sales_raw"
LOADED_TESTS = ["order_id", "unit_price"]
MART_TESTS = {
    "mart_sales_by_region": ["month", "region", "total_revenue"],
    "mart_product_performance": ["product_name"],
    "mart_customer_cohorts": ["cohort_month"],
}
REVENUE = {"mart_customer_cohorts": "cohort_revenue"}


def publish_checked_marts(spark: SparkSession, loaded: DataFrame, schema: str, versions: str, check: bool = True,
                          stop_on_failure: bool = False) -> DataFrame:
    """Rebuild the marts over the ``loaded`` rows and publish those whose tests pass as views in ``schema``.

    A mart's tests are those on the loaded rows and those on its own columns. New versions are
    tables in the schema ``versions``; earlier ones stay there until they are dropped. Results of all tests
    are added to the table ``test_results`` in ``schema``, whatever they are. With ``stop_on_failure``, failed tests then
    raise an error that names them. ``check=False`` publishes all marts untested, to start with.

    Returns a row for each mart: ``failed_tests``, whether it was ``published``, and the ``rows`` and ``revenue`` that readers see now.
    """
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    stg = C.stg_sales(loaded)
    for mart, build in W.MARTS.items():
        build(stg).write.format("parquet").saveAsTable(f"{versions}.{mart}_{run}")
    tests = {LOADED: (loaded, LOADED_TESTS)} | {mart: (spark.table(f"{versions}.{mart}_{run}"), columns) for mart, columns in MART_TESTS.items()}
    results = K.check_not_null(tests) if check else K.check_not_null(tests).limit(0)
    results.select(F.lit(run).alias("run"), "*").coalesce(1).write.mode("append").format("parquet").saveAsTable(f"{schema}.test_results")
    failed = [(r["table_name"], r["column_name"]) for r in spark.table(f"{schema}.test_results").filter((F.col("run") == run) & ~F.col("passed")).collect()]

    report = None
    for mart in W.MARTS:
        against = [test for test in failed if test[0] in (LOADED, mart)]
        if not against:
            spark.sql(f"CREATE OR REPLACE VIEW {schema}.{mart} AS SELECT * FROM {versions}.{mart}_{run}")
        seen = spark.table(f"{schema}.{mart}") if spark.catalog.tableExists(f"{schema}.{mart}") else spark.table(f"{versions}.{mart}_{run}").limit(0)
        row = seen.agg(F.count(F.lit(1)).alias("rows"), money_double(F.sum(money(REVENUE.get(mart, "total_revenue")))).alias("revenue")).select(
            F.lit(mart).alias("table_name"), F.lit(len(against)).alias("failed_tests"), F.lit(not against).alias("published"), "rows", "revenue")
        report = row if report is None else report.unionByName(row)
    if failed and stop_on_failure:
        raise K.ChecksFailed("nulls in " + ", ".join(f"{table}.{column}" for table, column in sorted(failed)))
    return report
