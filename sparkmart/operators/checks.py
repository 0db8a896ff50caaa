"""Audits, profiles and data-quality checks.

Each check is one aggregation pass over its table, and a per-column result comes
from unpivoting the single aggregated row, never from one scan per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions import normalize_region
from sparkmart.operators.quality import accepted, quarantined
from sparkmart.schemas import ANONYMOUS, VARCHAR_WIDTHS


class ChecksFailed(RuntimeError):
    """Raised when a data-quality gate finds violations."""


def _unpivot_one_row(row: DataFrame, fields: list[tuple[Column, ...]], names: list[str]) -> DataFrame:
    """Turn one aggregated row into one row per entry of ``fields``."""
    structs = [F.struct(*[c.alias(n) for c, n in zip(entry, names)]) for entry in fields]
    return row.select(F.inline(F.array(*structs)))


def audit_raw(raw: DataFrame) -> DataFrame:
    """One-row audit of landed rows: totals and the common defects."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(F.col("unit_price") < 0).alias("negative_prices"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantities"),
        F.count_if(F.col("product_name").startswith(" ")).alias("padded_products"))


def audit_clean(clean: DataFrame) -> DataFrame:
    """One-row audit after cleaning: rows, anonymous customers, revenue mismatches."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("customer_id") == F.lit(ANONYMOUS)).alias("anonymous_customers"),
        F.count_if(F.col("revenue_mismatch")).alias("revenue_mismatches"))


def value_counts(df: DataFrame, col: str = "region") -> DataFrame:
    """Rows per non-null value, most frequent first."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("rows").desc()))


def region_spelling_variants(raw: DataFrame) -> DataFrame:
    """Every raw region spelling with its cleaned value and row count."""
    return (raw.filter(F.col("region").isNotNull())
            .groupBy(F.col("region").alias("raw_region"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_region", normalize_region("raw_region").alias("cleaned"), "rows"))


def profile(df: DataFrame) -> DataFrame:
    """Row count plus the position, name and type of every column, in table order."""
    fields = [(F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col("_rows"))
              for i, f in enumerate(df.schema.fields)]
    counted = df.agg(F.count(F.lit(1)).alias("_rows"))
    return _unpivot_one_row(counted, fields, ["position", "column_name", "data_type", "rows"])


def preview(df: DataFrame, cols: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``cols`` under ascending order of those columns (nulls
    last), numbered from 1. Planned as a top-k, so only ``n`` rows per task move."""
    order = [F.col(c).asc_nulls_last() for c in cols]
    top = df.select(*cols).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def varchar_width_violations(df: DataFrame, widths: dict[str, int] | None = None) -> DataFrame:
    """Columns holding values longer than the warehouse width, with how many rows are
    too long and the longest length (in characters)."""
    widths = widths or VARCHAR_WIDTHS
    aggs = []
    for col, width in widths.items():
        n = F.char_length(F.col(col))
        aggs += [F.count_if(n > width).alias(f"{col}__over"), F.max(n).alias(f"{col}__max")]
    row = df.agg(*aggs)
    fields = [(F.lit(c), F.lit(w).cast("int"), F.col(f"{c}__over"), F.col(f"{c}__max").cast("int"))
              for c, w in widths.items()]
    out = _unpivot_one_row(row, fields, ["column_name", "width", "rows_over", "max_length"])
    return out.filter(F.col("rows_over") > 0)


def null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One row per column: how many rows hold null there, and whether that is none."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    fields = [(F.lit(table), F.lit(c), F.col(c), F.col(c) == 0) for c in cols]
    return _unpivot_one_row(row, fields, ["table_name", "column_name", "null_rows", "passed"])


def check_not_null(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Run the declared not-null tests; one result row per (table, column)."""
    results = [null_counts(df, name, cols) for name, (df, cols) in tables.items()]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def primary_key_report(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Null and repeated keys of a table whose storage does not enforce them.

    One grouping by the key columns (nulls form their own groups) answers both:
    rows in groups with a null key part, and non-null keys on more than one row."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return groups.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_key_rows"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("repeated_keys")).select(
        F.lit(table).alias("table_name"), "null_key_rows", "repeated_keys",
        ((F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)).alias("passed"))


def raise_on_failures(results: DataFrame, passed_col: str = "passed") -> DataFrame:
    """Stop a run when any check row did not pass; returns the results otherwise."""
    failed = results.filter(~F.col(passed_col)).count()
    if failed:
        raise ChecksFailed(f"{failed} data-quality check(s) failed")
    return results


def _money_total(df: DataFrame, col: str, check: str, side: str) -> DataFrame:
    """One partial row of a check: the exact sum of a money column on one side
    (0 when empty) and, for the actual side, how many values it adds up."""
    from sparkmart.functions import money
    total = F.coalesce(F.sum(money(col)), F.lit(0).cast("decimal(30,2)"))
    zero = F.lit(0).cast("decimal(30,2)")
    return df.agg(F.lit(check).alias("check_name"),
                  (total if side == "e" else zero).alias("e"),
                  (total if side == "a" else zero).alias("a"),
                  (F.count(money(col)) if side == "a" else F.lit(0).cast("bigint")).alias("g"))


def _row_total(df: DataFrame, side: str) -> DataFrame:
    """One partial row of the check that every landed row is either accepted or quarantined."""
    count, zero = F.count(F.lit(1)).cast("decimal(30,2)"), F.lit(0).cast("decimal(30,2)")
    return df.agg(F.lit("split").alias("check_name"), (count if side == "e" else zero).alias("e"),
                  (count if side == "a" else zero).alias("a"), F.lit(0).cast("bigint").alias("g"))


def mart_reconciliation(raw: DataFrame, stg: DataFrame) -> DataFrame:
    """Check that staging and the marts agree on counts and revenue.

    Each check compares an expected and an actual exact sum; a check passes when they
    differ by at most one cent per rounded value summed into ``actual``. Every side is
    one aggregation; the sides are stacked and summed per check."""
    from sparkmart.operators import marts as M

    region_mart = M.mart_sales_by_region(stg)
    product_mart = M.mart_product_performance(stg)
    cohort_mart = M.mart_customer_cohorts(stg)
    last_key = F.struct("month", F.col("category").isNotNull(), "category")
    region_last = region_mart.groupBy("region").agg(
        F.max_by("cumulative_revenue", last_key).alias("last_cumulative"))
    known = stg.filter(F.col("customer_id") != "ANONYMOUS")

    parts = [
        _row_total(raw, "e"), _row_total(accepted(raw), "a"), _row_total(quarantined(raw), "a"),
        _money_total(stg, "revenue", "region_mart", "e"),
        _money_total(region_mart, "total_revenue", "region_mart", "a"),
        _money_total(stg, "revenue", "product_mart", "e"),
        _money_total(product_mart, "total_revenue", "product_mart", "a"),
        _money_total(known, "revenue", "cohort_mart", "e"),
        _money_total(cohort_mart, "cohort_revenue", "cohort_mart", "a"),
        _money_total(region_mart, "total_revenue", "running_total", "e"),
        _money_total(region_last, "last_cumulative", "running_total", "a"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    sums = stacked.groupBy("check_name").agg(F.round(F.sum("e"), 2).alias("e"), F.round(F.sum("a"), 2).alias("a"),
                                             F.sum("g").alias("g"))
    return sums.select(
        "check_name", F.col("e").cast("double").alias("expected"), F.col("a").cast("double").alias("actual"),
        (F.abs(F.col("e") - F.col("a")) <= F.col("g") * F.lit("0.01").cast("decimal(3,2)")).alias("passed"))
