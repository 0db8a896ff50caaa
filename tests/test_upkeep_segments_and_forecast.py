"""Stored lakes changed in place, customer segments and demand forecasts."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from sparkmart.operators.segments import customer_segments
from sparkmart.plans import reference_sql as R
from sparkmart.plans import reports, upkeep
from sparkmart.sources import files, tables
from tests.compare import assert_same, duckdb_rows
from tests.helpers import RUN_AT, raw_row
from tests.test_storage import _clean


def _files(lake, year, month):
    return sorted(glob.glob(os.path.join(lake, f"year={year}", f"month={month}", "*.parquet")))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, drop", [
    (upkeep.reprocess_old_versions, R.REPROCESS_OLD_VERSIONS_SQL, ("processed_at",)),
    (upkeep.anonymise_inactive_customers, R.ANONYMISE_INACTIVE_CUSTOMERS_SQL, ())])
def test_upkeep_matches_sql(spark, data_root, tmp_path, scale, job, sql, drop):
    folder, lake = os.path.join(data_root, scale), str(tmp_path / "lake")
    files.write_lake(tables.lake_rows(spark, folder), lake)
    assert job(spark, lake)
    assert_same(files.read_lake(spark, lake), folder, sql, drop)
    assert job(spark, lake) == []
    assert_same(files.read_lake(spark, lake), folder, sql, drop)


def test_old_versions_move_to_their_month_and_leave_others_alone(spark, tmp_path):
    lake = str(tmp_path / "lake")
    rows = _clean(spark, [raw_row("old", "2024-01-02", quantity=3), raw_row("undated", "?"), raw_row("new", "2024-01-03"), raw_row("other", "2024-03-01")])
    misplaced = F.col("order_id") == "old"  # made up: an old row filed under May 2023
    files.write_lake(rows.withColumn("year", F.when(misplaced, 2023).otherwise(F.col("year"))).withColumn("month", F.when(misplaced, 5).otherwise(F.col("month")))
                     .withColumn("pipeline_version", F.when(F.col("order_id").isin("old", "undated"), F.lit(None)).otherwise(F.col("pipeline_version")))
                     .withColumn("revenue_clean", F.lit(1.0)), lake)
    before = _files(lake, 2024, 3)
    later = dt.datetime(2024, 8, 1)
    assert set(upkeep.reprocess_old_versions(spark, lake, processed_at=later)) == {(2023, 5), (2024, 1), (None, None)}
    found = {r["order_id"]: r for r in files.read_lake(spark, lake).collect()}
    assert len(found) == 4 and _files(lake, 2024, 3) == before
    assert [found["old"][c] for c in ("year", "month", "revenue_clean", "processed_at", "pipeline_version")] == [2024, 1, 30.0, later, "v1.0"]
    assert [found["new"][c] for c in ("revenue_clean", "processed_at")] == [1.0, RUN_AT]
    assert found["undated"]["year"] is None and found["undated"]["pipeline_version"] == "v1.0"
    assert files.month_slice(spark, lake, 2023, 5).isEmpty()


def test_ids_of_inactive_customers_leave_every_file(spark, tmp_path):
    lake = str(tmp_path / "lake")
    files.write_lake(_clean(spark, [
        raw_row("a", "2022-02-27", "Gone"), raw_row("b", "?", " gone"), raw_row("c", "2022-02-28", "Edge"), raw_row("d", "2022-01-01", "back "),
        raw_row("e", "2024-02-29", "BACK"), raw_row("f", "?", "Undated"), raw_row("g", "2023-01-01", None)]), lake)
    untouched = _files(lake, 2024, 2)
    assert set(upkeep.anonymise_inactive_customers(spark, lake)) == {(2022, 2), (None, None)}
    stored = {r["order_id"]: r["customer_id"] for r in spark.read.parquet(lake).collect()}
    assert stored == {"a": "ANONYMOUS", "b": "ANONYMOUS", "c": "Edge", "d": "back ", "e": "BACK", "f": "Undated", "g": "ANONYMOUS"}
    assert _files(lake, 2024, 2) == untouched


def test_segments_of_tied_missing_and_few_values(spark):
    day = dt.date(2024, 1, 1)
    schema = "customer_id string, last_order_date date, orders bigint, revenue double"
    for amounts in ([None, None, None, 1.0, 1.0, 2.0, 3.0], [5.0], [None] * 3, list(map(float, range(23))), []):
        rows = [(str(i), day + dt.timedelta(i), 1, amount) for i, amount in enumerate(amounts)]
        low = [-1.0 if x is None else x for x in amounts]
        score = lambda values, x: 1 + 5 * sum(v < x for v in values) // len(values)
        want = {str(i): (score(range(len(low)), i), 1, score(low, x)) for i, x in enumerate(low)}
        assert {r[0]: tuple(r)[1:] for r in customer_segments(spark.createDataFrame(rows, schema)).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_are_about_as_good_as_last_year_or_better(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    _, months = duckdb_rows(folder, R.with_stg("SELECT category, CAST(date_trunc('month', order_date) AS DATE), CAST(sum(quantity) AS BIGINT) FROM stg GROUP BY ALL"))
    units = {(category, month): n for category, month, n in months}
    rows = reports.demand_forecast(spark, folder).collect()
    last = max(month for _, month in units)
    known = [r for r in rows if r["month"] <= last]
    assert len(rows) == 2 * len(known) == 6 * len({category for category, _ in units}) == len({(r["category"], r["month"]) for r in rows})
    assert all(r["actual_units"] == units.get((r["category"], r["month"]), 0) for r in known)
    assert all(r["actual_units"] is None for r in rows if r["month"] > last) and all(0 <= r["forecast_units"] < 1e12 for r in rows)
    naive = sum(abs(r["actual_units"] - units.get((r["category"], r["month"].replace(year=r["month"].year - 1)), 0)) for r in known)
    assert sum(abs(r["forecast_units"] - r["actual_units"]) for r in known) <= 1.5 * naive  # the smallest data hold few sales a month
