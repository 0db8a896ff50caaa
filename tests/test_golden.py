"""Hand-checked cases covering every validity rule and the cleaning edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkmart.operators import clean as C
from sparkmart.operators import marts as M
from sparkmart.operators import quality as Q
from sparkmart.sources import files

# Made-up order lines for this test: each row exercises one rule or edge case.
GOLDEN_CSV = """order_id,order_date,customer_id,product_name,category,region,quantity,unit_price,discount_pct,revenue,payment_mode
E01,2024-01-06,C1,Laptop,Electronics,Chennai,2,500.00,10,900.00,UPI
E02,2024-01-08,C2,"  Phone  ",Electronics," CHENNAI ",1,900.00,0,900.00,COD
E03,2024-01-31,,Mouse,Peripherals,chennai,3,10.00,0,35.00,UPI
E04,2024-02-01,C1,Mouse,Peripherals,Mumbai,1,10.10,5,9.60,UPI
E05,2024-03-03,C1,Tablet,Electronics,Chennai,1,100.00,0,100.01,COD
E06,2024-03-04,C3,Charger,Accessories,Mumbai,1,0.00,0,0.00,UPI
E07,2024-03-05,C3,Mouse,Peripherals,Mumbai,1,20.00,,20.00,UPI
E08,2024-13-45,C4,Mouse,Peripherals,Delhi,1,20.00,0,20.00,UPI
E09,2024-02-29,C2,,Audio,,1,50.00,20,40.00,COD
,2024-01-09,C1,Mouse,Peripherals,Delhi,0,-999,0,0.00,UPI
E11,2024-01-09,C1,Mouse,Peripherals,Delhi,1,,0,0.00,UPI
E12,2024-01-09,C1,Mouse,Peripherals,Delhi,0,-999,0,0.00,UPI
E13,2024-01-09,C1,Mouse,Peripherals,Delhi,two,10.00,0,20.00,UPI
E14,2024-01-09,C1,Mouse,Peripherals,Delhi,0,10.00,0,0.00,UPI
"""

RUN_AT = dt.datetime(2024, 4, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "sales.csv"
    path.write_text(GOLDEN_CSV)
    return files.read_sales_csv(spark, str(path)).cache()


@pytest.fixture(scope="module")
def stg(raw):
    return C.stg_sales(C.clean_sales(Q.accepted(raw), RUN_AT), renormalize=False).cache()


def test_split_reasons_in_rule_order(raw):
    rejected = Q.quarantined(raw).orderBy(F.col("order_id").asc_nulls_first()).collect()
    assert [r[Q.REASON] for r in rejected] == [
        "null_order_id", "null_unit_price", "negative_unit_price", "null_quantity",
        "zero_or_negative_quantity"]
    assert Q.accepted(raw).count() == 9
    assert raw.count() == 14


def test_clean_values(raw):
    clean = {r["order_id"]: r for r in C.clean_sales(Q.accepted(raw), RUN_AT).collect()}
    assert clean["E01"]["revenue_clean"] == 900.0 and clean["E01"]["is_weekend"] is True
    assert clean["E02"]["product_name"] == "Phone" and clean["E02"]["region"] == "Chennai"
    assert clean["E03"]["customer_id"] == "ANONYMOUS"
    assert clean["E03"]["revenue_clean"] == 30.0 and clean["E03"]["revenue_mismatch"] is True
    assert clean["E04"]["revenue_clean"] == 9.6 and clean["E04"]["revenue_mismatch"] is False
    assert clean["E05"]["revenue_mismatch"] is False and clean["E05"]["day_of_week"] == "Sunday"
    assert clean["E07"]["revenue_clean"] is None and clean["E07"]["revenue_mismatch"] is None
    assert clean["E08"]["order_date"] is None and clean["E08"]["is_weekend"] is None
    assert clean["E09"]["order_date"] == dt.date(2024, 2, 29) and clean["E09"]["region"] is None
    assert all(r["processed_at"] == RUN_AT and r["pipeline_version"] == "v1.0" for r in clean.values())


def test_staging_drops_zero_price_and_bad_date(raw, stg):
    assert C.loaded(C.clean_sales(Q.accepted(raw))).count() == 8
    assert sorted(r["order_id"] for r in stg.collect()) == ["E01", "E02", "E03", "E04", "E05", "E07", "E09"]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_region_mart(stg):
    d = dt.date
    got = _rows(M.mart_sales_by_region(stg), M.mart_sales_by_region(stg).columns)
    want = sorted([
        (d(2024, 1, 1), "Chennai", "Electronics", 2, 2, 3, 1800.0, 900.0, 1800.0),
        (d(2024, 1, 1), "Chennai", "Peripherals", 1, 1, 3, 30.0, 30.0, 1830.0),
        (d(2024, 2, 1), None, "Audio", 1, 1, 1, 40.0, 40.0, 40.0),
        (d(2024, 2, 1), "Mumbai", "Peripherals", 1, 1, 1, 9.6, 9.6, 9.6),
        (d(2024, 3, 1), "Chennai", "Electronics", 1, 1, 1, 100.0, 100.0, 1930.0),
        (d(2024, 3, 1), "Mumbai", "Peripherals", 1, 1, 1, None, None, 9.6),
    ], key=repr)
    assert got == want


def test_product_mart(stg):
    mart = M.mart_product_performance(stg)
    got = _rows(mart, mart.columns)
    want = sorted([
        ("Laptop", "Electronics", 1, 2, 900.0, 900.0, 10.0, 1, 1),
        ("Phone", "Electronics", 1, 1, 900.0, 900.0, 0.0, 1, 1),
        ("Tablet", "Electronics", 1, 1, 100.0, 100.0, 0.0, 1, 3),
        (None, "Audio", 1, 1, 40.0, 40.0, 20.0, 1, 1),
        ("Mouse", "Peripherals", 3, 5, 39.6, 19.8, 2.5, 3, 1),
    ], key=repr)
    assert got == want


def test_cohort_mart(stg):
    d = dt.date
    mart = M.mart_customer_cohorts(stg)
    got = _rows(mart, mart.columns)
    want = sorted([
        (d(2024, 1, 1), 0, 2, 1800.0, 900.0),
        (d(2024, 1, 1), 1, 2, 49.6, 24.8),
        (d(2024, 1, 1), 2, 1, 100.0, 100.0),
        (d(2024, 3, 1), 0, 1, None, None),
    ], key=repr)
    assert got == want


def test_strict_read_fails_on_bad_cell(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text(GOLDEN_CSV)
    with pytest.raises(Exception):
        files.read_sales_csv(spark, str(path), strict=True).collect()


def test_swapped_header_binds_by_position(spark, tmp_path):
    # Made-up file whose header swaps two columns; the data follows that header.
    path = tmp_path / "swapped.csv"
    path.write_text("order_id,order_date,customer_id,product_name,category,region,discount_pct,unit_price,"
                    "quantity,revenue,payment_mode\nX1,2024-01-02,C1,Mouse,Peripherals,Delhi,5,10.00,2,19.00,UPI\n")
    row = files.read_sales_csv(spark, str(path)).first()
    assert row["quantity"] == 5 and row["discount_pct"] == 2
    with pytest.raises(Exception):
        files.read_sales_csv(spark, str(path), strict=True).collect()
