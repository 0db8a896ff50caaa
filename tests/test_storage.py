"""Lake, quarantine and warehouse loads: replacement rules and round trips."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkmart.operators import clean as C
from sparkmart.sources import files
from tests.helpers import RUN_AT, landed_df, raw_df, raw_row


def _clean(spark, rows):
    return C.clean_sales(raw_df(spark, rows), RUN_AT)


def _ids(df):
    return sorted(r["order_id"] for r in df.select("order_id").collect())


def test_lake_roundtrip_and_default_partition(spark, tmp_path):
    path = str(tmp_path / "lake")
    files.write_lake(_clean(spark, [raw_row("A", "2024-03-05"), raw_row("B", "bad")]), path)
    back = {r["order_id"]: r for r in files.read_lake(spark, path).collect()}
    assert (back["A"]["year"], back["A"]["month"]) == (2024, 3)
    assert back["B"]["year"] is None and back["B"]["order_date"] is None
    assert os.path.isdir(os.path.join(path, "year=2024", "month=3"))
    sliced = files.month_slice(spark, path, 2024, 3)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and _ids(sliced) == ["A"]


def test_quarantine_batches_replace_and_append(spark, tmp_path):
    path = str(tmp_path / "q")
    rows = raw_df(spark, [raw_row("Q1", quantity=0)]).withColumn("quarantine_reason", F.lit("x"))
    files.write_quarantine(rows, path, batch_id="b1")
    files.write_quarantine(rows, path, batch_id="b1")
    assert files.read_quarantine(spark, path).count() == 1
    files.write_quarantine(rows, path)
    files.write_quarantine(rows, path)
    assert files.read_quarantine(spark, path).count() == 3
    files.write_quarantine(rows.limit(0), path, batch_id="b2")
    assert files.read_quarantine(spark, path).count() == 3


def test_land_raw_one_file_per_landing_date(spark, tmp_path):
    # Made-up landed rows: two landing dates in one month, one in the next.
    t = dt.datetime
    rows = landed_df(spark, [
        (raw_row("A", product="  Pad  "), "sales/f1.csv", 1, t(2024, 6, 1, 5)),
        (raw_row("B", customer_id=""), "sales/f1.csv", 2, t(2024, 6, 1, 5)),
        (raw_row("C", price=float("nan")), "sales/f2.csv", 1, t(2024, 6, 2, 23)),
        (raw_row("D"), "sales/f3.csv", 1, t(2024, 7, 1, 0)),
    ])
    written = files.land_raw(rows, str(tmp_path / "landing"))
    dirs = sorted(r["landing_dir"] for r in written.collect())
    assert dirs == ["sales/year=2024/month=06", "sales/year=2024/month=06", "sales/year=2024/month=07"]
    back = {r["order_id"]: r for r in files.read_landed(spark, str(tmp_path / "landing")).collect()}
    assert back["A"]["product_name"] == "  Pad  "
    assert back["B"]["customer_id"] is None and back["C"]["unit_price"] is None
    assert back["D"]["landing_dir"] == "sales/year=2024/month=07"


def test_timestamp_rewrite_from_nanoseconds(spark, tmp_path):
    src = tmp_path / "nanos"
    src.mkdir()
    ns = [1_700_000_000_123_456_789, -1_999]
    table = pa.table({"id": [1, 2], "ts": pa.array(ns, type=pa.timestamp("ns", tz="UTC"))})
    pq.write_table(table, str(src / "part-0.parquet"))
    out = files.rewrite_timestamps(spark, str(src), str(tmp_path / "micros"), nanos_columns=("ts",))
    got = {r["id"]: r["ts"] for r in out.collect()}
    assert got[1] == dt.datetime(2023, 11, 14, 22, 13, 20, 123456)
    assert got[2] == dt.datetime(1970, 1, 1) - dt.timedelta(microseconds=1)
    kinds = pq.read_schema(next((tmp_path / "micros").glob("*.parquet"))).field("ts").type
    assert kinds == pa.timestamp("us", tz="UTC")
    with pytest.raises(ValueError):
        files.rewrite_timestamps(spark, str(src), str(src))


def test_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    src = str(tmp_path / "small")
    rows = [raw_row(f"O{i}", f"2024-0{1 + i % 2}-1{i % 9}") for i in range(200)]
    _clean(spark, rows).repartition(20).write.partitionBy("year", "month").parquet(src)
    before = files.list_data_files(spark, src).count()
    out = files.compact_lake(spark, src, str(tmp_path / "big"), target_file_bytes=1 << 30)
    after = files.list_data_files(spark, str(tmp_path / "big")).count()
    assert after == 2 and before > after
    assert sorted(map(tuple, out.drop("processed_at").collect())) == \
        sorted(map(tuple, files.read_lake(spark, src).drop("processed_at").collect()))


def _stamps(root):
    out = {}
    for dirpath, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(dirpath, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_landing_a_date_again_replaces_its_file(spark, tmp_path):
    rows = [(raw_row("A"), "sales/f1.csv", 1, dt.datetime(2024, 6, 1, 5)), (raw_row("B"), "sales/f2.csv", 1, dt.datetime(2024, 6, 2, 5))]
    for _ in range(2):
        assert files.land_raw(landed_df(spark, rows), str(tmp_path)).count() == 2
    files.land_raw(landed_df(spark, [(raw_row("C"), *rows[0][1:])]), str(tmp_path))
    assert _ids(files.read_landed(spark, str(tmp_path))) == ["B", "C"]
    assert {r["landing_dir"] for r in files.read_landed(spark, str(tmp_path)).collect()} == {"sales/year=2024/month=06"}


def test_a_missing_folder_has_no_files(spark, tmp_path):
    assert files.list_data_files(spark, str(tmp_path / "none")).count() == 0


def test_unnamed_nanosecond_columns_are_not_turned_into_numbers(spark, tmp_path):
    (tmp_path / "src").mkdir()
    pq.write_table(pa.table({"ts": pa.array([1], pa.timestamp("ns", "UTC"))}), tmp_path / "src" / "a.parquet")
    with pytest.raises(Exception):
        files.rewrite_timestamps(spark, str(tmp_path / "src"), str(tmp_path / "dst"))


def test_rows_that_no_rule_covers_break_the_reconciliation(spark, monkeypatch):
    from sparkmart.operators import checks
    raw = raw_df(spark, [raw_row("A"), raw_row("B", quantity=0)])
    split = lambda: {r["check_name"]: r["passed"] for r in checks.mart_reconciliation(raw, C.stg_sales(C.clean_sales(raw))).collect()}["split"]
    assert split()
    monkeypatch.setattr(checks, "quarantined", lambda df: df.limit(0))
    assert not split()
