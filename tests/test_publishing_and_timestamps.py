"""Marts that are published only if their tests pass, and lakes with timestamps in mixed units."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkmart.operators.checks import ChecksFailed
from sparkmart.sources import timestamps


def test_timestamps_in_mixed_units_are_repaired(spark, tmp_path):
    # Made-up files: two columns are stored in nanoseconds, each in other files; "n" is a plain whole number.
    micros = [1_700_000_000_123_456, -5, None]
    stamp = lambda unit: pa.array([None if m is None else m * 1000 + (789 if m > 0 else -789) if unit == "ns" else m for m in micros], pa.timestamp(unit, "UTC"))
    for i, (a, b) in enumerate([("us", "ns"), ("ns", "us"), ("us", "us"), ("ns", "ns")]):
        folder = tmp_path / "lake" / f"year={2020 + i}" / "month=1"
        folder.mkdir(parents=True)
        pq.write_table(pa.table({"a": stamp(a), "b": stamp(b), "n": pa.array([1_700_000_000_123_456_789, 2, None])}), folder / "part 0+.parquet")
    columns = {r["file_path"].split("year=")[1][:4]: r["columns"] for r in timestamps.nanosecond_columns(spark, str(tmp_path / "lake")).collect()}
    assert columns == {"2020": ["b"], "2021": ["a"], "2023": ["a", "b"]}
    moment = lambda m: None if m is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m)
    want = sorted((moment(m), moment(m), n, 2020 + i, 1) for i in range(4) for m, n in zip(micros[:2], [1_700_000_000_123_456_789, 2]))
    for src, dst in (("lake", "once"), ("once", "twice")):
        repaired = timestamps.repair_timestamps(spark, str(tmp_path / src), str(tmp_path / dst))
        assert repaired.count() == 12 and sorted(map(tuple, repaired.dropna().collect())) == want
    assert timestamps.nanosecond_columns(spark, str(tmp_path / "once")).count() == 0
    with pytest.raises(ValueError):
        timestamps.repair_timestamps(spark, str(tmp_path / "lake"), str(tmp_path / "lake"))
