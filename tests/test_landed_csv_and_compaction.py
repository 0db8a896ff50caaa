"""The stream of landed CSV files, and merging the small files that streams leave."""

import pytest
from pyspark.sql import DataFrame
from sparkmart.sources import files

HEADER = "order_id,order_date,customer_id,product_name,category,region,quantity,unit_price,discount_pct,revenue,payment_mode"


def _line(order_id, quantity=1, price="10.0", date="2024-03-01"):
    return f'{order_id},{date},C1,"Mouse, ""small""",Toys,delhi,{quantity},{price},0,10.0,UPI'


def _land(root, name, lines, end="\n"):
    """Writes a made-up CSV file."""
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(end.join([HEADER, *lines, ""]).encode())


def test_types_inferred_by_the_reader(spark, tmp_path):
    _land(tmp_path, "year=2024/a.csv", [_line("A"), _line("B", 2)])
    kinds = dict(files.read_csv_inferred(spark, str(tmp_path)).dtypes)
    assert (kinds["order_id"], kinds["order_date"], kinds["quantity"], kinds["unit_price"]) == ("string", "date", "int", "double") and "year" not in kinds
