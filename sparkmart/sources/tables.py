"""Reading the input tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``). The
readers select only the columns a job needs, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkmart.schemas import RAW_COLUMNS, SALE_ROWS_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of the folder, as stored."""
    return spark.read.parquet(table_path(folder, name))


def sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order lines: the 11 raw columns plus source file, line and landing time."""
    return spark.read.schema(SALE_ROWS_SCHEMA).parquet(table_path(folder, "sale_rows"))


def raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Landed order lines with only the 11 raw columns (read with the fixed schema)."""
    return sale_rows(spark, folder).select(*RAW_COLUMNS)


def lake_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_rows")


def landed_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_objects")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def product_bands(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_bands")
