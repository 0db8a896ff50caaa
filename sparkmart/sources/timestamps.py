"""Repairing lakes whose files store timestamps in different units.

Spark can't read timestamps stored in nanoseconds. Which columns of which files are stored so is
read from the files themselves, in parallel, and all of them are rewritten in microseconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.sources.files import checkpointed

MOST_FILES = 1_000_000  # whose marks are sent to every executor, at about 40 bytes a file


def nanosecond_columns(spark: SparkSession, root: str) -> DataFrame:
    """``file_path`` and ``columns``: the nanosecond timestamps of every Parquet file under ``root`` that has any.

    Only the files' footers are read, by the executors, through pyarrow's file systems."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(root)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                system, place = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1) if "://" in path else path)
                with system.open_input_file(unquote(place)) as file:
                    schema = pq.read_schema(file)
                found.append([field.name for field in schema if pa.types.is_timestamp(field.type) and field.type.unit == "ns"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["file_path", "columns"])

    return files.select("_metadata.file_path").mapInArrow(read, "file_path string, columns array<string>").filter("size(columns) > 0")


def repair_timestamps(spark: SparkSession, src: str, dst: str, partitions: tuple[str, ...] = ("year", "month")) -> DataFrame:
    """Rewrite a Parquet dataset to a new path with all timestamps in microseconds; returns the rewritten data.

    Nanoseconds are cut, not rounded. All other values stay as they are, whole numbers too. Files may differ in the
    unit of a column. Where some have nanoseconds, the others must store whole microseconds, not the older 96-bit format."""
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("the repaired dataset goes to a new path, never in place")
    found = checkpointed(nanosecond_columns(spark, src))
    names = sorted(r[0] for r in found.select(F.explode("columns")).distinct().collect())
    setting = "spark.sql.legacy.parquet.nanosAsLong"
    previous = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        schema = spark.read.parquet(src).schema
        stored = T.StructType([T.StructField(f.name, T.LongType() if f.name in names else f.dataType) for f in schema])
        rows = spark.read.schema(stored).parquet(src)
        if names:
            marks = found.select(F.xxhash64("file_path").alias("_file"), F.col("columns").alias("_nanos"))
            marks = F.broadcast(marks) if found.count() <= MOST_FILES else marks
            rows = rows.withColumn("_file", F.xxhash64("_metadata.file_path")).join(marks, "_file", "left")
        micros = lambda name: F.expr(f"timestamp_micros(if(coalesce(array_contains(_nanos, '{name}'), false), `{name}` div 1000, `{name}`))")
        whole = rows.select(*[micros(name).alias(name) if name in names else F.col(name) for name in schema.names])
        whole.write.mode("errorifexists").partitionBy(*partitions).parquet(dst)
    finally:
        spark.conf.set(setting, previous)
    return spark.read.parquet(dst).select(*schema.names)
