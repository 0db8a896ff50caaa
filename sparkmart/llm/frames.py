"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sparkmart.session import ensure_checkpoint_dir, scratch_path

ROWS = 500
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SIEVE_BITS, SLICES = 26, (0, 15, 30)  # 8 MB, whatever the number of names


def stored(frame: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder, so that lost executors recompute nothing before it."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def removable(frame: DataFrame) -> tuple[DataFrame, Callable[[], bool]]:
    """Like :func:`saved`, with a function that removes the files as soon as nothing reads them any more."""
    spark, path = frame.sparkSession, scratch_path(frame.sparkSession, "rows")
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.deleteOnExit(place)
    return spark.read.schema(frame.schema).parquet(path), lambda: system.delete(place, True)


def saved(frame: DataFrame) -> DataFrame:
    """Like :func:`stored`, for large tables: as compressed Parquet files, which are removed when the application ends.

    What was shuffled for them isn't needed after that and is removed at once."""
    return removable(frame)[0]


def by_batch(frame: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType, rows: int = ROWS) -> DataFrame:
    """Applies ``work`` to the rows, at most ``rows`` at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                yield work(batch.slice(at, rows))

    return frame.mapInArrow(run, schema)


def sieve(names: DataFrame) -> np.ndarray:
    """A Bloom filter of a column of 64-bit hashes, of a fixed size: where :func:`passes` is false, the hash isn't there."""
    place = [F.shiftrightunsigned(names[0], at).bitwiseAND(F.lit(2**SIEVE_BITS - 1)).cast("int") for at in SLICES]
    words = (names.select(F.explode(F.array(*place)).alias("place")).groupBy(F.shiftright("place", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1, place & 31)")).alias("bits")).toArrow())
    found = np.zeros(2 ** (SIEVE_BITS - 5), np.int32)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint8)


def passes(found: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in a :func:`sieve`."""
    kept = np.ones(len(names), bool)
    for at in SLICES:
        place = (names >> np.uint64(at)) & np.uint64(2**SIEVE_BITS - 1)
        kept &= found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
    return kept


def join_by_key(wide: DataFrame, narrow: DataFrame, key: str, other: str, how: str = "inner", most: int = 1_000_000) -> DataFrame:
    """Joins wide rows with a stored table of ids and small values, where ``key`` equals ``other``.

    A table of at most ``most`` rows and list elements is broadcast, so that the wide rows stay where
    they are; a larger one is joined by shuffling both.
    """
    lists = [F.coalesce(F.size(field.name), F.lit(0)) for field in narrow.schema if isinstance(field.dataType, ArrayType)]
    small = (narrow.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0) <= most
    return wide.join(narrow.hint("broadcast") if small else narrow, wide[key] == narrow[other], how)
