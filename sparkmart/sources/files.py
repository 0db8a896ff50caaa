"""Files: landed CSV, the month-partitioned lake, the quarantine store.

Paths are any Hadoop-compatible location. Writers never remove data they did not
write in the same call; replacing a subset of a dataset uses dynamic partition
overwrite, so only the partitions present in the new data are swapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmart.functions import utc_date
from sparkmart.operators.quality import REASON
from sparkmart.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from sparkmart.session import ensure_checkpoint_dir

QUARANTINE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [
    T.StructField(REASON, T.StringType()), T.StructField("batch_id", T.StringType())])


# ---------------------------------------------------------------- landed CSV files

def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types guessed from the data (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, recursiveFileLookup=True)


def read_sales_csv(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Header CSV files bound to the fixed 11-column raw schema, by position.

    Permissive by default: a cell that does not fit its type becomes null. With
    ``strict`` the read fails instead, and the header must name the columns in
    order. Files are found recursively, so landing-date directories do not turn
    into columns; padding spaces in values are kept."""
    reader = (spark.read.schema(RAW_SCHEMA)
              .option("header", True).option("escape", '"')
              .option("recursiveFileLookup", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if strict:
        reader = reader.option("mode", "FAILFAST").option("enforceSchema", False)
    return reader.csv(path)


def land_raw(df: DataFrame, root: str) -> DataFrame:
    """Write raw rows as header CSV under ``root/sales/year=YYYY/month=MM/`` of the UTC
    date of their ``landed_at``, one file per landing date, values verbatim.

    Each landing date goes to its own task (partitioned by date index) and its own folder
    ``day=DD``, so a date is one file; dates share nothing. Landing a date again replaces
    its file. Returns the written files: path and directory of the month."""
    dated = df.withColumn("_day", utc_date("landed_at"))
    days = dated.select("_day").distinct()
    index = days.select("_day", (F.row_number().over(Window.orderBy("_day")) - 1).alias("_i")).persist()
    n_days = index.count()
    if n_days == 0:
        return df.sparkSession.createDataFrame([], "path string, landing_dir string")
    out = (dated.join(F.broadcast(index), "_day")
           .withColumn("year", F.date_format("_day", "yyyy"))
           .withColumn("month", F.date_format("_day", "MM"))
           .repartitionById(n_days, F.col("_i").cast("int"))
           .select(*RAW_COLUMNS, "year", "month", F.date_format("_day", "dd").alias("day")))
    target = f"{root.rstrip('/')}/sales"
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(target))
    index.unpersist()
    return landed_files(df.sparkSession, root)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """CSV files under the landing root, with their directory relative to it."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
             .option("recursiveFileLookup", True).load(root).select("path"))
    return files.select("path", F.regexp_extract("path", r"(sales/year=[0-9]{4}/month=[0-9]{2})/(?:day=[0-9]{2}/)?[^/]+$", 1)
                        .alias("landing_dir"))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read the landing area back with the fixed schema, plus each row's directory.
    A NaN amount reads back as null, like an empty cell."""
    df = read_sales_csv(spark, f"{root.rstrip('/')}/sales")
    cols = [F.when(~F.isnan(c), F.col(c)).alias(c) if c in ("unit_price", "revenue") else F.col(c)
            for c in RAW_COLUMNS]
    landing_dir = F.regexp_extract(F.col("_metadata.file_path"),
                                   r"(sales/year=[0-9]{4}/month=[0-9]{2})/(?:day=[0-9]{2}/)?[^/]+$", 1)
    return df.select(*cols, landing_dir.alias("landing_dir"))


# ---------------------------------------------------------------- the lake

def write_lake(df: DataFrame, path: str) -> None:
    """Replace the whole lake with ``df``, partitioned by year and month (unpadded;
    rows without a date go to the default partition).

    Rows are rebalanced on the partition columns first: each month's rows meet in
    few tasks, and adaptive execution splits a month too large for one task."""
    (df.select(*CLEAN_COLUMNS).hint("rebalance", "year", "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year", "month").parquet(path))


def replace_partitions(rows: DataFrame, path: str, emptied: list[tuple]) -> None:
    """Replace the (year, month) partitions that ``rows`` belong to; all others keep their files.

    The rows may come from the lake itself: they are checkpointed before anything is
    overwritten. Partitions in ``emptied`` that get none of the rows are left without any."""
    staged = checkpointed(rows.hint("rebalance", "year", "month"))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))
    if emptied:
        kept = {tuple(r) for r in staged.select("year", "month").distinct().collect()}
        for part in set(emptied) - kept:
            staged.drop("year", "month").limit(0).write.mode("overwrite").parquet(
                f"{path.rstrip('/')}/{partition_dir(['year', 'month'], part)}")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The lake with ``year`` and ``month`` from its directory names, 19 columns."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def month_slice(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """All lake rows of one month; the filter on partition columns prunes every
    other directory at planning time."""
    lake = read_lake(spark, path)
    return lake.filter((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


# ---------------------------------------------------------------- quarantine store

def write_quarantine(df: DataFrame, path: str, batch_id: str | None = None,
                     fmt: str = "parquet") -> None:
    """Keep rejected rows. Without a batch id the rows are appended; with one, that
    batch's directory is replaced, so a rerun of a batch never doubles it. An empty
    input writes nothing."""
    out = df.select(*RAW_COLUMNS, REASON, F.lit(batch_id).cast("string").alias("batch_id"))
    writer = out.write.partitionBy("batch_id").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if batch_id is None:
        writer.mode("append").save(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def read_quarantine(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Everything kept in the quarantine store: 11 raw columns and the reason."""
    reader = spark.read.schema(QUARANTINE_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path).select(*RAW_COLUMNS, REASON)


# ---------------------------------------------------------------- maintenance

def rewrite_timestamps(spark: SparkSession, src: str, dst: str,
                       nanos_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rewrite a Parquet dataset to a new path with every timestamp stored in
    microseconds, values unchanged; returns the rewritten data.

    ``nanos_columns`` name integer columns holding nanoseconds since the epoch (as
    Spark reads nanosecond timestamps); they become timestamps of value div 1000. Without
    them, a column in nanoseconds is an error; :func:`sparkmart.sources.timestamps.repair_timestamps` finds such columns itself."""
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("the rewrite goes to a new path, never in place")
    previous = spark.conf.get("spark.sql.legacy.parquet.nanosAsLong", "false")
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true" if nanos_columns else "false")
    try:
        df = spark.read.parquet(src)
        cols = [F.expr(f"timestamp_micros(`{c}` div 1000)").alias(c) if c in nanos_columns else F.col(c)
                for c in df.columns]
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        df.select(*cols).write.mode("errorifexists").parquet(dst)
    finally:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", previous)
    return spark.read.parquet(dst)


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def list_data_files(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Data files under ``root`` with sizes (only the listing is read, not content). A
    folder that doesn't exist has none."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(root)
            .select("path", "length", "modificationTime"))


def compact_lake(spark: SparkSession, src: str, dst: str,
                 target_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite a lake into few files per (year, month) near a target size.

    Each partition's current size comes from the file listing, giving it
    ceil(size / target) output files. Rows are hashed to one of their partition's
    files, every output file gets a dense number (offsets from a running sum over
    the small per-partition table), and each number is written by exactly one task.
    Written to ``dst`` (never in place); returns the compacted lake."""
    files = list_data_files(spark, src)
    default = "__HIVE_DEFAULT_PARTITION__"
    sizes = (files
             .select(F.regexp_extract("path", r"year=([^/]+)/", 1).alias("_y"),
                     F.regexp_extract("path", r"month=([^/]+)/", 1).alias("_m"), "length")
             .groupBy("_y", "_m").agg(F.sum("length").alias("_bytes"))
             .select(F.when(F.col("_y") != default, F.col("_y")).try_cast("int").alias("_year"),
                     F.when(F.col("_m") != default, F.col("_m")).try_cast("int").alias("_month"),
                     F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_file_bytes))).cast("int")
                     .alias("_files")))
    before = Window.orderBy(F.col("_year").asc_nulls_first(), F.col("_month").asc_nulls_first())
    plan = sizes.withColumn("_first", F.coalesce(F.sum("_files").over(
        before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int"))
    n_files = int(plan.agg(F.sum("_files")).first()[0] or 1)
    lake = read_lake(spark, src)
    cond = lake["year"].eqNullSafe(plan["_year"]) & lake["month"].eqNullSafe(plan["_month"])
    numbered = (lake.join(plan, cond, "left")
                .withColumn("_file", (F.coalesce(F.col("_first"), F.lit(0))
                                      + F.pmod(F.xxhash64(*CLEAN_COLUMNS), F.coalesce(F.col("_files"), F.lit(1))))
                            .cast("int")))
    (numbered.repartitionById(n_files, "_file").select(*CLEAN_COLUMNS)
     .write.mode("errorifexists").partitionBy("year", "month").parquet(dst))
    return read_lake(spark, dst)


def partition_dir(cols: list[str], values: tuple) -> str:
    """The directory of one partition, as Spark names it (nulls go to the default
    partition)."""
    return "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(cols, values))


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder (survives the
    loss of executors, unlike a local checkpoint)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

