"""Reports over the landing area: file copies, repeats, lateness and file quality.

A landed file may arrive more than once: an upload announced twice gives identical
rows, and a re-upload of the same key lands later with corrected content. These
operators pick the current copy of each file and describe what arrived. Per-file
facts are aggregated first (one small row per file) and joined back, rather than
windowed over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions import month_start, utc_date, valid_order_date
from sparkmart.operators import quality as Q
from sparkmart.operators.clean import clean_sales
from sparkmart.schemas import LANDING_COLUMNS, RAW_COLUMNS

SALE_ROW_COLUMNS = RAW_COLUMNS + LANDING_COLUMNS


def latest_copies(sale_rows: DataFrame) -> DataFrame:
    """Each source file's latest landing time (one small row per file)."""
    return sale_rows.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def replaced_copies(sale_rows: DataFrame) -> DataFrame:
    """The copies of files that a later one replaced, each with the next copy's landing time, ``next_landed_at``."""
    copies = sale_rows.select("source_file", "landed_at").dropna().distinct()
    following = F.lead("landed_at").over(Window.partitionBy("source_file").orderBy("landed_at"))
    return copies.withColumn("next_landed_at", following).filter(F.col("next_landed_at").isNotNull())


def _each_line_once(rows: DataFrame) -> DataFrame:
    """One row per (source_file, landed_at, line_no), dealt out by line, so that a very large file's rows are split over tasks.

    Rows are dealt out before repeats are looked for: few lines repeat, so sorting all rows where they are read would only fill disks."""
    line = ["source_file", "landed_at", "line_no"]
    return rows.repartition(*line).dropDuplicates(line).select(*SALE_ROW_COLUMNS)


def current_copies(sale_rows: DataFrame) -> DataFrame:
    """All rows of each file's latest copy. Replaced copies are few and go by a broadcast."""
    old = F.broadcast(replaced_copies(sale_rows).select("source_file", "landed_at"))
    return (sale_rows.filter(F.col("source_file").isNotNull() & F.col("landed_at").isNotNull())
            .join(old, ["source_file", "landed_at"], "left_anti"))


def latest_file_versions(sale_rows: DataFrame, few: bool = False) -> DataFrame:
    """The current landing: each file's latest copy only, a repeated delivery of a
    line counted once. One row per (source_file, line_no) of the latest copy.

    Few copies are delivered again. A hash of each row's copy and its line number tell which ones may be, so
    that only their rows are shuffled whole; equal hashes of two copies only make both of them take part.
    With ``few`` rows, as in a micro-batch, all are shuffled, which takes fewer steps."""
    rows = current_copies(sale_rows)
    if few:
        return _each_line_once(rows)
    copy = F.xxhash64("source_file", "landed_at")
    again = F.broadcast(sale_rows.select(copy.alias("_copy"), "line_no").repartition("_copy", "line_no")
                        .groupBy("_copy", "line_no").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_copy").distinct())
    return (rows.join(again, copy == F.col("_copy"), "left_anti").select(*SALE_ROW_COLUMNS)
            .unionByName(_each_line_once(rows.join(again, copy == F.col("_copy"), "left_semi"))))


def exact_duplicate_rows(sale_rows: DataFrame) -> DataFrame:
    """Row values occurring more than once (all columns equal, null matching null and
    NaN matching NaN), identified by their file, landing time and line."""
    return (sale_rows.repartition("source_file", "landed_at", "line_no").groupBy(*SALE_ROW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("source_file", "landed_at", "line_no", "copies"))


def duplicate_order_ids(sale_rows: DataFrame) -> DataFrame:
    """Order ids on more than one raw row, with the files, dates and customers they span."""
    return (sale_rows.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("source_file").alias("files"),
                 F.countDistinct("order_date").alias("order_dates"),
                 F.countDistinct("customer_id").alias("customers"))
            .filter(F.col("rows") >= 2))


def landing_month(col: str = "landed_at"):
    """First day of the UTC month of a landing time."""
    return month_start(utc_date(col))


def late_rows(sale_rows: DataFrame) -> DataFrame:
    """Rows landing in a later month than their business date, per landing month and
    order month."""
    d = F.try_to_date(F.col("order_date"), "yyyy-MM-dd")
    dated = (sale_rows.filter(valid_order_date("order_date"))
             .select(landing_month().alias("landing_month"), month_start(d).alias("order_month"),
                     "source_file"))
    return (dated.filter(F.col("order_month") < F.col("landing_month"))
            .groupBy("landing_month", "order_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")))


def quarantine_summary(sale_rows: DataFrame) -> DataFrame:
    """Quarantined rows per landing month and reason, with the files they came from."""
    return (Q.quarantined(sale_rows)
            .groupBy(landing_month().alias("landing_month"), Q.REASON)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")))


def file_quality_scorecard(sale_rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Per landed file copy: rows, quarantined and accepted rows, invalid dates among
    accepted rows and revenue mismatches. Header-only copies get zeros."""
    reason = Q.quarantine_reason()
    clean = clean_sales(sale_rows.withColumn("_ok", reason.isNull()),
                        keep=["_ok", "source_file", "landed_at"])
    per_copy = (clean.groupBy("source_file", "landed_at")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(~F.col("_ok")).alias("quarantined"),
                     F.count_if(F.col("_ok")).alias("accepted"),
                     F.count_if(F.col("_ok") & F.col("order_date").isNull()).alias("invalid_dates"),
                     F.count_if(F.col("_ok") & F.col("revenue_mismatch")).alias("mismatches"))
                .withColumnRenamed("source_file", "object_key"))
    copies = objects.select("object_key", "landed_at").distinct()
    counts = ["rows", "quarantined", "accepted", "invalid_dates", "mismatches"]
    return (copies.join(per_copy, ["object_key", "landed_at"], "left")
            .select("object_key", "landed_at",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


FILE_NAME_PATTERN = r"sales_([0-9]{8})_([^/]+)\.csv$"


def feed_freshness(objects: DataFrame) -> DataFrame:
    """Per landing feed: files, latest landing, latest business day and worst delay
    (days from a file's business day to the UTC date of its first landing)."""
    per_file = (objects
                .select("object_key", "landed_at",
                        F.regexp_extract("object_key", FILE_NAME_PATTERN, 2).alias("feed"),
                        F.try_to_date(F.regexp_extract("object_key", FILE_NAME_PATTERN, 1),
                                      "yyyyMMdd").alias("business_date"))
                .groupBy("feed", "object_key", "business_date")
                .agg(F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")))
    return (per_file.groupBy("feed")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.max("_last").alias("last_landed_at"),
                 F.max("business_date").alias("last_business_date"),
                 F.max(F.datediff(utc_date("_first"), F.col("business_date"))).cast("int")
                 .alias("max_delay_days")))


def file_inventory(objects: DataFrame) -> DataFrame:
    """One row per landed object: year and month from its path, size and landing
    time of its latest copy, and how many distinct copies landed."""
    latest = F.max_by(F.struct("size_bytes", "landed_at"), "landed_at")
    return (objects.groupBy("object_key")
            .agg(latest.alias("_l"), F.countDistinct("landed_at").alias("copies"))
            .select("object_key",
                    F.regexp_extract("object_key", r"(?:^|/)year=([0-9]+)(?:/|$)", 1).try_cast("int").alias("year"),
                    F.regexp_extract("object_key", r"(?:^|/)month=([0-9]+)(?:/|$)", 1).try_cast("int").alias("month"),
                    F.col("_l.size_bytes").alias("size_bytes"), F.col("_l.landed_at").alias("landed_at"),
                    "copies"))


def quarantine_recovered(sale_rows: DataFrame) -> DataFrame:
    """Lines quarantined in an earlier copy of a file and accepted in its latest copy,
    with the reason from the most recent such earlier copy."""
    tagged = Q.tag_reasons(sale_rows.select("source_file", "line_no", "landed_at", *RAW_COLUMNS))
    latest = latest_copies(sale_rows).withColumnRenamed("landed_at", "_latest")
    t = tagged.join(latest, "source_file", "inner")
    now_ok = (t.filter((F.col("landed_at") == F.col("_latest")) & F.col(Q.REASON).isNull())
              .select("source_file", "line_no", F.col("_latest").alias("recovered_at")).distinct())
    before = (t.filter((F.col("landed_at") < F.col("_latest")) & F.col(Q.REASON).isNotNull())
              .groupBy("source_file", "line_no")
              .agg(F.max_by(Q.REASON, "landed_at").alias("reason")))
    return now_ok.join(before, ["source_file", "line_no"], "inner").select(
        "source_file", "line_no", "reason", "recovered_at")


def lake_dedupe(lake: DataFrame) -> DataFrame:
    """Lake rows equal in everything but ``processed_at`` collapse to one, keeping the
    most recent load time."""
    keys = [c for c in lake.columns if c != "processed_at"]
    return (lake.groupBy(*keys).agg(F.max("processed_at").alias("processed_at"))
            .select(*lake.columns))


def reupload_diffs(sale_rows: DataFrame) -> DataFrame:
    """What each re-upload changed: per copy of a file that replaced an earlier copy,
    lines added, removed and changed against the copy just before it, and the exact
    recomputed revenue of accepted lines before and after.

    Only files that landed more than once take part; their line contents are
    matched on (file, line) by a full outer join of each copy with its predecessor."""
    from sparkmart.functions import money, net_revenue

    pairs = replaced_copies(sale_rows).select("source_file", F.col("next_landed_at").alias("landed_at"),
                                              F.col("landed_at").alias("previous_landed_at"))
    compared = pairs.select("source_file", F.explode(F.array("landed_at", "previous_landed_at")).alias("landed_at")).distinct()
    lines = (sale_rows.join(F.broadcast(compared), ["source_file", "landed_at"], "left_semi")
             .dropDuplicates(["source_file", "landed_at", "line_no"]))
    ok = Q.quarantine_reason().isNull()
    value = F.when(ok, net_revenue("quantity", "unit_price", "discount_pct"))
    content = F.struct(*RAW_COLUMNS)
    tagged = lines.select("source_file", "landed_at", "line_no", content.alias("_row"), value.alias("_rev"))
    new = (tagged.join(pairs, ["source_file", "landed_at"], "inner")
           .select("source_file", "landed_at", "previous_landed_at", "line_no",
                   F.col("_row").alias("_new"), F.col("_rev").alias("_new_rev")))
    old = (tagged.join(pairs.select("source_file", F.col("landed_at").alias("_next"),
                                    F.col("previous_landed_at").alias("landed_at")),
                       ["source_file", "landed_at"], "inner")
           .select("source_file", F.col("_next").alias("landed_at"),
                   F.col("landed_at").alias("previous_landed_at"), "line_no",
                   F.col("_row").alias("_old"), F.col("_rev").alias("_old_rev")))
    both = new.join(old, ["source_file", "landed_at", "previous_landed_at", "line_no"], "full_outer")
    return (both.groupBy("source_file", "landed_at", "previous_landed_at")
            .agg(F.count_if(F.col("_old").isNull()).alias("lines_added"),
                 F.count_if(F.col("_new").isNull()).alias("lines_removed"),
                 F.count_if(F.col("_new").isNotNull() & F.col("_old").isNotNull()
                            & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("lines_changed"),
                 F.sum(money(F.col("_old_rev"))).cast("double").alias("revenue_before"),
                 F.sum(money(F.col("_new_rev"))).cast("double").alias("revenue_after")))


def late_revenue_by_month(sale_rows: DataFrame) -> DataFrame:
    """How much of each business month's staged revenue landed after that month:
    rows and exact revenue landing in the month itself or earlier, landing later,
    and the late share of revenue. Read over the current landing (latest copies)."""
    from sparkmart.functions import exact_mean, money, money_double

    current = latest_file_versions(sale_rows)
    clean = clean_sales(Q.accepted(current), keep=["landed_at"])
    staged = (clean.filter(F.col("order_date").isNotNull() & (F.col("unit_price") > 0) & (F.col("quantity") > 0))
              .select(month_start("order_date").alias("order_month"),
                      landing_month().alias("_landing_month"), F.col("revenue_clean").alias("revenue")))
    late = F.col("_landing_month") > F.col("order_month")
    rev = money("revenue")
    return (staged.groupBy("order_month")
            .agg(F.count_if(~late).alias("rows_on_time"), F.count_if(late).alias("rows_late"),
                 F.sum(F.when(~late, rev)).alias("_on"), F.sum(F.when(late, rev)).alias("_late"))
            .select("order_month", "rows_on_time", "rows_late",
                    money_double(F.coalesce("_on", F.lit(0).cast("decimal(30,2)"))).alias("revenue_on_time"),
                    money_double(F.coalesce("_late", F.lit(0).cast("decimal(30,2)"))).alias("revenue_late"),
                    exact_mean(F.coalesce("_late", F.lit(0).cast("decimal(30,2)")),
                               F.coalesce("_on", F.lit(0).cast("decimal(30,2)"))
                               + F.coalesce("_late", F.lit(0).cast("decimal(30,2)")), places=4)
                    .alias("late_share")))


def feed_stall_alerts(objects: DataFrame, factor: int = 3) -> DataFrame:
    """Feeds that have gone quiet: per feed, files, the first landing of its newest
    file, the mean gap between new files, the silence since then (to the latest
    landing of any feed), and ``stalled`` when the silence exceeds ``factor`` mean
    gaps. Times are exact (whole microseconds); hours are rounded half-up to 2 places.

    Only aggregations: the mean gap is the span of a feed's first landings over the
    number of gaps, so no feed's files are ever gathered in one task."""
    from sparkmart.functions import ratio_half_up

    per_file = (objects.select(F.regexp_extract("object_key", FILE_NAME_PATTERN, 2).alias("feed"),
                               "object_key", "landed_at")
                .groupBy("feed", "object_key").agg(F.min("landed_at").alias("_first"),
                                                   F.max("landed_at").alias("_last")))
    per_feed = (per_file.groupBy("feed")
                .agg(F.count(F.lit(1)).alias("files"),
                     F.unix_micros(F.min("_first")).alias("_start"),
                     F.max("_first").alias("last_new_file_at"),
                     F.max("_last").alias("_feed_last")))
    # One row per feed, so the latest landing over all feeds is a window over few rows.
    as_of = F.unix_micros(F.max("_feed_last").over(Window.partitionBy()))
    last = F.unix_micros(F.col("last_new_file_at"))
    span = last - F.col("_start")
    gaps = F.col("files") - 1
    silence = as_of - last
    hour = F.lit(3_600_000_000)
    return per_feed.select(
        "feed", "files", "last_new_file_at",
        F.when(gaps > 0, ratio_half_up(span, gaps * hour, 2)).cast("double").alias("mean_gap_hours"),
        ratio_half_up(silence, hour, 2).cast("double").alias("silence_hours"),
        ((gaps > 0) & (silence * gaps > F.lit(factor) * span)).alias("stalled"))
