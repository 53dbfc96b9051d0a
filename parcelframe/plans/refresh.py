"""The refresh job: rebuild the served house table and the daily summary.

Rows of the raw table dated on or after the serving mark (the newest day of
the summary log) are cleaned once; the distinct cleaned rows become the house
table and their per-ward, per-day, per-category averages the house_analysis
table.  The summary counts repeated rows, as the served numbers always have.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.dates import format_day
from parcelframe.operators.clean import SOURCE_TAG, serving_rows, since_mark
from parcelframe.operators.marks import mark_column, mark_value
from parcelframe.operators.summary import daily_summary, newest_first
from parcelframe.schema import HOUSE_COLUMNS, SUMMARY_COLUMNS
from parcelframe.session import ensure_checkpoint_dir
from parcelframe.sources.sinks import append_table, overwrite_partitions, overwrite_table
from parcelframe.sources.tables import ListingTables


def house_rows(raw: DataFrame, mark) -> DataFrame:
    """Distinct cleaned raw rows on or after ``mark`` (all rows when it is NULL)."""
    return serving_rows(since_mark(raw, mark)).dropDuplicates()


def house_analysis_rows(raw: DataFrame, mark, missing: str = "propagate") -> DataFrame:
    """The daily summary of cleaned raw rows on or after ``mark``, newest day first."""
    return newest_first(daily_summary(serving_rows(since_mark(raw, mark)), missing=missing))


def refresh_house(spark: SparkSession, base: str) -> DataFrame:
    """House rows since the serving mark taken from the summary log."""
    t = ListingTables(spark, base)
    return house_rows(t.raw_ads(), mark_column(t.summary_log()))


def refresh_house_analysis(spark: SparkSession, base: str) -> DataFrame:
    """The house_analysis table since the serving mark."""
    t = ListingTables(spark, base)
    return house_analysis_rows(t.raw_ads(), mark_column(t.summary_log()))


def daily_summary_full_history(spark: SparkSession, base: str) -> DataFrame:
    """The daily summary over every day of the raw table, ignoring any mark."""
    t = ListingTables(spark, base)
    return daily_summary(serving_rows(t.raw_ads())).select(*SUMMARY_COLUMNS)


def freshness(raw: DataFrame, target: DataFrame) -> DataFrame:
    """One row comparing the raw (source) mark with the serving (target) mark."""
    src = mark_column(raw)
    tgt = mark_column(target)
    return raw.sparkSession.range(1).select(
        src.alias("source_mark"),
        tgt.alias("target_mark"),
        (src.isNotNull() & (tgt.isNull() | (tgt < src))).alias("has_new_data"),
        format_day(src).alias("source_text"),
        format_day(tgt).alias("target_text"),
    )


def refresh_if_new_data(spark: SparkSession, base: str) -> DataFrame:
    """The freshness row the refresh entry point decides on."""
    t = ListingTables(spark, base)
    return freshness(t.raw_ads(), t.summary_log())


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """The mark of each stored table, as a date and as ``yyyy-MM-dd`` text."""
    t = ListingTables(spark, base)
    parts = [
        df.agg(F.max("list_time").alias("mark")).select(F.lit(name).alias("table_name"), "mark")
        for name, df in (("raw_ads", t.raw_ads()), ("house_served", t.house_served()),
                         ("summary_log", t.summary_log()))
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "mark", format_day("mark").alias("mark_text"))


def keep_history_rows(raw: DataFrame, served: DataFrame, mark) -> DataFrame:
    """Served rows before the mark unchanged, plus refreshed rows on or after it."""
    m = mark if mark is None or hasattr(mark, "isNull") else F.lit(mark)
    older = served.select(*HOUSE_COLUMNS)
    if m is not None:
        older = older.where(F.coalesce(F.col("list_time") < m, F.lit(False)))
    else:
        older = older.where(F.lit(False))
    return older.unionByName(house_rows(raw, mark))


def refresh_house_keep_history(spark: SparkSession, base: str) -> DataFrame:
    """The house table with served history before the mark kept."""
    t = ListingTables(spark, base)
    return keep_history_rows(t.raw_ads(), t.house_served(), mark_column(t.summary_log()))


def merge_latest(served: DataFrame, raw: DataFrame) -> DataFrame:
    """One current row per ad from served rows and cleaned raw rows.

    The newest ``list_time`` wins; on the same day a raw row beats a served
    one, then the greatest price, price per m2 and size (NULL lowest).  The
    choice is a single grouped ``max`` over an ordering struct, so each ad is
    settled by a partial-then-final aggregate without sorting whole groups.
    """
    cand = (served.select(*HOUSE_COLUMNS).withColumn("_is_raw", F.lit(0))
            .unionByName(serving_rows(raw).withColumn("_is_raw", F.lit(1)))
            .where(F.col("ad_id").isNotNull()))
    order = ["list_time", "_is_raw", "price", "price_million_per_m2", "size"]
    # full ties are settled by the remaining columns, largest first, so the choice is deterministic
    rest = [c for c in HOUSE_COLUMNS if c not in order and c != "ad_id"]
    best = cand.groupBy("ad_id").agg(F.max(F.struct(*order, *rest)).alias("b"))
    return best.select("ad_id", *[F.col(f"b.{c}").alias(c) for c in HOUSE_COLUMNS if c != "ad_id"]).select(*HOUSE_COLUMNS)


def house_merge_latest(spark: SparkSession, base: str) -> DataFrame:
    """Upsert result of cleaned raw ads into the served house table."""
    t = ListingTables(spark, base)
    return merge_latest(t.house_served(), t.raw_ads())


def run_house_merge(spark: SparkSession, house_path: str, raw: DataFrame, fmt: str = "parquet") -> None:
    """Merge cleaned raw ads into the house table at ``house_path``, one current row per ad.

    The merged rows are checkpointed before the table is replaced, so the
    overwrite never reads the files it deletes; rerunning changes nothing.
    """
    ensure_checkpoint_dir(spark)
    merged = merge_latest(spark.read.format(fmt).load(house_path), raw).checkpoint()
    overwrite_table(merged, house_path, fmt, partition_by=["list_time"])


def summary_for_export(analysis: DataFrame, wards: DataFrame, source: str = SOURCE_TAG) -> DataFrame:
    """Daily summary tagged with ward names (one row per matching ward row) and its source."""
    names = wards.select("area_v2", "ward", "ward_name")
    return (analysis.join(names, ["area_v2", "ward"], "left")
            .select(*SUMMARY_COLUMNS, "ward_name", F.lit(source).alias("sources")))


def summary_export_append(spark: SparkSession, base: str) -> DataFrame:
    """Rows the summary export appends to the summary log."""
    t = ListingTables(spark, base)
    analysis = daily_summary(serving_rows(since_mark(t.raw_ads(), mark_column(t.summary_log()))))
    return summary_for_export(analysis, t.ward_info())


@dataclass
class RefreshResult:
    source_mark: object
    target_mark: object
    ran: bool
    seconds: float


def write_serving_tables(raw: DataFrame, mark, house_path: str, analysis_path: str, fmt: str = "parquet") -> None:
    """Rebuild house, then house_analysis, from one persisted set of cleaned rows on or after ``mark``."""
    cleaned = serving_rows(since_mark(raw, mark)).persist()
    try:
        overwrite_table(cleaned.dropDuplicates(), house_path, fmt, partition_by=["list_time"])
        overwrite_table(newest_first(daily_summary(cleaned)), analysis_path, fmt)
    finally:
        cleaned.unpersist()


def run_refresh(spark: SparkSession, tables: ListingTables, house_path: str, analysis_path: str,
                force: bool = False, fmt: str = "parquet") -> RefreshResult:
    """Refresh job: rebuild house and house_analysis once when raw has newer days.

    With ``force`` the refresh runs even without new data.
    """
    started = time.monotonic()
    raw = tables.raw_ads()
    src, tgt = mark_value(raw), mark_value(tables.summary_log())
    has_new = src is not None and (tgt is None or tgt < src)
    if not (has_new or force):
        return RefreshResult(src, tgt, False, time.monotonic() - started)
    write_serving_tables(raw, tgt, house_path, analysis_path, fmt)
    return RefreshResult(src, tgt, True, time.monotonic() - started)


def run_keep_history(spark: SparkSession, tables: ListingTables, house_path: str, fmt: str = "parquet") -> None:
    """Replace only the house days on or after the serving mark with refreshed rows.

    Days before the mark are untouched.  A served day on or after the mark
    that no longer has any refreshed row has its partition overwritten with
    no rows, so served rows on or after the mark are always replaced.
    """
    ensure_checkpoint_dir(spark)
    mark = mark_value(tables.summary_log())
    fresh = house_rows(tables.raw_ads(), mark).checkpoint()
    served_days = spark.read.format(fmt).load(house_path).select("list_time").distinct()
    if mark is not None:
        served_days = served_days.where(F.col("list_time") >= F.lit(mark))
    emptied = served_days.join(fresh.select("list_time").distinct(), "list_time", "left_anti").collect()
    overwrite_partitions(fresh, house_path, ["list_time"], fmt)
    empty = fresh.limit(0).drop("list_time")
    for r in emptied:
        empty.write.format(fmt).mode("overwrite").save(f"{house_path}/list_time={r['list_time'].isoformat()}")


def run_summary_export(spark: SparkSession, tables: ListingTables, summary_path: str, fmt: str = "parquet") -> None:
    """Append the tagged daily summary since the mark to the summary log."""
    mark = mark_value(tables.summary_log())
    analysis = daily_summary(serving_rows(since_mark(tables.raw_ads(), mark)))
    append_table(summary_for_export(analysis, tables.ward_info()), summary_path, fmt)


def run_full_history(spark: SparkSession, tables: ListingTables, summary_path: str, fmt: str = "parquet") -> None:
    """Backfill: overwrite the summary table with every day, partitioned by day."""
    overwrite_table(daily_summary(serving_rows(tables.raw_ads())).select(*SUMMARY_COLUMNS),
                    summary_path, fmt, partition_by=["list_time"])
