"""Move raw ads of old days to the archive, so that the raw table stays small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators.marks import mark_value
from parcelframe.sources.sinks import append_table
from parcelframe.sources.tables import ListingTables

#: Days that stay in the raw table before its newest one.
KEEP_DAYS = 30


def old_ads(raw: DataFrame, newest, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Rows dated more than ``keep_days`` before the day ``newest``; none if that is NULL."""
    return raw.where(F.col("list_time") < F.date_sub(F.lit(newest).cast("date"), keep_days))


def missing_in_archive(old: DataFrame, archive: DataFrame) -> DataFrame:
    """The rows that the archive still needs to hold each row as often as ``old`` does.

    Rows are equal if they agree in all of the archive's columns, where NULL
    equals NULL and NaN equals NaN.  What an unfinished run has archived is thus
    not added again, while repeated rows stay repeated.
    """
    columns = archive.columns
    both = old.select(*columns, F.lit(1).alias("change")).unionByName(archive.select(*columns, F.lit(-1).alias("change")))
    lacking = both.groupBy(*columns).agg(F.sum("change").cast("int").alias("copies")).where("copies > 0")
    return lacking.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy")


def run_archive(spark: SparkSession, raw_path: str, archive_path: str, keep_days: int = KEEP_DAYS) -> int:
    """Append old raw ads to the archive, then empty their days in the raw table; returns the number of days moved.

    ``raw_path`` is a folder partitioned by ``list_time`` and ``archive_path``
    one that exists.  The archive is complete before any raw day is touched, so
    a run that stops halfway can simply be started again.
    """
    raw = spark.read.parquet(raw_path)
    old = old_ads(raw, mark_value(raw), keep_days)
    days = [r["list_time"] for r in old.select("list_time").distinct().collect()]
    if days:
        append_table(missing_in_archive(old, spark.read.parquet(archive_path)), archive_path)
        nothing = raw.limit(0).drop("list_time")
        for day in days:
            nothing.write.mode("overwrite").parquet(f"{raw_path}/list_time={day.isoformat()}")
    return len(days)


def archive_old_days(spark: SparkSession, base: str) -> DataFrame:
    """The archive after old raw ads have moved there."""
    tables = ListingTables(spark, base)
    raw, archive = tables.raw_ads(), tables.ads_archive()
    return archive.unionByName(missing_in_archive(old_ads(raw, mark_value(raw)), archive))
