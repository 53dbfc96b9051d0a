"""Write jobs: each table they produce equals the matching query, and rewrites are safe to repeat."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelframe.plans import quality, refresh
from parcelframe.schema import RAW_SCHEMA
from parcelframe.sources.tables import ListingTables
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_summary_jobs(spark, tmp_path):
    base = data_dir("sf0.001")
    tables = ListingTables(spark, base)
    log = f"{tmp_path}/summary_log"
    tables.summary_log().write.parquet(log)
    refresh.run_summary_export(spark, tables, log)
    appended = spark.read.parquet(log)
    added = refresh.summary_export_append(spark, base)
    assert appended.count() == tables.summary_log().count() + added.count()
    distinct_rows = appended.distinct().count()
    quality.run_summary_dedup(spark, log)
    assert spark.read.parquet(log).count() == distinct_rows
    full = f"{tmp_path}/full"
    refresh.run_full_history(spark, tables, full)
    cols = sorted(refresh.daily_summary_full_history(spark, base).columns)
    assert _rows(spark.read.parquet(full), cols) == _rows(refresh.daily_summary_full_history(spark, base), cols)


def test_raw_compaction_in_place_and_quarantine(spark, tmp_path):
    base = data_dir("odd")
    raw_path = f"{tmp_path}/raw"
    spark.read.parquet(f"{base}/raw_ads.parquet").write.partitionBy("list_time").parquet(raw_path)
    kept = quality.run_raw_dedup(spark, raw_path)
    assert kept == spark.read.parquet(f"{base}/raw_ads.parquet").dropDuplicates().count()
    assert quality.run_raw_dedup(spark, raw_path) == kept  # repeating it changes nothing
    assert sorted(spark.read.schema(RAW_SCHEMA).parquet(raw_path).columns) == sorted(RAW_SCHEMA.fieldNames())
    side = f"{tmp_path}/coords"
    quality.run_coordinate_quarantine(spark.read.parquet(raw_path), side)
    reasons = {r.reason for r in spark.read.parquet(side).select("reason").distinct().collect()}
    assert reasons <= {"missing", "out_of_area"} and "missing" in reasons
    assert spark.read.parquet(side).where(F.isnan("latitude")).count() == 0
