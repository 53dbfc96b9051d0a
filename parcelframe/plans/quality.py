"""Data quality checks and table maintenance.

Profiles, quarantines and reconciliations over the stored tables, plus jobs
that rewrite a table (raw compaction, summary de-duplication) or export it.
Rewrites of a table that is also the input are staged through a reliable
checkpoint in the shared checkpoint folder before the table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.numeric import is_missing, nan_to_null
from parcelframe.functions.text import normalized_name
from parcelframe.operators.clean import serving_rows
from parcelframe.operators.marks import mark_column
from parcelframe.operators.summary import daily_summary
from parcelframe.plans.market import latest_wards
from parcelframe.schema import AD_COLUMNS, RAW_PREVIEW_COLUMNS, RAW_SCHEMA, SUMMARY_KEYS
from parcelframe.session import ensure_checkpoint_dir, scratch_path
from parcelframe.sources.sinks import append_table, overwrite_table
from parcelframe.sources.tables import ListingTables


def profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, NaNs, 'nan' text, blank text and distinct values.

    The table is unpivoted to (column, value-as-text) cells inside the scan
    (Spark's Expand operator), and every measure comes from one aggregate
    over distinct cells, partially aggregated before the shuffle.  Doubles
    render NaN as ``NaN`` and -0.0 as 0.0, so NaN counts as one value; text is
    compared exactly.
    """
    text_cols, dbl_cols = [], []
    values = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            text_cols.append(str(i))
            v = c
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            dbl_cols.append(str(i))
            v = F.when(c == 0, F.lit(0).cast(f.dataType)).otherwise(c).cast("string")
        else:
            v = c.cast("string")
        values.append(v.alias(str(i)))
    cells = df.select(*values).unpivot([], [str(i) for i in range(len(values))], "i", "v")
    is_text = F.col("i").isin(text_cols)
    # anchored patterns stop at the first character of ordinary text, so long bodies cost little
    nan_text = F.coalesce(F.col("v").rlike(r"^(?U)\s*(?i)nan(?U)\s*$"), F.lit(False))
    blank = F.coalesce(F.col("v").rlike(r"^(?U)\s*$"), F.lit(False))
    long = cells.select(
        F.col("i").cast("int").alias("i"),
        (F.col("i").isin(dbl_cols) & (F.col("v") == "NaN")).alias("nan"),
        F.col("v").alias("k"),
        (is_text & nan_text).alias("nt"),
        (is_text & blank).alias("bl"))
    per_value = long.groupBy("i", "k").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("nan").cast("int")).alias("nan"),
        F.max(F.col("nt").cast("int")).alias("nt"), F.max(F.col("bl").cast("int")).alias("bl"))
    per_col = per_value.groupBy("i").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.col("n") * F.col("nan")).alias("nans"),
        F.sum(F.col("n") * F.col("nt")).alias("nan_text"),
        F.sum(F.col("n") * F.col("bl")).alias("blank_text"),
        F.count("k").alias("distinct_values"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "i int, column_name string")
    return names.join(per_col, "i", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                         for c in ("total_rows", "nulls", "nans", "nan_text", "blank_text", "distinct_values")])


def data_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per column: rows, NULLs, NaNs, 'nan' text, blank text and distinct values.

    Reads the tables stored under ``base``.
    """
    return profile(ListingTables(spark, base).raw_ads())


def price_inconsistencies(raw: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Rows whose supplied price per m2 differs from price / size by more than ``threshold`` (relative)."""
    r = raw.where(F.col("price").isNotNull() & ~is_missing("size") & ~is_missing("price_million_per_m2")
                  & (F.col("size") > 0))
    implied = F.col("price") / F.col("size") / 1e6
    out = r.select("ad_id", "list_time", "price", "size", "price_million_per_m2", implied.alias("implied_price_per_m2"))
    gap = F.try_divide(F.col("price_million_per_m2") - F.col("implied_price_per_m2"), F.col("implied_price_per_m2"))
    return out.withColumn("relative_gap", gap).where(F.abs(F.col("relative_gap")) > threshold)


def price_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose supplied price per m2 differs from price / size by more than ``threshold`` (relative).

    Reads the tables stored under ``base``.
    """
    return price_inconsistencies(ListingTables(spark, base).raw_ads())


def coordinate_issues(raw: DataFrame, lat_range=(10.3, 11.2), lon_range=(106.3, 107.1)) -> DataFrame:
    """Rows with missing coordinates or coordinates outside the city's bounding box."""
    lat, lon = nan_to_null("latitude"), nan_to_null("longitude")
    reason = (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
              .when(~lat.between(*lat_range) | ~lon.between(*lon_range), F.lit("out_of_area")))
    return (raw.select("ad_id", "list_time", "area_v2", lat.alias("latitude"), lon.alias("longitude"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def run_coordinate_quarantine(raw: DataFrame, side_table: str, fmt: str = "parquet") -> None:
    """Append raw rows with missing or out-of-area coordinates to a side table."""
    append_table(coordinate_issues(raw), side_table, fmt)


def coordinate_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows with missing coordinates or coordinates outside the city's bounding box.

    Reads the tables stored under ``base``.
    """
    return coordinate_issues(ListingTables(spark, base).raw_ads())


def unlisted_districts(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Raw ads of districts missing from the configured list, per district."""
    out = raw.join(districts.select("region_v2", "area_v2"), ["region_v2", "area_v2"], "left_anti")
    return out.groupBy("region_v2", "area_v2").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("ad_id").alias("distinct_ads"),
        F.min("list_time").alias("first_day"), F.max("list_time").alias("last_day"))


def unlisted_district_ads(spark: SparkSession, base: str) -> DataFrame:
    """Raw ads of districts missing from the configured list, per district.

    Reads the tables stored under ``base``.
    """
    t = ListingTables(spark, base)
    return unlisted_districts(t.raw_ads(), t.districts())


def missing_wards(raw: DataFrame, wards: DataFrame) -> DataFrame:
    """(district, ward) pairs used by ads but absent from the ward dimension."""
    out = raw.join(wards.select("area_v2", "ward"), ["area_v2", "ward"], "left_anti")
    return out.groupBy("area_v2", "ward").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.countDistinct("ad_id").alias("distinct_ads"))


def wards_missing_from_dimension(spark: SparkSession, base: str) -> DataFrame:
    """(district, ward) pairs used by ads but absent from the ward dimension.

    Reads the tables stored under ``base``.
    """
    t = ListingTables(spark, base)
    return missing_wards(t.raw_ads(), t.ward_info())


def clean_ward_dimension(wards: DataFrame) -> DataFrame:
    """One current row per ward with its name normalised (NFC, spacing, capitalised words)."""
    return latest_wards(wards).select("ward", "area_v2", normalized_name("ward_name").alias("ward_name"),
                                      "ward_kind", "population", "area_km2", "updated_at")


def ward_dimension_latest(spark: SparkSession, base: str) -> DataFrame:
    """One current row per ward with its name normalised (NFC, spacing, capitalised words).

    Reads the tables stored under ``base``.
    """
    return clean_ward_dimension(ListingTables(spark, base).ward_info())


def dedup_summary(summary: DataFrame) -> DataFrame:
    """Summary rows once each, flagging group keys that hold more than one distinct row."""
    d = summary.distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy(*SUMMARY_KEYS))
    return d.withColumn("conflicting", n > 1)


def summary_log_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Summary rows once each, flagging group keys that hold more than one distinct row.

    Reads the tables stored under ``base``.
    """
    return dedup_summary(ListingTables(spark, base).summary_log())


def reconcile(summary: DataFrame, raw: DataFrame) -> DataFrame:
    """Full outer join of logged summaries with a fresh computation for the days they cover."""
    logged = summary.distinct().select(
        *SUMMARY_KEYS, *[F.col(c).alias(f"l_{c}") for c in
                         ("number_list", "average_price", "average_price_per_m2", "average_size")], F.lit(1).alias("l_"))
    fresh = daily_summary(serving_rows(raw.where(F.col("list_time") <= mark_column(summary)))).select(
        *SUMMARY_KEYS, *[F.col(c).alias(f"f_{c}") for c in
                         ("number_list", "average_price", "average_price_per_m2", "average_size")], F.lit(1).alias("f_"))
    j = logged.join(fresh, SUMMARY_KEYS, "full_outer")
    same = (F.col("l_number_list").eqNullSafe(F.col("f_number_list"))
            & F.col("l_average_price").eqNullSafe(F.col("f_average_price"))
            & F.col("l_average_price_per_m2").eqNullSafe(F.col("f_average_price_per_m2"))
            & F.col("l_average_size").eqNullSafe(F.col("f_average_size")))
    status = (F.when(F.col("f_").isNull(), "only_logged").when(F.col("l_").isNull(), "only_fresh")
              .when(same, "same").otherwise("different"))
    return j.select(*SUMMARY_KEYS,
                    F.col("l_number_list").alias("logged_number_list"), F.col("f_number_list").alias("fresh_number_list"),
                    F.col("l_average_price").alias("logged_average_price"),
                    F.col("f_average_price").alias("fresh_average_price"), status.alias("status"))


def summary_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of logged summaries with a fresh computation for the days they cover.

    Reads the tables stored under ``base``.
    """
    t = ListingTables(spark, base)
    return reconcile(t.summary_log(), t.raw_ads())


def stale_served(served: DataFrame, raw: DataFrame) -> DataFrame:
    """Served rows superseded by a later raw version of the same ad."""
    latest = raw.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(
        F.max(F.struct("list_time", F.col("price").isNotNull().alias("p"), "price")).alias("m"))
    latest = latest.select("ad_id", F.col("m.list_time").alias("latest_raw_day"),
                           (F.col("m.price") / 1e9).alias("latest_raw_price"))
    s = served.where(F.col("ad_id").isNotNull()).select(
        "ad_id", F.col("list_time").alias("served_day"), F.col("price").alias("served_price"))
    return (s.join(latest, "ad_id").where(F.col("latest_raw_day") > F.col("served_day"))
            .select("ad_id", "served_day", "served_price", "latest_raw_day", "latest_raw_price"))


def house_served_stale_rows(spark: SparkSession, base: str) -> DataFrame:
    """Served rows superseded by a later raw version of the same ad, from the tables stored under ``base``."""
    t = ListingTables(spark, base)
    return stale_served(t.house_served(), t.raw_ads())


def raw_ads_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The raw table with rows written more than once kept once (NULL and NaN equal to themselves)."""
    return ListingTables(spark, base).raw_ads().dropDuplicates().select(*RAW_PREVIEW_COLUMNS)


def run_raw_dedup(spark: SparkSession, raw_path: str, fmt: str = "parquet") -> int:
    """Rewrite the raw table at ``raw_path`` in place without repeated rows; return rows kept.

    The de-duplicated rows are checkpointed to the shared checkpoint folder
    first, so the overwrite never reads the files it is replacing.
    """
    ensure_checkpoint_dir(spark)
    kept = spark.read.format(fmt).schema(RAW_SCHEMA).load(raw_path).dropDuplicates().checkpoint()
    overwrite_table(kept.select(*AD_COLUMNS), raw_path, fmt, partition_by=["list_time"])
    return spark.read.format(fmt).load(raw_path).count()


def run_summary_dedup(spark: SparkSession, summary_path: str, fmt: str = "parquet") -> None:
    """Rewrite the summary table without repeated appends (staged through a checkpoint)."""
    ensure_checkpoint_dir(spark)
    kept = spark.read.format(fmt).load(summary_path).distinct().checkpoint()
    overwrite_table(kept, summary_path, fmt)


def export_raw(raw: DataFrame, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Write the raw table to ``out_path`` partitioned by day with its declared schema, checked by count.

    Returns the written rows read back.  Fails when the written count differs.
    """
    spark = raw.sparkSession
    src = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    expected = src.count()
    overwrite_table(src, out_path, fmt, partition_by=["list_time"])
    back = spark.read.format(fmt).schema(RAW_SCHEMA).load(out_path).select(*AD_COLUMNS)
    written = back.count()
    if written != expected:
        raise RuntimeError(f"export wrote {written} rows, expected {expected}")
    return back


def raw_table_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the raw table to a fresh folder under the shared checkpoint folder and read it back."""
    out = scratch_path(spark, "raw_export")
    return export_raw(ListingTables(spark, base).raw_ads(declared=True), out).select(*RAW_PREVIEW_COLUMNS)
