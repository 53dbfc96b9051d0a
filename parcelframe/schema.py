"""Declared schemas of the listing tables.

Types are declared once here instead of being inferred per batch, so an
all-missing or mixed column in one crawl cannot change a table's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 64 ad fields the raw table stores, in the order the listing API's ad
# objects are flattened into it, with their column types.
AD_FIELDS: list[tuple[str, T.DataType]] = [
    ("ad_id", T.LongType()),
    ("list_id", T.StringType()),
    ("list_time", T.DateType()),
    ("date", T.StringType()),
    ("account_id", T.StringType()),
    ("account_oid", T.StringType()),
    ("account_name", T.StringType()),
    ("state", T.StringType()),
    ("subject", T.StringType()),
    ("body", T.StringType()),
    ("category", T.LongType()),
    ("category_name", T.StringType()),
    ("area", T.LongType()),
    ("area_name", T.StringType()),
    ("region", T.LongType()),
    ("region_name", T.StringType()),
    ("company_ad", T.StringType()),
    ("type", T.StringType()),
    ("price", T.LongType()),
    ("price_string", T.StringType()),
    ("number_of_images", T.StringType()),
    ("rooms", T.DoubleType()),
    ("property_legal_document", T.StringType()),
    ("size", T.DoubleType()),
    ("region_v2", T.LongType()),
    ("area_v2", T.LongType()),
    ("ward", T.LongType()),
    ("ward_name", T.StringType()),
    ("direction", T.StringType()),
    ("toilets", T.StringType()),
    ("floors", T.StringType()),
    ("price_million_per_m2", T.DoubleType()),
    ("house_type", T.StringType()),
    ("furnishing_sell", T.StringType()),
    ("width", T.StringType()),
    ("length", T.StringType()),
    ("contain_videos", T.StringType()),
    ("location", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("phone_hidden", T.StringType()),
    ("owner", T.StringType()),
    ("street_number", T.StringType()),
    ("street_name", T.StringType()),
    ("streetnumber_display", T.StringType()),
    ("living_size", T.StringType()),
    ("detail_address", T.StringType()),
    ("has_video", T.BooleanType()),
    ("special_display", T.BooleanType()),
    ("apartment_type", T.StringType()),
    ("property_status", T.StringType()),
    ("company_logo", T.StringType()),
    ("land_type", T.StringType()),
    ("projectid", T.StringType()),
    ("project_oid", T.StringType()),
    ("block", T.StringType()),
    ("floornumber", T.StringType()),
    ("balconydirection", T.StringType()),
    ("unitnumber", T.StringType()),
    ("projectimages", T.StringType()),
    ("address", T.StringType()),
    ("unitnumber_display", T.StringType()),
    ("apartment_feature", T.StringType()),
    ("commercial_type", T.StringType()),
]

AD_COLUMNS: list[str] = [name for name, _ in AD_FIELDS]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in AD_FIELDS])

# Keys an ad must carry to be stored; ingest drops an ad missing any of them.
REQUIRED_KEYS: list[str] = ["list_time", "category", "area", "region", "region_v2", "area_v2", "ward"]

# Flags that default to false when the API leaves them out.
DEFAULT_FALSE_FLAGS: list[str] = ["special_display", "has_video"]

# The compact projection returned by jobs that write whole raw rows.
RAW_PREVIEW_COLUMNS: list[str] = [
    "ad_id", "list_id", "list_time", "account_id", "subject", "category",
    "region_v2", "area_v2", "ward", "price", "rooms", "has_video", "special_display",
]

# Columns of the refresh input and of the served house table.
ANALYSIS_COLUMNS: list[str] = [
    "ad_id", "region_v2", "area_v2", "ward", "list_time", "category",
    "price", "price_million_per_m2", "size", "latitude", "longitude", "rooms",
]
HOUSE_COLUMNS: list[str] = ANALYSIS_COLUMNS + ["sources"]

SUMMARY_KEYS: list[str] = ["region_v2", "area_v2", "ward", "list_time", "category"]
SUMMARY_COLUMNS: list[str] = SUMMARY_KEYS + [
    "average_price", "average_price_per_m2", "average_size", "number_list",
]

# Ad objects are decoded with every field as text: any JSON value renders as
# text, so one odd field never spoils the rest of the ad, and typing happens
# afterwards with explicit, lenient casts.
AD_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in AD_COLUMNS])

AD_PAGES_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType(), True),
    T.StructField("area_v2", T.LongType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("payload", T.StringType(), True),
])

CRAWL_RUNS_SCHEMA = T.StructType([
    T.StructField("crawl_id", T.LongType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("region_v2", T.LongType(), True),
    T.StructField("page_size", T.IntegerType(), True),
    T.StructField("quota", T.IntegerType(), True),
])

DISTRICTS_SCHEMA = T.StructType([
    T.StructField("area_v2", T.LongType(), True),
    T.StructField("region_v2", T.LongType(), True),
    T.StructField("district_name", T.StringType(), True),
])

WARD_INFO_SCHEMA = T.StructType([
    T.StructField("ward", T.LongType(), True),
    T.StructField("area_v2", T.LongType(), True),
    T.StructField("ward_name", T.StringType(), True),
    T.StructField("ward_kind", T.StringType(), True),
    T.StructField("population", T.LongType(), True),
    T.StructField("area_km2", T.DoubleType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

HOUSE_SCHEMA = T.StructType(
    [T.StructField(n, RAW_SCHEMA[n].dataType if n not in ("price",) else T.DoubleType(), True)
     for n in ANALYSIS_COLUMNS] + [T.StructField("sources", T.StringType(), True)])

SUMMARY_LOG_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if n != "list_time" else T.DateType(), True) for n in SUMMARY_KEYS]
    + [T.StructField(n, T.DoubleType(), True) for n in ("average_price", "average_price_per_m2", "average_size")]
    + [T.StructField("number_list", T.LongType(), True),
       T.StructField("ward_name", T.StringType(), True),
       T.StructField("sources", T.StringType(), True)])

# Older days of the raw ads, kept with fewer columns and not cleaned.
ADS_ARCHIVE_SCHEMA = T.StructType([T.StructField(n, RAW_SCHEMA[n].dataType, True) for n in ANALYSIS_COLUMNS])

# Declared schema of every stored table, by table name.
TABLE_SCHEMAS = {
    "ad_pages": AD_PAGES_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "raw_ads": RAW_SCHEMA,
    "districts": DISTRICTS_SCHEMA,
    "ward_info": WARD_INFO_SCHEMA,
    "house_served": HOUSE_SCHEMA,
    "summary_log": SUMMARY_LOG_SCHEMA,
    "ads_archive": ADS_ARCHIVE_SCHEMA,
}
