"""How the fields of the listing API's ads change from crawl to crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.schema import AD_COLUMNS
from parcelframe.sources.pages import PAGE_KEYS, is_usable, with_envelope
from parcelframe.sources.tables import ListingTables

# Fields that the API is known to send and that are not stored.
SKIPPED_FIELDS = [
    "params", "pty_jupiter", "label_campaigns", "special_display_images", "ad_labels", "pty_characteristics", "image",
    "webp_image", "videos", "avatar", "zero_deposit", "protection_entitlement", "escrow_can_deposit",
]


def _type_of_value(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number"))


def _type_of_text(text: Column) -> Column:
    return (F.when(text.isNull(), "null").when(text.startswith("{"), "object").when(text.startswith("["), "array")
            .when(text.isin("true", "false"), "boolean").when(text.try_cast("double").isNotNull(), "number").otherwise("string"))


def fields_of_ad(ad_json: Column) -> Column:
    """The ad's top-level names, each once, with the JSON type of their values; NULL for anything but an object.

    Values that themselves repeat a name cannot be read as such.  The types of
    such an ad are told from its values' texts, where a string that reads like
    a number or a truth value passes for one.
    """
    def entries(value_type: str, kind) -> Column:
        pairs = F.map_entries(F.from_json(ad_json, f"map<string,{value_type}>"))
        return F.transform(pairs, lambda x: F.struct(x["key"].alias("field"), kind(x["value"]).alias("json_type")))

    found = F.coalesce(entries("variant", _type_of_value), entries("string", _type_of_text))
    names = lambda x: F.transform(x, lambda e: e["field"])
    first = F.filter(found, lambda e, i: F.array_position(names(found), e["field"]) == i + 1)
    return F.when(F.size(F.array_distinct(names(found))) < F.size(found), first).otherwise(found)


def field_types(pages: DataFrame) -> DataFrame:
    """Per crawl, field and JSON type the number of ads; ``absent`` counts the ads that lack the field.

    A page landed twice counts by its latest fetch.  Only names and types pass
    through the shuffle, not page bodies.
    """
    each = F.transform(F.filter("body.ads", lambda ad: F.json_object_keys(ad).isNotNull()), fields_of_ad)
    # an entry without a name stands for the ad itself
    ad_itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    usable = with_envelope(pages).where(is_usable()).select(
        *PAGE_KEYS, "fetched_at", F.md5("payload").alias("digest"),
        F.flatten(F.transform(each, lambda fields: F.concat(ad_itself, fields))).alias("fields"))
    latest = Window.partitionBy(*PAGE_KEYS).orderBy(F.desc("fetched_at"), F.desc("digest"))
    counts = (usable.withColumn("place", F.row_number().over(latest)).where("place = 1")
              .select("crawl_id", F.inline("fields")).groupBy("crawl_id", "field", "json_type").agg(F.count("*").alias("ads")))
    is_ad = F.col("field").isNull()
    stored = F.array(*[F.lit(c) for c in AD_COLUMNS])
    per_field = (counts.withColumn("all_ads", F.max(F.when(is_ad, F.col("ads"))).over(Window.partitionBy("crawl_id")))
                 .withColumn("field", F.explode(F.when(is_ad, stored).otherwise(F.array("field"))))
                 .groupBy("crawl_id", "field", "all_ads")
                 .agg(F.collect_list(F.when(F.col("json_type").isNotNull(), F.struct("json_type", "ads"))).alias("types")))
    present = F.aggregate("types", F.lit(0).cast("bigint"), lambda n, t: n + t["ads"])
    absent = F.struct(F.lit("absent").alias("json_type"), (F.col("all_ads") - present).alias("ads"))
    return per_field.select("crawl_id", "field", F.inline(F.array_append("types", absent))).where("ads > 0")


def api_field_drift(spark: SparkSession, base: str) -> DataFrame:
    """Field types per crawl, and whether ingest stores a field, skips it on purpose or does not know it."""
    handling = (F.when(F.col("field").isin(AD_COLUMNS), "stored").when(F.col("field").isin(SKIPPED_FIELDS), "skipped")
                .otherwise("unknown"))
    return field_types(ListingTables(spark, base).ad_pages()).withColumn("handling", handling)
