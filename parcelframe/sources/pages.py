"""Landed pages of the listing API: decoding, usability, de-duplication, quarantine.

A landed page is one fetched body: ``crawl_id, area_v2, page, fetched_at,
http_status, payload``.  Bodies are decoded with a declared schema: the page
object with ``total`` and ``ads`` kept as an array of raw JSON texts, so one
malformed ad never spoils its page, then each ad is decoded on its own.
Bodies that are not exactly one JSON object are unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelframe.functions.numeric import lenient_long
from parcelframe.schema import AD_TEXT_SCHEMA

PAGE_ENVELOPE = T.StructType([
    T.StructField("total", T.StringType(), True),
    T.StructField("ads", T.ArrayType(T.StringType(), True), True),
])

PAGE_KEYS = ["crawl_id", "area_v2", "page"]


def with_envelope(pages: DataFrame) -> DataFrame:
    """Add ``body`` (the decoded envelope) and ``usable_body`` to landed pages."""
    # read as the only element of a list, so that text after the object makes the body invalid
    bodies = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), T.ArrayType(PAGE_ENVELOPE),
                         {"allowSingleQuotes": "false"})
    return (pages.withColumn("body", F.when(F.size(bodies) == 1, bodies[0]))
            .withColumn("usable_body", F.col("body.ads").isNotNull()))


def is_usable(status_col: str = "http_status") -> Column:
    """Usable: status 200 and a body that is a JSON object with an ``ads`` array."""
    return (F.col(status_col) == 200) & F.col("usable_body")


def quarantine_reason() -> Column:
    """``'status'`` for a non-200 page, ``'corrupt'`` for an unusable body, else NULL."""
    return (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("status"))
            .when(~F.col("usable_body"), F.lit("corrupt")))


def usable_pages(pages: DataFrame) -> DataFrame:
    """Usable pages, each (crawl_id, area_v2, page) once: the latest fetch wins.

    Pages are hash-partitioned on (crawl_id, area_v2) once; the per-page
    de-duplication and any later per-district window reuse that partitioning.
    Adds ``ads`` (array of ad texts), ``n_ads`` and ``total`` (lenient integer).
    All of them are computed before the shuffle, so reports that only count
    ads move no page body.
    """
    usable = with_envelope(pages).where(is_usable()).select(
        *PAGE_KEYS, "fetched_at", "http_status", F.col("body.ads").alias("ads"), F.size("body.ads").alias("n_ads"),
        lenient_long("body.total").alias("total"), F.md5("payload").alias("_digest"))
    w = Window.partitionBy(*PAGE_KEYS).orderBy(F.col("fetched_at").desc(), F.col("_digest").desc())
    return (usable.repartition("crawl_id", "area_v2")
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_digest"))


def explode_ads(pages: DataFrame, keep: list[str], decode=None) -> DataFrame:
    """One row per element of ``ads`` with its 0-based ``position`` and raw ``ad_json``.

    With ``decode`` (a function of the ad's JSON text column), each ad is also
    decoded once, before the explode, into the struct column ``ad``.  Decoding
    inside the generator keeps the optimizer from re-parsing the text once per
    field when later filters and projections read the fields.
    """
    if decode is None:
        return pages.select(*keep, F.posexplode("ads").alias("position", "ad_json"))
    pairs = F.transform("ads", lambda x: F.struct(x.alias("ad_json"), decode(x).alias("ad")))
    return (pages.select(*keep, F.posexplode(pairs).alias("position", "_p"))
            .select(*keep, "position", "_p.ad_json", "_p.ad"))


def decode_ad_text(ad_json: Column) -> Column:
    """Decode an ad's JSON text into the all-text ad struct."""
    return F.from_json(ad_json, AD_TEXT_SCHEMA)


def number_decoder(fields: list[str]):
    """Decoder for ``explode_ads``: the fields read as JSON longs and as JSON doubles.

    A JSON string in a long or double field decodes to NULL, so numeric text
    is told apart from numbers.
    """
    longs = T.StructType([T.StructField(f, T.LongType()) for f in fields])
    dbls = T.StructType([T.StructField(f, T.DoubleType()) for f in fields])
    return lambda x: F.struct(F.from_json(x, longs).alias("l"), F.from_json(x, dbls).alias("d"))


def json_integers(ad: Column, fields: list[str]) -> list[Column]:
    """Fields of a ``number_decoder`` struct that are JSON integers or integer-valued numbers; else NULL."""
    out = []
    for f in fields:
        d = ad["d"][f]
        integral = F.when(~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 9.0e18), d.cast("bigint"))
        out.append(F.coalesce(ad["l"][f], integral).alias(f))
    return out


def payload_number(payload: str | Column, field: str) -> Column:
    """A top-level field of the body when it is a JSON number, truncated to an integer."""
    c = F.col(payload) if isinstance(payload, str) else payload
    as_long = F.from_json(c, T.StructType([T.StructField(field, T.LongType())]))[field]
    as_double = F.from_json(c, T.StructType([T.StructField(field, T.DoubleType())]))[field]
    truncated = F.when(~F.isnan(as_double) & (F.abs(as_double) < 9.0e18), as_double.cast("bigint"))
    return F.coalesce(as_long, truncated)
