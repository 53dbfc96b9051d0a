"""Cleaning of raw ads for serving and for analysis.

``serving_rows`` is the refresh job's cleaning: NaN as NULL, rows without
coordinates dropped, rooms imputed for land and commercial ads, price in
billions and measures rounded half-up.  ``analysis_rows`` is the lighter
cleaning shared by the market reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.numeric import nan_to_null, price_in_billions, round_half_up
from parcelframe.schema import ANALYSIS_COLUMNS

# Source tag the served tables carry in their `sources` column.
SOURCE_TAG = "NhaTot"

# Categories whose missing room count means "no rooms" (land, commercial).
ROOMLESS_CATEGORIES = (1030, 1040)

# Home categories whose room counts are meaningful (apartment, house, room).
HOME_CATEGORIES = (1010, 1020, 1050)


def since_mark(df: DataFrame, mark: Column | object | None, inclusive: bool = True) -> DataFrame:
    """Rows dated on (or, with ``inclusive=False``, after) the mark; all rows when the mark is NULL."""
    if mark is None:
        return df
    m = mark if isinstance(mark, Column) else F.lit(mark)
    test = (F.col("list_time") >= m) if inclusive else (F.col("list_time") > m)
    # the mark appears once in the filter: a NULL mark makes the test NULL, which keeps the row
    return df.where(F.coalesce(test, F.lit(True)))


def serving_rows(raw: DataFrame, source: str = SOURCE_TAG,
                 roomless_categories: tuple[int, ...] = ROOMLESS_CATEGORIES) -> DataFrame:
    """The served house columns from raw ads, cleaned; duplicates are kept."""
    lat = nan_to_null("latitude")
    lon = nan_to_null("longitude")
    rooms = nan_to_null("rooms")
    return (
        raw.select(*ANALYSIS_COLUMNS)
        .where(lat.isNotNull() & lon.isNotNull())
        .select(
            "ad_id", "region_v2", "area_v2", "ward", "list_time", "category",
            price_in_billions("price").alias("price"),
            round_half_up(nan_to_null("price_million_per_m2"), 2).alias("price_million_per_m2"),
            round_half_up(nan_to_null("size"), 2).alias("size"),
            lat.alias("latitude"),
            lon.alias("longitude"),
            F.when(rooms.isNull() & F.col("category").isin(*roomless_categories), F.lit(0.0))
            .otherwise(rooms).alias("rooms"),
            F.lit(source).alias("sources"),
        )
    )


ANALYSIS_ROW_COLUMNS = [
    "ad_id", "area_v2", "ward", "list_time", "category", "price",
    "price_million_per_m2", "size", "latitude", "longitude",
]


def analysis_rows(raw: DataFrame, with_rooms: bool = False) -> DataFrame:
    """Cleaned distinct rows for market reports.

    Raw ads reduced to the place, day, category and measures (plus rooms when
    asked), NaN as NULL, rows without coordinates dropped, price in billions
    to 3 places and the measures to 2, then equal rows taken once.
    """
    lat = nan_to_null("latitude")
    lon = nan_to_null("longitude")
    cols = [
        "ad_id", "area_v2", "ward", "list_time", "category",
        price_in_billions("price").alias("price"),
        round_half_up(nan_to_null("price_million_per_m2"), 2).alias("price_million_per_m2"),
        round_half_up(nan_to_null("size"), 2).alias("size"),
    ]
    if with_rooms:
        cols.append(nan_to_null("rooms").alias("rooms"))
    cols += [lat.alias("latitude"), lon.alias("longitude")]
    return raw.where(lat.isNotNull() & lon.isNotNull()).select(*cols).dropDuplicates()
