"""The daily summary: averages and counts per place, day and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.numeric import (
    mean_half_up,
    mean_or_null_if_any_missing,
    scaled_units,
)
from parcelframe.schema import SUMMARY_KEYS


def daily_summary(clean: DataFrame, keys: list[str] | None = None, missing: str = "propagate") -> DataFrame:
    """Group cleaned rows and average price, price per m2 and size.

    Means are exact (integer arithmetic on the rounded inputs) and rounded
    half-up to 2 places.  With ``missing='propagate'`` a mean is NULL when any
    row of its group lacks the value; ``'skip'`` averages the present values.
    ``number_list`` counts rows with an ``ad_id``; repeated rows all count.
    """
    keys = keys or SUMMARY_KEYS
    mean = mean_or_null_if_any_missing if missing == "propagate" else mean_half_up
    return clean.groupBy(*keys).agg(
        mean(scaled_units("price", 3), 3, 2).alias("average_price"),
        mean(scaled_units("price_million_per_m2", 2), 2, 2).alias("average_price_per_m2"),
        mean(scaled_units("size", 2), 2, 2).alias("average_size"),
        F.count("ad_id").alias("number_list"),
    )


def newest_first(summary: DataFrame) -> DataFrame:
    """Order a summary by day, newest first; other keys make the order stable."""
    others = [k for k in SUMMARY_KEYS if k != "list_time" and k in summary.columns]
    return summary.orderBy(F.col("list_time").desc(), *others)
