"""Continuous daily summary while the raw table grows.

The stream keeps exact integer sums and counts per summary group in Spark's
state store; every micro-batch upserts the groups it changed into the summary
table (rewriting only the touched ``list_time`` partitions), where the means
are rounded half-up from those exact sums.  No row is ever dropped as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.numeric import scaled_units
from parcelframe.operators.clean import serving_rows
from parcelframe.schema import RAW_SCHEMA, SUMMARY_COLUMNS, SUMMARY_KEYS
from parcelframe.session import scratch_path
from parcelframe.sources.tables import ListingTables
from parcelframe.streaming.common import file_stream, run_available, upsert_by_partition, written_rows


def _half_up(s: Column, n: Column, in_places: int, out_places: int = 2) -> Column:
    k = 10 ** (in_places - out_places)
    num = F.abs(s) * 2 + n * k
    den = n * (2 * k)
    q = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.signum(s) * q / float(10 ** out_places)


def summary_state(clean: DataFrame) -> DataFrame:
    """Exact per-group sums and counts: the mergeable state of the daily summary."""
    parts = {"price": 3, "price_million_per_m2": 2, "size": 2}
    aggs = [F.count(F.lit(1)).alias("rows"), F.count("ad_id").alias("number_list")]
    for c, p in parts.items():
        u = scaled_units(c, p)
        aggs += [F.sum(u).alias(f"s_{c}"), F.count(u).alias(f"n_{c}")]
    return clean.groupBy(*SUMMARY_KEYS).agg(*aggs)


def finish(state: DataFrame) -> DataFrame:
    """Summary rows from the state: rounded means, NULL when any row lacked the value."""
    def mean(c: str, p: int) -> Column:
        return F.when(F.col(f"n_{c}") == F.col("rows"), _half_up(F.col(f"s_{c}"), F.col(f"n_{c}"), p))
    return state.select(*SUMMARY_KEYS,
                        mean("price", 3).alias("average_price"),
                        mean("price_million_per_m2", 2).alias("average_price_per_m2"),
                        mean("size", 2).alias("average_size"),
                        "number_list")


def start_daily_summary(spark: SparkSession, raw_path: str, target: str, checkpoint: str,
                        available_now: bool = True, fmt: str = "parquet"):
    stream = summary_state(serving_rows(file_stream(spark, raw_path, RAW_SCHEMA, fmt)))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        upsert_by_partition(finish(batch), target, SUMMARY_KEYS, "list_time", fmt)

    writer = stream.writeStream.outputMode("update").foreachBatch(sink)
    if available_now:
        return run_available(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).start()


def stream_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Consume the raw table as a stream and return the maintained summary table."""
    root = scratch_path(spark, "daily_summary")
    start_daily_summary(spark, ListingTables(spark, base).path("raw_ads"), f"{root}/table", f"{root}/checkpoint")
    schema = finish(summary_state(serving_rows(spark.createDataFrame([], RAW_SCHEMA)))).schema
    return written_rows(spark, f"{root}/table", schema).select(*SUMMARY_COLUMNS)
