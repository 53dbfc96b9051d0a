"""Small helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.session import scratch_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The stored table ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it back.

    Later steps then read columns from files that survive a lost executor,
    instead of running the plan behind ``df`` again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def hash_order(column: Column | str, seed: int = 0) -> Column:
    """A fixed pseudo-random order of rows, the same on every run and partitioning."""
    return F.xxhash64(F.lit(seed), column)
