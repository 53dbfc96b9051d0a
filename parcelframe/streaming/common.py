"""Stream sources and idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelframe.session import ensure_checkpoint_dir
from parcelframe.sources.sinks import overwrite_partitions


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the cluster's file system holds a single file, not a folder, under ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the cluster's file system holds anything under ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def written_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream has written under ``path``; no rows if it had nothing to write."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a table: a folder, or a single file given by its path."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        # a single-file table: watch its folder for files of that name
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def upsert_by_partition(batch: DataFrame, target: str, keys: list[str], partition_col: str,
                        fmt: str = "parquet") -> None:
    """Replace rows of ``target`` whose ``keys`` appear in ``batch``, rewriting only touched partitions.

    Existing rows of the touched partitions are merged with the batch and
    staged through a reliable checkpoint, then those partitions are
    overwritten.  Re-running the same batch gives the same table.
    """
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    batch = batch.checkpoint()
    touched = batch.select(partition_col).distinct()
    merged = batch
    if exists(spark, target):  # not before the first batch
        old = (spark.read.format(fmt).schema(batch.schema).load(target).join(touched, partition_col, "left_semi")
               .join(batch.select(*keys), keys, "left_anti"))
        merged = old.select(*batch.columns).unionByName(batch)
    overwrite_partitions(merged.checkpoint(), target, [partition_col], fmt)


def run_available(query_builder, checkpoint: str):
    """Start a stream that consumes everything available now, wait for it, and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
