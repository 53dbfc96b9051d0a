"""Writers for the stored tables.

File tables are partitioned by ``list_time`` so that a refresh since a mark
prunes to the days it needs.  Overwrites of a subset of days use Spark's
dynamic partition overwrite.  Errors propagate: a failed write fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _writer(df: DataFrame, fmt: str, mode: str, partition_by: list[str] | None, options: dict | None):
    if partition_by:
        # gathers a small partition's rows in one file and still splits a large one's
        df = df.hint("rebalance", *partition_by)
    w = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def append_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, options: dict | None = None) -> None:
    """Append rows to a file table."""
    _writer(df, fmt, "append", partition_by, options).save(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None, options: dict | None = None) -> None:
    """Replace a whole file table."""
    _writer(df, fmt, "overwrite", partition_by, {**(options or {}), "partitionOverwriteMode": "static"}).save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                         options: dict | None = None) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    _writer(df, fmt, "overwrite", partition_by, {**(options or {}), "partitionOverwriteMode": "dynamic"}).save(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str],
               batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Write to a JDBC table with batched inserts; ``mode`` is ``append`` or ``overwrite``.

    ``num_partitions`` caps the number of concurrent connections.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    (df.write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
     .options(**properties).save())
