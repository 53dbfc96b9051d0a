"""JDBC reads: pushed-down scalar queries and partitioned dimension scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Let the database evaluate ``query`` (for example ``select max(list_time) ...``)."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
