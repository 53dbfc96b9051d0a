"""Access to the stored listing tables.

A :class:`ListingTables` points at one folder (or JDBC/other source via a
format and options) and hands out lazy DataFrames; nothing is read until an
action runs, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from parcelframe.schema import RAW_SCHEMA, TABLE_SCHEMAS

# Formats that carry their own schema; any other format is read with the declared one.
SELF_DESCRIBING = ("parquet", "orc", "delta", "iceberg", "jdbc", "catalog")

TABLE_NAMES = (
    "ad_pages", "crawl_runs", "raw_ads", "districts", "ward_info", "house_served", "summary_log",
    "ads_archive",
)


@dataclass
class ListingTables:
    """Lazy handles on the listing tables stored under ``base``.

    ``fmt`` selects the storage format; parquet tables live at
    ``{base}/{name}.parquet`` (a file or a partitioned folder).  With
    ``fmt="catalog"``, ``base`` is a database of the session catalog and
    tables are read as ``{base}.{name}``.
    """

    spark: SparkSession
    base: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        suffix = f".{self.fmt}" if self.fmt in ("parquet", "orc", "json") else ""
        return f"{self.base.rstrip('/')}/{name}{suffix}"

    def table(self, name: str, schema=None) -> DataFrame:
        if schema is None and self.fmt not in SELF_DESCRIBING:
            schema = TABLE_SCHEMAS.get(name)
        if self.fmt == "catalog":
            df = self.spark.table(f"{self.base}.{name}")
            return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]) if schema else df
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def ad_pages(self) -> DataFrame:
        return self.table("ad_pages")

    def crawl_runs(self) -> DataFrame:
        return self.table("crawl_runs")

    def raw_ads(self, declared: bool = False) -> DataFrame:
        return self.table("raw_ads", RAW_SCHEMA if declared else None)

    def districts(self) -> DataFrame:
        return self.table("districts")

    def ward_info(self) -> DataFrame:
        return self.table("ward_info")

    def house_served(self) -> DataFrame:
        return self.table("house_served")

    def summary_log(self) -> DataFrame:
        return self.table("summary_log")

    def ads_archive(self) -> DataFrame:
        return self.table("ads_archive")
