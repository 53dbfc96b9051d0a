"""High-water marks: the largest ``list_time`` of a stored table."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark_column(df: DataFrame, column: str = "list_time") -> Column:
    """The table's mark as a scalar-subquery column, evaluated once per query."""
    return df.select(F.max(column)).scalar()


def mark_value(df: DataFrame, column: str = "list_time") -> datetime.date | None:
    """Read the mark once to the driver (one row), e.g. before writing to the same table."""
    return df.agg(F.max(column).alias("m")).first()["m"]
