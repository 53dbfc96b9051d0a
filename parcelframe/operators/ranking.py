"""Top-k per group with ties kept at the cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group: list[str], score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows in the group with a higher score) is at most ``k``."""
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).where(F.col(rank_col) <= k)
