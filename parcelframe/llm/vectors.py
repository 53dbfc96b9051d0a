"""Helpers for searches over stored vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from parcelframe.llm.common import hash_order


def usable_vectors(vectors: DataFrame, allow_zero: bool = True) -> DataFrame:
    """(``vec_id``, ``v``) of vectors without null or non-finite components, as doubles.

    Empty vectors and those of another length than most are left out, and so
    are all-zero ones unless ``allow_zero``.  Equal rows count once; different
    vectors of one id all take part.
    """
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    if not allow_zero:
        doubles = doubles.where(F.exists("v", lambda x: x != 0))
    usual = doubles.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return doubles.where(F.size("v") == (usual["n"] if usual else 0)).distinct()


def blocks_for(rows: int, size: int) -> int:
    """How many blocks of about ``size`` rows hold ``rows`` rows."""
    return max(1, math.ceil(rows / size))


def in_block(blocks: int, seed: int = 0):
    """A row's block, by its id."""
    return F.pmod(hash_order("vec_id", seed), F.lit(blocks)).cast("int")


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def best_per_query(found: DataFrame, k: int, largest: bool) -> DataFrame:
    """The ``k`` best of the partial results of each query, ties to the smaller ``vec_id``, with their rank."""
    order = W.Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
