"""Monthly price index per category that holds district and size constant.

Least squares fits the log of the price per m2 by month, district and log of
the size.  Spark reduces the rows to the means and central moments of each
(category, month, district); the fit needs nothing else, so a task solves a
category from at most months times districts rows, however many ads it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.operators.clean import analysis_rows
from parcelframe.sources.tables import ListingTables

_INPUTS = ["ad_id", "area_v2", "ward", "list_time", "category", "price", "price_million_per_m2", "size", "latitude", "longitude"]


def monthly_index(ads: DataFrame) -> DataFrame:
    """(``category``, ``month``, ``n``, ``price_index``) of raw ads; a category's first month has 100.

    The index is NULL for months that the rows do not tie to the first one,
    as when no district has ads in both.
    """
    rows = analysis_rows(ads).where("price_million_per_m2 > 0 AND size > 0").select(
        "category", F.trunc("list_time", "MM").alias("month"), "area_v2",
        F.log("price_million_per_m2").alias("y"), F.log("size").alias("x"))
    cells = rows.groupBy("category", "month", "area_v2").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("y"), F.avg("x").alias("x"),
        F.var_pop("x").alias("xx"), F.covar_pop("x", "y").alias("xy"))

    def fit(c: pd.DataFrame) -> pd.DataFrame:
        months, month = np.unique(c["month"].to_numpy("datetime64[D]"), return_inverse=True)
        districts, district = np.unique(c["area_v2"], return_inverse=True)
        n = c["n"].to_numpy(float)
        # one equation per cell, weighted by its rows, and one for the sizes' spread within cells
        x = c["x"] - np.average(c["x"], weights=n)
        design = np.column_stack([np.eye(len(months))[month], np.eye(len(districts))[district], x]) * np.sqrt(n)[:, None]
        spread, slope = float((n * c["xx"]).sum()), float((n * c["xy"]).sum())
        target = np.sqrt(n) * c["y"].to_numpy()
        if spread > 0:
            design = np.vstack([design, np.append(np.zeros(design.shape[1] - 1), spread ** 0.5)])
            target = np.append(target, slope / spread ** 0.5)
        left, size, right = np.linalg.svd(design, full_matrices=False)
        known = size > 1e-9 * size[0]
        left, size, right = left[:, known], size[known], right[known]
        solution = right.T @ (left.T @ target / size)
        change = np.eye(len(months), len(solution))
        change[:, 0] -= 1
        # a difference between months is determined if the equations span it
        fixed = np.abs(change - change @ right.T @ right).max(axis=1) < 1e-6
        index = np.where(fixed, 100 * np.exp(change @ solution), np.nan)
        return pd.DataFrame({"category": c["category"].iloc[0], "month": months.astype(object),
                             "n": np.bincount(month, n).astype(np.int64), "price_index": index})

    fitted = cells.groupBy("category").applyInPandas(fit, "category long, month date, n long, price_index double")
    return fitted.withColumn("price_index", F.nanvl("price_index", F.lit(None).cast("double")))


def quality_adjusted_price_index(spark: SparkSession, base: str) -> DataFrame:
    """The monthly price index over the raw table and its archive under ``base``."""
    t = ListingTables(spark, base)
    return monthly_index(t.raw_ads().select(*_INPUTS).unionByName(t.ads_archive().select(*_INPUTS)))
