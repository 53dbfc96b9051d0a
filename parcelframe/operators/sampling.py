"""Exact-size uniform sampling per stratum without sorting whole strata.

Every member gets a pseudo-random key from a seeded hash; the sample of a
stratum is its ``k`` smallest keys, which is a uniformly random ``k``-subset.
Keys are cut into 65,536 ordered buckets; per-stratum bucket counts (a small
aggregate) locate the bucket holding the k-th key, so only that one bucket
of each stratum is ranked row by row.  No task ever holds a whole stratum,
even when one stratum holds a third of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelframe.session import ensure_checkpoint_dir


def sample_per_stratum(members: DataFrame, stratum: str, member: str, size: Column, seed: int = 42) -> DataFrame:
    """Draw ``size`` members (an expression over the stratum's ``n``) from each stratum.

    ``members`` holds distinct (stratum, member) pairs.  Returns the drawn pairs.
    """
    ensure_checkpoint_dir(members.sparkSession)
    # materialised once: it feeds both the bucket counts and the final selection
    keyed = (members.withColumn("_key", F.xxhash64(F.lit(seed), F.col(stratum), F.col(member)))
             .withColumn("_bucket", F.shiftright(F.col("_key"), 48)).checkpoint())
    counts = keyed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(stratum).orderBy("_bucket")
    cum = (counts.withColumn("_n", F.sum("_c").over(Window.partitionBy(stratum)))
           .withColumn("_k", size.cast("bigint"))
           .withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_before", F.col("_upto") - F.col("_c")))
    cut = cum.where((F.col("_before") < F.col("_k")) & (F.col("_upto") >= F.col("_k"))) \
             .select(stratum, F.col("_bucket").alias("_cut"), (F.col("_k") - F.col("_before")).alias("_need"))
    j = keyed.join(cut, stratum)
    whole = j.where(F.col("_bucket") < F.col("_cut"))
    edge = j.where(F.col("_bucket") == F.col("_cut"))
    rw = Window.partitionBy(stratum, "_bucket").orderBy("_key", member)
    edge = edge.withColumn("_r", F.row_number().over(rw)).where(F.col("_r") <= F.col("_need"))
    return whole.select(stratum, member).unionByName(edge.select(stratum, member))
