"""Exact search for the largest inner products, with a table of distances to pivots.

Every vector's distances to the same few pivots are computed once.  By the
triangle inequality the largest difference between a query's and a
candidate's distances bounds their own distance from below, and with both
lengths this bounds their inner product from above.

Candidates with similar distances form small runs with one bound.  Runs are
evaluated in the order of their bounds, each as one matrix product with all
queries that it could still matter to, until no run that is left can reach any
result.  A query starts with the score that it surely reaches, known from a
sample, so that no block of candidates starts from nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import hash_order, read_table, staged
from parcelframe.llm.vectors import best_per_query, blocks_for, in_block, matrix, usable_vectors

PIVOTS = 24


def choose_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` vectors of the sample, each as far as possible from those before it."""
    chosen = [0]
    nearest = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(n, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``d``, the distances of every vector ``v`` to the pivots."""
    @F.pandas_udf("array<double>")
    def distances(v: pd.Series) -> pd.Series:
        rows = matrix(v)
        return pd.Series(list(np.stack([np.linalg.norm(rows - p, axis=1) for p in pivots], axis=1)))

    return vectors.withColumn("d", distances("v"))


def best_of_each(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best results of every query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    ordered = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def top_in_block(own: np.ndarray, queries: np.ndarray, query_d: np.ndarray, least: np.ndarray, ids: np.ndarray,
                 rows: np.ndarray, d: np.ndarray, k: int, run: int = 400) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the query, id, inner product) of what can be among the ``k`` best of ``rows`` for each query.

    ``own`` are the queries' ids, ``least`` the scores they surely reach, and
    ``query_d`` and ``d`` distances to the pivots.  All numbers are whole, so
    products are exact.
    """
    order = np.lexsort((d.min(axis=1), d.argmin(axis=1)))
    ids, rows, d = ids[order], rows[order], d[order]
    starts = np.arange(0, len(ids), run)
    low, high = np.minimum.reduceat(d, starts), np.maximum.reduceat(d, starts)
    longest = np.maximum.reduceat(np.einsum("ij,ij->i", rows, rows), starts)
    apart = np.zeros((len(queries), len(starts)))
    for mine, a, b in zip(query_d.T, low.T, high.T):
        np.maximum(apart, np.maximum(a - mine[:, None], mine[:, None] - b), out=apart)
    bound = (np.einsum("ij,ij->i", queries, queries)[:, None] + longest - apart * apart) / 2
    bound += 1e-6 * (1 + np.abs(bound))  # more than rounding can take away
    reach, kept, fresh = least.copy(), (np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)), []

    def settle() -> None:
        nonlocal kept
        found = tuple(map(np.concatenate, zip(kept, *fresh)))
        best = best_of_each(*found, k)
        kept = tuple(x[best] for x in found)
        fresh.clear()
        full, last = np.bincount(kept[0], minlength=len(own)) == k, np.full(len(own), np.inf)
        np.minimum.at(last, kept[0], kept[2])
        reach[full] = np.maximum(reach[full], last[full])

    for at in np.argsort(-bound.max(axis=0)):
        open_ = np.flatnonzero(bound[:, at] >= reach)
        if len(open_):
            part = slice(starts[at], starts[at] + run)
            products = queries[open_] @ rows[part].T
            q, x = np.nonzero(products >= reach[open_, None])
            other = ids[part][x] != own[open_[q]]
            q, x = q[other], x[other]
            fresh.append((open_[q], ids[part][x], products[q, x]))
            if sum(len(f[0]) for f in fresh) > k * len(own):
                settle()
    settle()
    return kept


def largest_products(vectors: DataFrame, is_query, k: int, block_rows: int = 20_000, query_rows: int = 8_000,
                     sample_rows: int = 2_000) -> DataFrame:
    """For each row of ``vectors`` where ``is_query`` holds, the ``k`` others with the largest inner product.

    ``vectors`` has ``vec_id`` and whole-numbered ``v``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.
    Queries and candidates meet block by block, so no task holds more than one
    block of each.  A row is never compared with rows of its own id.  Pivots and
    first scores come from ``sample_rows`` rows.  An empty table gives no rows.
    """
    sample = vectors.orderBy(hash_order("vec_id"), "vec_id").limit(sample_rows).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = vectors.sparkSession.sparkContext.broadcast((sample["vec_id"].to_numpy(), matrix(sample["v"])))

    @F.pandas_udf("double")
    def surely_reached(vec_id: pd.Series, v: pd.Series) -> pd.Series:
        ids, rows = known.value
        products = np.where(vec_id.to_numpy()[:, None] == ids, -np.inf, matrix(v) @ rows.T)
        return pd.Series(np.partition(products, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(v), -np.inf))

    table = staged(pivot_table(vectors, choose_pivots(known.value[1])), "pivot_table")
    queries = table.where(is_query).withColumn("least", surely_reached("vec_id", "v"))
    blocks, query_blocks = blocks_for(table.count(), block_rows), blocks_for(queries.count(), query_rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", in_block(query_blocks, 1)).withColumn("c", every(blocks))
    right = table.withColumn("c", in_block(blocks)).withColumn("q", every(query_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        own = left["vec_id"].to_numpy()
        at, ids, scores = top_in_block(own, matrix(left["v"]), matrix(left["d"]), left["least"].to_numpy(),
                                       right["vec_id"].to_numpy(), matrix(right["v"]), matrix(right["d"]), k)
        return pd.DataFrame({"query_id": own[at], "vec_id": ids, "score": scores.astype(np.int64)})

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInPandas(search, "query_id long, vec_id long, score long")
    return best_per_query(found, k, largest=True)


def top_products(spark: SparkSession, base: str, scale: int = 64, every: int = 20, k: int = 20) -> DataFrame:
    """The best matches of every ``every``-th vector among all vectors, in whole steps of ``1/scale``."""
    whole = usable_vectors(read_table(spark, base, "embeddings")).withColumn(
        "v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    return largest_products(whole, F.col("vec_id") % every == 0, k)
