"""Approximate nearest neighbours over learned partitions.

On a sample of the vectors a graph links each to its nearest neighbours.  The
graph is cut into parts of nearly equal size with few links between them, and
a small neural network learns which parts a vector's neighbours lie in (Dong
et al., 2020).  The network files every vector under its most probable part
and sends a query to several; what it meets there is ranked by true distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import hash_order, read_table, staged
from parcelframe.llm.vectors import best_per_query, blocks_for, in_block, matrix, usable_vectors


def neighbour_graph(rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` nearest other rows of each row."""
    squares, out = np.einsum("ij,ij->i", rows, rows), []
    for at in range(0, len(rows), 500):
        d = squares - 2 * rows[at:at + 500] @ rows.T
        d[np.arange(len(d)), np.arange(at, at + len(d))] = np.inf
        out.append(np.argpartition(d, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(rows: np.ndarray, links: np.ndarray, parts: int, slack: float = 1.1, passes: int = 12) -> np.ndarray:
    """A part for each row: halved along the widest directions, then moved to where most neighbours are.

    No part grows beyond ``slack`` times the mean.
    """
    part = np.zeros(len(rows), int)
    groups = [np.arange(len(rows))]
    while len(groups) < parts:
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        centred = rows[group] - rows[group].mean(axis=0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = group[np.argsort(along, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for i, group in enumerate(groups):
        part[group] = i
    sizes, most = np.bincount(part, minlength=parts), slack * len(rows) / parts
    both = [[] for _ in rows]  # links count in either direction
    for i, near in enumerate(links):
        for j in near:
            both[i].append(j)
            both[j].append(i)
    for _ in range(passes):
        moved = 0
        for i, near in enumerate(both):
            votes = np.bincount(part[near], minlength=parts)
            votes[(sizes >= most) & (np.arange(parts) != part[i])] = -1
            to = int(votes.argmax())
            if votes[to] > votes[part[i]]:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that tells how probable each part is for a vector."""

    mean: np.ndarray
    spread: float
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """One row of probabilities for each vector."""
        w, b, v, c = self.layers
        out = np.maximum((rows - self.mean) / self.spread @ w + b, 0) @ v + c
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def fit_router(rows: np.ndarray, parts: int, neighbours: int = 10, hidden: int = 128, rounds: int = 60,
               seed: int = 3) -> Router:
    """Cut the sample's neighbour graph into ``parts`` and learn which of them hold a vector's neighbours.

    Few ``rounds`` keep the probabilities honest for vectors outside the sample.
    """
    links = neighbour_graph(rows, min(neighbours, len(rows) - 1))
    part = balanced_parts(rows, links, parts)
    near = np.column_stack([part, part[links]])
    target = np.zeros((len(rows), parts))
    np.add.at(target, (np.arange(len(rows))[:, None], near), 1 / near.shape[1])
    rng = np.random.default_rng(seed)
    size = rows.shape[1]
    router = Router(rows.mean(axis=0), float(rows.std()) or 1.0, (
        rng.normal(0, (2 / size) ** 0.5, (size, hidden)), np.zeros(hidden),
        rng.normal(0, (1 / hidden) ** 0.5, (hidden, parts)), np.zeros(parts)))
    x, (w, b, v, c) = (rows - router.mean) / router.spread, router.layers
    memory = [(np.zeros_like(p), np.zeros_like(p)) for p in router.layers]
    for t in range(1, rounds + 1):
        inner = np.maximum(x @ w + b, 0)
        out = inner @ v + c
        chance = np.exp(out - out.max(axis=1, keepdims=True))
        gap = (chance / chance.sum(axis=1, keepdims=True) - target) / len(x)
        back = gap @ v.T * (inner > 0)
        for p, g, (m, s) in zip(router.layers, (x.T @ back, back.sum(0), inner.T @ gap, gap.sum(0)), memory):  # Adam
            m *= 0.9
            m += 0.1 * g
            s *= 0.99
            s += 0.01 * g * g
            p -= 0.01 * m / (1 - 0.9 ** t) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)
    return router


def nearest_in_block(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and Euclidean distances of the ``k`` rows nearest to one query, other than itself."""
    gap = rows - query
    d = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    other = ids != own
    ids, d = ids[other], d[other]
    if len(d) > k:
        near = d <= np.partition(d, k - 1)[k - 1]  # with all ties
        ids, d = ids[near], d[near]
    order = np.lexsort((ids, d))[:k]
    return ids[order], d[order]


def nearest_vectors(vectors: DataFrame, is_query, k: int, mass: float = 0.97, sample_rows: int = 6_000,
                    sample_per_part: int = 100, block_rows: int = 20_000, query_rows: int = 5_000) -> DataFrame:
    """For each row of ``vectors`` where ``is_query`` holds, ``k`` near others: ``query_id``, ``rank``, ``vec_id``, ``score``.

    There are as many parts as the cube root of the number of vectors, so that
    the router stays small for any table.  It is fitted on ``sample_rows``
    vectors, or ``sample_per_part`` for each part if that is more.  A query visits
    the most probable parts until they hold its neighbours with probability
    ``mass`` and more than ``k`` vectors.  Clustered vectors thus need few
    visits, vectors without any structure most parts.  Parts are searched in
    blocks of ``block_rows`` for ``query_rows`` queries at a time, however many
    vectors are alike.  An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    parts = max(1, round(vectors.count() ** (1 / 3)))
    sample = vectors.orderBy(hash_order("vec_id"), "vec_id").limit(max(sample_rows, sample_per_part * parts)).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = spark.sparkContext.broadcast(fit_router(matrix(sample["v"]), parts)) if parts > 1 else None
    chances = lambda v: router.value.chances(matrix(v)) if router else np.ones((len(v), 1))

    @F.pandas_udf("int")
    def home(v: pd.Series) -> pd.Series:
        return pd.Series(chances(v).argmax(axis=1))

    index = staged(vectors.withColumn("part", home("v")), "learned_partitions")
    sizes = np.zeros(parts, np.int64)
    for part, n in index.groupBy("part").count().collect():
        sizes[part] = n

    @F.pandas_udf("array<int>")
    def visits(v: pd.Series) -> pd.Series:
        chance = chances(v)
        order = np.argsort(-chance, axis=1, kind="stable")
        before = np.cumsum(np.take_along_axis(chance, order, 1), axis=1) - np.take_along_axis(chance, order, 1)
        held = np.cumsum(sizes[order], axis=1) - sizes[order]
        return pd.Series([row[wanted] for row, wanted in zip(order, (before < mass) | (held <= k))])

    blocks = F.array(*[F.lit(blocks_for(int(n), block_rows)) for n in sizes])
    queries = index.where(is_query)
    query_blocks = blocks_for(queries.count(), query_rows)
    left = (queries.select("vec_id", "v", in_block(query_blocks, 1).alias("q"), F.explode(visits("v")).alias("part"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("part")) - 1))))
    right = (index.withColumn("block", F.pmod(hash_order("vec_id"), F.get(blocks, F.col("part"))).cast("int"))
             .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if not right.empty:
            ids, rows = right["vec_id"].to_numpy(), matrix(right["v"])
            for own, query in zip(left["vec_id"], left["v"]):
                found, score = nearest_in_block(query, own, ids, rows, k)
                out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": score}))
        return pd.concat(out)

    found = (left.groupBy("part", "block", "q").cogroup(right.groupBy("part", "block", "q"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    return best_per_query(found, k, largest=False)


def near_vectors(spark: SparkSession, base: str, every: int = 100, k: int = 10) -> DataFrame:
    """The nearest found neighbours of every ``every``-th vector among all vectors."""
    vectors = usable_vectors(read_table(spark, base, "embeddings"), allow_zero=False)
    return nearest_vectors(vectors, F.col("vec_id") % every == 0, k)
