"""Vector searches against brute force, with odd, equal and empty vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelframe.llm import exact_search, partition_search
from parcelframe.llm.vectors import usable_vectors


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in enumerate(rows)],
                                 "vec_id long, embedding array<float>")


def test_unusable_vectors_take_no_part(spark):
    rows = [[1, 2], None, [], [None, 1], [float("nan"), 1], [float("inf"), 1], [0, 0], [3, 4], [1, 2, 3]]
    assert sorted(r["vec_id"] for r in usable_vectors(vectors(spark, rows)).collect()) == [0, 6, 7]
    assert sorted(r["vec_id"] for r in usable_vectors(vectors(spark, rows), allow_zero=False).collect()) == [0, 7]
    assert usable_vectors(vectors(spark, [])).count() == 0


def test_largest_products_equal_brute_force_with_ties(spark):
    rows = np.random.default_rng(0).integers(-6, 7, (300, 8))
    rows[100:200] = rows[0]
    whole = usable_vectors(vectors(spark, rows))
    got = exact_search.largest_products(whole, F.col("vec_id") % 20 == 0, 7, block_rows=70, query_rows=4).collect()
    expected = [(q, n, int(j), int(rows[j] @ rows[q])) for q in range(0, 300, 20)
                for n, j in enumerate([j for j in np.lexsort((np.arange(300), -(rows @ rows[q]))) if j != q][:7], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    twice = exact_search.largest_products(usable_vectors(vectors(spark, rows).union(vectors(spark, rows))), F.col("vec_id") % 20 == 0, 7)
    assert sorted(map(tuple, twice.collect())) == sorted(expected)
    assert exact_search.largest_products(whole.limit(0), F.lit(True), 7).count() == 0


def test_runs_of_similar_candidates_keep_results_exact():
    rng = np.random.default_rng(2)
    rows = np.round(64 * (rng.normal(size=(30, 16))[rng.integers(0, 30, 4000)] * 3 + 0.1 * rng.normal(size=(4000, 16))))
    pivots = exact_search.choose_pivots(rows[:500])
    d = np.linalg.norm(rows[:, None] - pivots, axis=2)
    ids, start = np.arange(4000), np.full(40, -np.inf)
    at, found, scores = exact_search.top_in_block(ids[:40], rows[:40], d[:40], start, ids, rows, d, 5, run=50)
    for q in range(40):
        products = rows @ rows[q]
        best = [j for j in np.lexsort((ids, -products)) if j != q][:5]
        assert found[at == q].tolist() == best and scores[at == q].tolist() == products[best].tolist()


def test_near_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.2 * rng.normal(size=(3000, 16))
    table = usable_vectors(vectors(spark, rows), allow_zero=False)
    got = partition_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, 10, block_rows=200, query_rows=20).collect()
    hits = 0
    for q in range(0, 3000, 50):
        true = {j for j in np.argsort(np.linalg.norm(rows - rows[q], axis=1))[:11].tolist() if j != q}
        hits += len(true & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hits >= 0.9 * 600 and len(got) == 600


@pytest.mark.parametrize("n", [2, 5, 40])
def test_few_equal_vectors_all_find_each_other(spark, n):
    got = partition_search.nearest_vectors(usable_vectors(vectors(spark, [[1, 2]] * n)), F.col("vec_id") >= 0, 10).collect()
    others = lambda q: [j for j in range(n) if j != q][:10]
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == [(q, i, j) for q in range(n) for i, j in enumerate(others(q), 1)]


def test_a_small_table_is_searched_whole(spark):
    got = partition_search.nearest_vectors(usable_vectors(vectors(spark, [[0, 1], [0, 2], [0, 1]])), F.col("vec_id") == 0, 10)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 2, 0.0), (0, 2, 1, 1.0)]
