"""Tests for approximate nearest neighbour search, compared with brute-force results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from loamstar.llm import neighbours
from loamstar.llm.neighbours import build_vector_index, nearest_neighbours


def search(spark, rows, query_filter="true", k=20, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.withColumns(
        {name: lit("extra") for name in ("vector", "leaf", "score", "rank", "query_id")}
    )
    index = build_vector_index(df, **options)
    results = defaultdict(list)
    for row in (
        nearest_neighbours(index, df.filter(query_filter), k).orderBy("rank").collect()
    ):
        results[row.query_id].append(row)
    assert all(
        [row.rank for row in matches] == list(range(1, len(matches) + 1))
        for matches in results.values()
    )
    return index, results


def exact_nearest_neighbours(vectors, query_id, k=20):
    scores = (vectors * vectors[query_id]).sum(axis=1)
    return [
        vec_id for vec_id in np.argsort(-scores, kind="stable") if vec_id != query_id
    ][:k]


@pytest.mark.parametrize("clustered", [True, False])
def test_recall_generalises_beyond_calibration_queries(spark, monkeypatch, clustered):
    monkeypatch.setattr(neighbours, "SHELF_VECTORS", 2000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 16))
    vectors += 4 * clustered * rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
    vectors *= rng.uniform(0.5, 2, (6000, 1))
    index, results = search(
        spark,
        list(enumerate(vectors.tolist())),
        "vec_id % 10 = 0",
        leaf_size=32,
        sample_size=3000,
    )
    assert index.sizes.sum() == 6000
    hits = [
        len(
            {row.vec_id for row in results[q]} & {*exact_nearest_neighbours(vectors, q)}
        )
        for q in range(0, 6000, 10)
    ]
    assert np.mean(hits) / 20 >= 0.93
    assert results[0][0].visited_leaves < np.count_nonzero(index.sizes) * (
        0.2 if clustered else 0.6
    )
    for query_id, matches in results.items():
        assert [row.score for row in matches] == pytest.approx(
            vectors[[row.vec_id for row in matches]] @ vectors[query_id]
        )


def test_duplicate_vectors_span_partitions_and_ties_break_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHELF_VECTORS", 100)
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = 5 * vectors[0]
    index, results = search(spark, list(enumerate(vectors.tolist())), "vec_id % 30 = 0")
    assert index.vectors.groupBy("shelf").count().agg(F.max("count")).first()[0] < 150
    for query_id in range(0, 900, 30):
        assert [row.vec_id for row in results[query_id]] == exact_nearest_neighbours(
            vectors, query_id
        )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.5]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 4),
    ]
    _, results = search(spark, rows)
    assert {
        query_id: [(row.vec_id, row.score) for row in matches]
        for query_id, matches in results.items()
    } == {
        1: [(2, 3.0), (3, 0.0)],
        2: [(1, 3.0), (3, -3.0)],
        3: [(1, 0.0), (2, -3.0)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no rows", "only the query"])
def test_returns_no_results_without_candidates(spark, rows):
    assert not search(spark, rows)[1]
