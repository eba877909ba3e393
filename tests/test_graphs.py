"""Test graph and fuzzy matching operators against brute-force results."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import levenshtein

from loamstar.operators.fuzzy import find_one_edit_pairs
from loamstar.operators.graphs import (
    bipartite_pagerank,
    connected_components,
    find_cooccurring_pairs,
)
from tests.helpers import sort_rows, collect_sorted_rows


def test_connected_components_of_long_chains_star_and_cycle(spark):
    shuffled = random.Random(1).sample(range(1000, 1400), 400)
    edges = [
        *itertools.pairwise(range(500)),
        *itertools.pairwise(shuffled),
        *((2999, n) for n in range(2000, 2300)),
    ]
    edges += [(-1, -2), (-2, -3), (-3, -1), (-3, -1), (7777, 7777)]
    components = [range(500), shuffled, [2999, *range(2000, 2300)], [-1, -2, -3]]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ) == sort_rows(expected)


def test_connected_components_removes_only_its_intermediate_checkpoints(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (other_job_dir := tmp_path / "of-another-job").mkdir()
    components = connected_components(
        session.range(100).selectExpr("id", "id + 1 AS next")
    )
    assert other_job_dir.exists() and len(list(tmp_path.iterdir())) == 2
    assert collect_sorted_rows(components) == sort_rows(
        (node, 0) for node in range(1, 101)
    )


@pytest.mark.parametrize("steps", [0, 3, 6, 11])
def test_bipartite_pagerank_matches_full_power_iteration(spark, steps):
    edges = [(1, 1), (1, 2), (2, 1), (3, 1), (3, 3), (4, 4)]
    directed_edges = [(("user", u), ("plant", p)) for u, p in edges]
    directed_edges += [(target, source) for source, target in directed_edges]
    degree = Counter(source for source, _ in directed_edges)
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(steps):
        scores = {
            node: 0.15 / len(degree)
            + 0.85 * sum(scores[s] / degree[s] for s, t in directed_edges if t == node)
            for node in degree
        }
    result = bipartite_pagerank(
        spark.createDataFrame(edges, "u long, p long"), "p", "u", steps, 0.85
    )
    assert {row.p: row.score for row in result.collect()} == pytest.approx(
        {p: scores["plant", p] for _, p in edges}
    )


@pytest.mark.parametrize("seed", range(3))
def test_cooccurring_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    baskets = [
        sorted(rng.sample(range(30), rng.choice([1, 2, 3, 3, 5, 12, 20])))
        for _ in range(25)
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    edges = spark.createDataFrame(
        [(u, p) for u, basket in enumerate(baskets) for p in basket], "u long, p long"
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert collect_sorted_rows(find_cooccurring_pairs(edges, "u", "p")) == sort_rows(
        expected
    )


def test_cooccurrence_counts_hot_key_without_enumerating_its_pairs(spark):
    hot_edges = spark.range(300_000).selectExpr("0L AS u", "id AS p")
    edges = hot_edges.union(
        spark.createDataFrame(
            [(1, 5), (1, 9), (2, 5), (2, 9), (3, 5), (3, 6)], "u long, p long"
        )
    )
    assert collect_sorted_rows(find_cooccurring_pairs(edges, "u", "p")) == [
        (5, 6, 2, 4, 2),
        (5, 9, 3, 4, 3),
    ]


def test_finds_single_edit_at_any_position_in_short_and_long_strings(spark):
    rng = random.Random(4)
    reference_names = {
        "".join(rng.choices("ab🌱", k=length))
        for length in [1, 2, 3, 4, 63, 64, 65, 200] * 4
    }
    input_names = set(reference_names)
    for name in sorted(reference_names):
        for _ in range(12):
            pos = rng.randrange(len(name) + 1)
            input_names.add(
                name[:pos]
                + rng.choice(["", "a", "é", "éé"])
                + name[pos + rng.randrange(3) :]
            )
    left = spark.createDataFrame([(name,) for name in input_names], "typed string")
    right = spark.createDataFrame(
        [(name,) for name in reference_names], "listed string"
    )
    all_pairs = spark.createDataFrame(
        list(itertools.product(input_names, reference_names)),
        "typed string, listed string",
    )
    expected = collect_sorted_rows(
        all_pairs.filter(levenshtein("typed", "listed") == 1)
    )
    assert len(expected) > 100
    assert collect_sorted_rows(find_one_edit_pairs(left, right)) == expected
