"""Tests for the Jaccard join with grouped prefix filtering, checked against an all-pairs comparison."""

import random

import pytest

from loamstar.llm import jaccard
from loamstar.llm.jaccard import near_duplicate_components, similar_pairs
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.brute_force import components, get_shingles, find_similar_pairs
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
    apply_random_edits,
    random_words,
)


def assert_components_correct(spark, rows, width=5, percent=80):
    result_df = near_duplicate_components(documents(spark, rows), width, percent / 100)
    component_ids = components(rows, width, percent)
    expected = sort_rows(
        (row[0], len(get_shingles(row[1], width)), component_ids[row]) for row in rows
    )
    assert (
        collect_sorted_rows(result_df.select("doc_id", "n_shingles", "component_id"))
        == expected
    )
    assert_extra_columns_preserved(result_df)


def test_edge_case_rows_match_brute_force(spark):
    boundary_rows = [
        (2001, "p q r s t u v w"),
        (2002, "p q r s t u v w x"),
        (2003, "p q r s t u v"),
    ]
    rows = make_edge_case_rows() + boundary_rows
    assert [components(rows)[row] for row in boundary_rows] == [2001, 2001, 2003]
    assert_components_correct(spark, rows)


def test_finds_edges_missed_by_leaders_in_dense_small_sets(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(4, 9))))
        for doc_id in range(300)
    ]
    assert_components_correct(spark, rows, width=1, percent=70)


def test_empty_input_returns_no_rows(spark):
    assert_components_correct(spark, [])


def test_verification_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(5)
    original = random_words(rng, 150)
    rows = list(
        enumerate(" ".join(apply_random_edits(rng, original, 1)) for _ in range(600))
    )
    original_verify, pair_counts = jaccard._verify, []

    def verify_spy(pairs, index):
        pair_counts.append(pairs.count())
        return original_verify(pairs, index)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    assert_components_correct(spark, rows)
    assert sum(pair_counts) < 10 * len(rows)


def test_avoids_all_pairs_join_for_clusters_just_below_threshold(spark, monkeypatch):
    rng = random.Random(7)
    template, mixed_prefix, excerpt_source, common_prefix = (
        random_words(rng, 104) for _ in range(4)
    )
    texts = [template + random_words(rng, rng.randint(15, 22)) for _ in range(200)]
    # Only the documents with short suffixes are similar to each other.
    texts += [
        mixed_prefix + random_words(rng, suffix_length)
        for suffix_length in (10, 20)
        for _ in range(100)
    ]
    # The excerpt passes the length and prefix filters for all of these documents but is similar to none.
    texts += [excerpt_source + random_words(rng, 18) for _ in range(150)] + [
        excerpt_source[:94] + template[:14]
    ]
    for suffix in (random_words(rng, 14), random_words(rng, 14)):
        texts += [common_prefix + suffix + random_words(rng, 2) for _ in range(100)]
    original_group_pairs = jaccard._group_pairs
    join_row_counts = []

    def group_pairs_spy(left_df, right_df):
        join_row_counts.append(
            left_df.select("shingle")
            .join(right_df.select("shingle"), "shingle")
            .count()
        )
        return original_group_pairs(left_df, right_df)

    monkeypatch.setattr(jaccard, "_group_pairs", group_pairs_spy)
    # A near-duplicate of each text puts its otherwise unique shingles in its prefix, preventing large groups.
    rows = list(
        enumerate(
            " ".join(words + suffix) for words in texts for suffix in ([], ["more"])
        )
    )
    assert_components_correct(spark, rows)
    assert sum(join_row_counts) < 40 * len(rows)


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    rows = list(
        {
            doc_id: text
            for doc_id, text in make_edge_case_rows(seed=6)
            if doc_id is not None
        }.items()
    )
    min_id_by_shingles = {}
    for doc_id, text in sorted(rows):
        min_id_by_shingles.setdefault(get_shingles(text), doc_id)
    class_ids = {
        row: min_id_by_shingles[get_shingles(row[1])]
        for row in rows
        if get_shingles(row[1])
    }
    expected = {
        (*sorted([class_ids[a], class_ids[b]]), similarity)
        for a, b, similarity in find_similar_pairs(rows)
        if similarity < 1
    }
    edges_df, classes_df = similar_pairs(documents(spark, rows))
    assert collect_sorted_rows(edges_df) == sort_rows(expected)
    assert collect_sorted_rows(classes_df) == sort_rows(
        (row[0], class_id) for row, class_id in class_ids.items()
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        near_duplicate_components(documents(spark, []), similarity=0)
