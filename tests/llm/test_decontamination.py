"""Tests for the positional index and benchmark overlap, compared with a brute-force scan."""

import random

import pytest

from loamstar.llm import postings
from loamstar.llm.decontamination import flag_contamination
from loamstar.llm.postings import build_index, open_index
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.brute_force import benchmark_overlap
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
    apply_random_edits,
)


def assert_flags_correct(spark, rows, items):
    flagged_df = flag_contamination(
        documents(spark, rows),
        documents(spark, items).withColumnRenamed("doc_id", "item_id"),
    )
    expected = sort_rows(
        (doc_id, n_words, n_hit, matched_items, n_hit > 0 and 20 * n_hit >= n_words)
        for doc_id, text in rows
        for n_words, n_hit, matched_items in [benchmark_overlap(text, items)]
    )
    assert (
        collect_sorted_rows(
            flagged_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
        )
        == expected
    )
    assert_extra_columns_preserved(flagged_df, "n_words", "items")


def make_edge_case_items(rows):
    rng = random.Random(2)
    sources = rng.sample(
        [text.split() for _, text in rows if len(text or "") > 800 and " " in text], 15
    )
    excerpts = [
        "; ".join(apply_random_edits(rng, words[5 : rng.randint(12, 60)], 1))
        for words in sources
    ]
    edge_cases = [
        None,
        "",
        "?!",
        "TWO, three",
        "again " * 20,
        "and again " * 10,
        "CAFÉ crème",
        "café crème",
        "an",
    ]
    return [
        *enumerate(excerpts + edge_cases),
        (100, excerpts[0]),
        (100, excerpts[1]),
        (2, excerpts[2]),
        (None, "345"),
    ]


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows()
    assert_flags_correct(spark, rows, make_edge_case_items(rows))


def test_multiple_segments_and_phrase_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(postings, "SEGMENT_BYTES", 1)
    monkeypatch.setattr(postings, "BLOCK_TERMS", 2000)
    monkeypatch.setattr("loamstar.llm.frames.BATCH_BYTES", 20_000)
    rows = make_edge_case_rows(seed=2)
    assert_flags_correct(spark, rows, make_edge_case_items(rows))


def test_flags_five_percent_overlap_without_matching_across_documents(spark):
    rows = [
        (1, "x y" + " z" * 38),
        (2, "x y" + " z" * 39),
        *[(doc_id, "y z x") for doc_id in range(3, 12)],
    ]
    assert_flags_correct(spark, rows, [(7, "X-Y")])


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    assert_flags_correct(spark, rows, items)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_stored_index_returns_minimal_matching_spans(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(30)) for _ in range(30)
    ]
    phrases = [rng.choices("abcdef", k=rng.randint(1, 4)) for _ in range(40)]

    def contains_subsequence(words, terms):
        remaining = iter(words)
        return all(term in remaining for term in terms)

    expected = [
        (phrase_id, doc_id, start, end)
        for phrase_id, terms in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words))
        for end in range(start + 1, min(start + len(terms) + slop, len(words)) + 1)
        if contains_subsequence(words[start:end], terms)
        if not contains_subsequence(words[start + 1 : end], terms)
        and not contains_subsequence(words[start : end - 1], terms)
    ]
    build_index(
        documents(spark, list(enumerate(map(" ".join, texts)))),
        path := str(tmp_path / "index"),
    )
    queries_df = spark.createDataFrame(
        [*enumerate(phrases), (98, []), (99, None)], "phrase long, terms array<string>"
    )
    assert collect_sorted_rows(
        open_index(spark, path).search(queries_df, slop).drop("version")
    ) == sort_rows(expected)
