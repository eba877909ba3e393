"""Tests for word- and byte-level substring deduplication and the underlying suffix arrays and shuffle."""

import random
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamstar.llm import parcels, repeats
from loamstar.llm.arrays import unpack_strings
from loamstar.llm.byte_repeats import remove_repeated_bytes
from loamstar.llm.substrings import remove_repeated_words
from loamstar.llm.suffix_arrays import build_suffix_arrays
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.brute_force import bytes_of, removal_masks, mask_to_spans, words_of
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
)


def collect_actual_rows(df, *columns):
    rows = df.select(*columns, "removed").collect()
    return sort_rows((*row[:-1], [tuple(span) for span in row[-1]]) for row in rows)


def compute_expected_rows(rows, split_units, join_units, window):
    masks = removal_masks(rows, split_units, window)
    return sort_rows(
        (
            row[0],
            len(mask),
            sum(mask),
            join_units(
                compress(split_units(row[1]), (not is_removed for is_removed in mask))
            ),
            mask_to_spans(mask),
        )
        for row in rows
        for mask in [masks[row]]
    )


def assert_words_right(spark, rows, window=20, **options):
    result_df = remove_repeated_words(documents(spark, rows), window, **options)
    assert collect_actual_rows(
        result_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == compute_expected_rows(rows, words_of, " ".join, window)
    assert_extra_columns_preserved(result_df, "removed", "n_words")


def assert_bytes_right(spark, rows, length=100, **options):
    result_df = remove_repeated_bytes(documents(spark, rows), length, **options)
    assert collect_actual_rows(
        result_df, "doc_id", "n_bytes", "n_removed", "kept"
    ) == compute_expected_rows(rows, bytes_of, bytes, length)
    assert_extra_columns_preserved(result_df, "removed", "kept")


PARAMETRIZE_WORDS_AND_BYTES = pytest.mark.parametrize(
    "assert_right", [assert_words_right, assert_bytes_right]
)


@PARAMETRIZE_WORDS_AND_BYTES
def test_edge_case_rows_match_brute_force(spark, assert_right):
    assert_right(spark, make_edge_case_rows())


@PARAMETRIZE_WORDS_AND_BYTES
@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, "short")]], ids=["no rows", "no windows"]
)
def test_handles_empty_input_and_texts_shorter_than_window(spark, assert_right, rows):
    assert_right(spark, rows)


@PARAMETRIZE_WORDS_AND_BYTES
def test_skewed_minimisers_and_multi_stage_shuffle_match_brute_force(
    spark, assert_right, monkeypatch
):
    monkeypatch.setattr(repeats, "CROWD", 3)
    monkeypatch.setattr(repeats, "MAX_CROWDED", 150)
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    monkeypatch.setattr(parcels, "BUFFER_BYTES", 50_000)
    assert_right(spark, make_edge_case_rows(seed=2))


@PARAMETRIZE_WORDS_AND_BYTES
def test_short_windows_over_small_alphabet_match_brute_force(spark, assert_right):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("ab ", k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert_right(spark, rows, 6, minimiser=2)


def test_windows_match_against_original_text_and_never_span_documents(spark):
    rows = [
        (1, "a b c"),
        (2, "d e f"),
        (3, "b c d"),
        (4, "x a b c y"),
        (5, "b c y z"),
        (6, "q q q q"),
    ]
    result_df = remove_repeated_words(documents(spark, rows), window=3).select(
        "doc_id", "kept_text"
    )
    assert collect_sorted_rows(result_df) == [
        (1, "a b c"),
        (2, "d e f"),
        (3, "b c d"),
        (4, "x y"),
        (5, "z"),
        (6, "q"),
    ]


def test_spans_can_expand_to_character_boundaries(spark):
    docs_df = documents(spark, [(1, "éshared ä"), (2, "<©shared ö>")])
    assert collect_sorted_rows(
        remove_repeated_bytes(docs_df, 8).filter("doc_id = 2").select("kept")
    ) == [(b"<\xc2\xb6>",)]
    aligned_df = remove_repeated_bytes(docs_df, 8, whole_characters=True)
    assert collect_sorted_rows(
        aligned_df.filter("doc_id = 2").select("kept", "n_removed")
    ) == [(b"<>", 11)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    data, offsets = unpack_strings(pa.array(texts))
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


def test_exchange_combines_hot_key_into_one_record_per_sender(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)

    def produce(batches):
        for batch in batches:
            ones = np.ones(len(batch), np.int64)
            yield pa.record_batch(
                {"key": ones.astype(np.uint64), "count": ones, "arrivals": ones}
            )

    def combine(records):
        return pa.record_batch(
            [[1], [records["count"].sum().as_py()], [len(records)]], records.schema
        )

    def reduce(bucket):
        yield bucket["count"], bucket["arrivals"]

    source_df = spark.range(1200, numPartitions=12)
    [(count, n_received)] = (
        parcels.exchange(source_df, produce, combine, 9)
        .reduce(reduce, "a long, b long")
        .collect()
    )
    assert count == 1200
    assert n_received <= 3
