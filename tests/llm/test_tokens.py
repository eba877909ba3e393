"""Tests for token counting and BPE encoding, compared with the reference tokenizer libraries."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from loamstar.llm.bpe import ID_TYPE, decode, encode
from loamstar.llm.token_counts import count_tokens, proven_tokenizer
from loamstar.llm.vocabulary import (
    SPLIT_PATTERN,
    pre_tokenize,
    read_ranks,
    read_tokenizer,
    resolve_tokenizer_path,
)
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.brute_force import bytes_of, load_tiktoken_encoding
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    documents,
)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus texts of random vocabulary tokens that exercise merges of all ranks."""
    rng = random.Random(1)
    tokens = read_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    ).tokens.to_pylist()
    random_texts = [
        b"".join(rng.choices(tokens, k=60)).decode(errors="ignore") for _ in range(100)
    ]
    return (
        make_edge_case_rows()
        + list(enumerate(random_texts))
        + [(1, "=" * 5001), (2, " " * 333 + "0" * 77)]
    )


def assert_token_counts_correct(spark, rows, path, limit=1024):
    reference_tokenizer = Tokenizer.from_file(path)
    counts = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in rows
    ]
    result_df = count_tokens(documents(spark, rows), proven_tokenizer(path), limit)
    expected = sort_rows(
        (doc_id, len(bytes_of(text)), n, n > limit)
        for (doc_id, text), n in zip(rows, counts)
    )
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")
        )
        == expected
    )
    assert_extra_columns_preserved(result_df, "n_tokens")


def test_token_counts_match_reference_tokenizer(spark, rows):
    assert_token_counts_correct(
        spark, rows, resolve_tokenizer_path("byte_bpe_50k.json")
    )


@pytest.mark.parametrize(
    "few",
    [[], [(1, None)], [(1, "a b"), (2, "a b c")]],
    ids=["none", "null", "at the limit"],
)
def test_token_counts_for_empty_null_and_boundary_inputs(spark, few):
    assert_token_counts_correct(
        spark, few, resolve_tokenizer_path("byte_bpe_50k.json"), limit=2
    )


def test_unreachable_vocabulary_entry_is_not_counted_as_single_token(spark, tmp_path):
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "ab", "bc", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: n for n, token in enumerate(tokens)},
            [("a", "b"), ("b", "c"), ("a", "bc")],
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert {b"ab", b"bc", b"abc"} & set(
        proven_tokenizer(path).whole_tokens.to_pylist()
    ) == {b"ab", b"bc"}
    assert_token_counts_correct(spark, [(1, "abc"), (2, "bc")], path)


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def assert_round_trip(spark, rows, ranks_file, **options):
    vocabulary = read_ranks(resolve_tokenizer_path(ranks_file))
    reference_tokenizer = load_tiktoken_encoding(resolve_tokenizer_path(ranks_file))
    result_df = decode(
        encode(documents(spark, rows), vocabulary, **options), vocabulary
    )
    expected_ids = [
        np.array(reference_tokenizer.encode_ordinary(text or ""), ID_TYPE)
        for _, text in rows
    ]
    expected = sort_rows(
        (doc_id, len(ids), ids.tobytes(), bytes_of(text))
        for (doc_id, text), ids in zip(rows, expected_ids)
    )
    assert (
        collect_sorted_rows(
            result_df.select("doc_id", "n_tokens", "token_ids", "decoded")
        )
        == expected
    )
    assert_extra_columns_preserved(result_df, "n_tokens")


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, rows):
    assert_round_trip(spark, rows, "byte_bpe_50k.tiktoken")


def test_round_trip_with_alternate_vocabulary_and_small_blocks(spark, rows):
    assert_round_trip(spark, rows, "byte_bpe_multi_50k.tiktoken", block_bytes=0)


@pytest.mark.parametrize("few", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_round_trip_with_empty_input(spark, few):
    assert_round_trip(spark, few, "byte_bpe_50k.tiktoken")


def test_decode_raises_on_unknown_token_id(spark):
    encoded_df = spark.createDataFrame(
        [(np.array([60_000], ID_TYPE).tobytes(),)], "token_ids binary"
    )
    with pytest.raises(PythonException, match="out of bounds"):
        decode(
            encoded_df, read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
        ).collect()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t'sla1!é \u0085 　日\x1f", max_size=25) | st.text(max_size=10),
        min_size=1,
    )
)
def test_pre_tokenizing_distinct_chunks_matches_full_text_split(texts):
    split = pre_tokenize(pa.array(texts))
    chunks = split.chunks.to_pylist()
    words = split.words.to_pylist()
    pre_tokens = [
        [
            words[word_id].decode()
            for chunk_id in chunk_ids
            for word_id in chunks[chunk_id]
        ]
        for chunk_ids in split.texts.to_pylist()
    ]
    assert pre_tokens == [regex.findall(SPLIT_PATTERN, text) for text in texts]
