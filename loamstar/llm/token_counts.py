"""Count tokens without encoding most of the text.

Most pre-tokens are themselves vocabulary entries. That alone doesn't guarantee a single token, because
other merges may take priority. Each vocabulary entry is therefore encoded once, before any job runs,
and only those verified to encode as a single token are counted without applying merges.
"""

import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loamstar.llm.arrays import segment_sums
from loamstar.llm.bpe import BLOCK_BYTES
from loamstar.llm.frames import text_bytes, with_computed_columns
from loamstar.llm.merge_replay import replay_merges
from loamstar.llm.vocabulary import Vocabulary, pre_tokenize, read_tokenizer


class VerifiedVocabulary(NamedTuple):
    """A vocabulary and the subset of its entries that encode as a single token."""

    vocabulary: Vocabulary
    whole_tokens: pa.Array


def verify_whole_tokens(vocabulary: Vocabulary) -> VerifiedVocabulary:
    """Encode each vocabulary entry separately and record those that produce a single token."""
    lengths = np.diff(replay_merges(vocabulary.tokens, vocabulary).offsets)
    return VerifiedVocabulary(vocabulary, vocabulary.tokens.filter(lengths == 1))


@cache
def proven_tokenizer(path: str) -> VerifiedVocabulary:
    """The proof for a ``tokenizer.json`` file, made once per process."""
    return verify_whole_tokens(read_tokenizer(path))


def _sum_counts(index_lists: pa.LargeListArray, counts: np.ndarray) -> np.ndarray:
    return segment_sums(
        counts[index_lists.values.to_numpy()], index_lists.offsets.to_numpy()
    )


def _count_ordinary_tokens(texts: pa.Array, verified: VerifiedVocabulary) -> np.ndarray:
    pre_tokens = pre_tokenize(texts)
    counts = np.ones(len(pre_tokens.words), np.int64)
    needs_merge = ~pc.is_in(pre_tokens.words, verified.whole_tokens).to_numpy(
        zero_copy_only=False
    )
    counts[needs_merge] = np.diff(
        replay_merges(pre_tokens.words.filter(needs_merge), verified.vocabulary).offsets
    )
    return _sum_counts(pre_tokens.texts, _sum_counts(pre_tokens.chunks, counts))


def count_tokens(
    docs: DataFrame, verified: VerifiedVocabulary, limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, and an ``over_limit`` flag for texts of more than ``limit`` tokens.

    No BOS or EOS token is added. A special token counts as one token and splits the surrounding text.
    Null or empty text has no tokens, long text is not truncated, and text exactly at the limit is not
    flagged. Rows are processed independently, so ids may be null or duplicated. Existing columns with
    an output name are overwritten, and empty input produces empty output.
    """
    special_pattern = "|".join(
        map(re.escape, sorted(verified.vocabulary.special, key=len, reverse=True))
    )

    def count_block(texts: pa.Array) -> list:
        if not special_pattern:
            return [pc.binary_length(texts), _count_ordinary_tokens(texts, verified)]
        segments = pc.split_pattern_regex(texts, special_pattern)
        counts = (
            segment_sums(
                _count_ordinary_tokens(segments.values, verified) + 1,
                segments.offsets.to_numpy(),
            )
            - 1
        )
        return [pc.binary_length(texts), counts]

    counted = with_computed_columns(
        docs, [text_bytes()], count_block, "n_bytes long, n_tokens long", BLOCK_BYTES
    )
    return counted.withColumn("over_limit", col("n_tokens") > limit)
