"""Byte-level BPE encoding and decoding of documents.

Each task reads its partition in large blocks, deduplicates the words in each block, and applies the
merges to all distinct words at once. Each word is therefore encoded once per block rather than once
per occurrence, and no shuffle is needed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loamstar.llm.arrays import pack_strings, batch_slices, unpack_strings
from loamstar.llm.frames import text_bytes, with_computed_columns
from loamstar.llm.merge_replay import replay_merges
from loamstar.llm.vocabulary import Vocabulary, pre_tokenize

# Larger blocks deduplicate more words. A task needs about eight times the block size in memory.
BLOCK_BYTES = 12 * 2**20

ID_TYPE = np.dtype("<u4")

_PARTS_PER_BATCH = 2**18


def _concat_parts(index_lists: pa.LargeListArray, parts: pa.Array) -> pa.Array:
    """For each list of indices, concatenate the corresponding byte strings from ``parts``."""
    batches = [pa.array([], pa.large_binary())]
    for rows in batch_slices(np.diff(index_lists.offsets), _PARTS_PER_BATCH):
        data, offsets = unpack_strings(parts.take(index_lists[rows].flatten()))
        list_offsets = index_lists[rows].offsets.to_numpy()
        batches.append(pack_strings(data, offsets[list_offsets - list_offsets[0]]))
    return pa.concat_arrays(batches)


def _encode_block(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, pa.Array]:
    pre_tokenized = pre_tokenize(texts)
    word_tokens = replay_merges(pre_tokenized.words, vocabulary)
    encoded_words = pack_strings(
        word_tokens.values.to_numpy().astype(ID_TYPE),
        ID_TYPE.itemsize * word_tokens.offsets.to_numpy(),
    )
    token_ids = _concat_parts(
        pre_tokenized.texts, _concat_parts(pre_tokenized.chunks, encoded_words)
    )
    return np.diff(unpack_strings(token_ids)[1]) // ID_TYPE.itemsize, token_ids


def _decode_block(token_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    data, offsets = unpack_strings(token_ids)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("token_ids must hold whole 32-bit integers")
    return _concat_parts(
        pa.LargeListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view(ID_TYPE)),
        tokens,
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as little-endian uint32 values as training frameworks expect.

    Special token strings are encoded as ordinary text. Null or empty text yields no tokens, and long text
    is not truncated. Among pairs of equal rank, the leftmost is merged first. Rows are encoded
    independently, so document ids may be null or duplicated. Output columns overwrite columns of the
    same name, and empty input produces an empty result.
    """

    def encode_block(texts: pa.Array) -> tuple:
        return _encode_block(texts, vocabulary)

    return with_computed_columns(
        docs,
        [text_bytes()],
        encode_block,
        "n_tokens long, token_ids binary",
        block_bytes,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may not be valid UTF-8.

    Null ``token_ids`` decode to empty bytes. Out-of-vocabulary ids raise an error rather than being skipped.
    """
    tokens = vocabulary.tokens

    def decode_block(token_ids: pa.Array) -> list:
        return [_decode_block(token_ids, tokens)]

    return with_computed_columns(
        encoded, [col("token_ids")], decode_block, "decoded binary"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` as a single UDF, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> list:
        token_counts, token_ids = _encode_block(texts, vocabulary)
        return [token_counts, token_ids, _decode_block(token_ids, vocabulary.tokens)]

    schema = "n_tokens long, token_ids binary, decoded binary"
    return with_computed_columns(docs, [text_bytes()], round_trip, schema, BLOCK_BYTES)
