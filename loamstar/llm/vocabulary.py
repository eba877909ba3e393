"""Load byte-level BPE vocabularies from their published files, and pre-tokenize text."""

import base64
import json
import os
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from loamstar.llm.arrays import (
    find_sorted,
    sizes_to_offsets,
    pack_strings,
    unpack_strings,
)
from loamstar.llm.words import SPACE

# The split pattern of GPT-2 and the byte-level vocabularies derived from it. Each match is a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNKS_PER_BATCH = 2**14


class Vocabulary(NamedTuple):
    """Tokens by id, and the merge table: sorted id ``pairs`` (left << 32 | right), ranks, and merged ids by rank."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    special: tuple[str, ...] = ()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair has no merge."""
        matches = find_sorted(self.pairs, left.astype(np.int64) << 32 | right)
        matches[matches >= 0] = self.ranks[matches[matches >= 0]]
        return matches


def _build_vocabulary(
    ids: dict[bytes, int],
    merges: list[tuple[bytes, bytes, int]],
    special: tuple[str, ...],
) -> Vocabulary:
    tokens = {token_id: token for token, token_id in ids.items()}
    merge_table = [
        (ids[left] << 32 | ids[right], rank, ids[left + right])
        for left, right, rank in merges
    ]
    pairs, ranks, merged_ids = np.array(merge_table, np.int64).reshape(-1, 3).T
    results = np.zeros(ranks.max(initial=0) + 1, np.int32)
    results[ranks] = merged_ids
    order = pairs.argsort()
    return Vocabulary(
        pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        ),
        np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        pairs[order],
        ranks[order].astype(np.int32),
        results,
        special,
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


@cache
def read_ranks(path: str) -> Vocabulary:
    """Load a ``.tiktoken`` file. Two tokens merge if their concatenation is a token, at that token's rank."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ids = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    merges = [
        (token[:split_at], token[split_at:], rank)
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    ]
    return _build_vocabulary(ids, merges, ())


@cache
def read_tokenizer(path: str) -> Vocabulary:
    """A ``tokenizer.json`` file of a plain byte-level BPE model. Other kinds are refused."""
    config = json.loads(Path(path).read_text("utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible bytes as is, and maps the others to consecutive code points starting at U+0100.
    byte_decoder = dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if byte == SPACE or not chr(byte).isprintable()
            ),
            256,
        )
    )
    token_bytes = {
        text: text.translate(byte_decoder).encode("latin-1", "replace")
        for text in model["vocab"]
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return _build_vocabulary(
        {token_bytes[text]: token_id for text, token_id in model["vocab"].items()},
        [
            (token_bytes[left], token_bytes[right], rank)
            for rank, (left, right) in enumerate(pairs)
        ],
        tuple(token["content"] for token in added_tokens),
    )


class PreTokens(NamedTuple):
    """Chunk indices per text, word indices per distinct chunk, and the distinct words (pre-tokens)."""

    texts: pa.LargeListArray
    chunks: pa.LargeListArray
    words: pa.Array


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries and spaces known to follow a visible character. No pre-token crosses these offsets."""
    is_boundary = np.append(data == SPACE, True)
    is_visible = data > SPACE
    is_visible &= data < 0x7F
    # No two-byte character at or above U+00C0 is whitespace.
    is_visible[1:] |= data[:-1] >= 0xC3
    is_boundary[1:] &= is_visible
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def pre_tokenize(texts: pa.Array) -> PreTokens:
    """Split texts by ``SPLIT_PATTERN``, running the regex only once per distinct space-delimited chunk."""
    data, offsets = unpack_strings(texts)
    boundaries = _find_chunk_boundaries(data, offsets)
    chunks = pack_strings(data, boundaries).dictionary_encode()
    split = regex.compile(SPLIT_PATTERN).findall
    counts = []
    words = [pa.array([], pa.large_string())]
    for start in range(0, len(chunks.dictionary), _CHUNKS_PER_BATCH):
        batch = chunks.dictionary[start : start + _CHUNKS_PER_BATCH].to_numpy(
            zero_copy_only=False
        )
        matches = [split(chunk.decode(errors="replace")) for chunk in batch]
        counts += map(len, matches)
        words.append(pa.array(matches, pa.list_(pa.large_string())).values)
    words = pa.concat_arrays(words).dictionary_encode()
    return PreTokens(
        pa.LargeListArray.from_arrays(boundaries.searchsorted(offsets), chunks.indices),
        pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.array(counts, np.int64)), words.indices
        ),
        words.dictionary.cast(pa.large_binary()),
    )
