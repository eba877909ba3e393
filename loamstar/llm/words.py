"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loamstar.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    pack_strings,
    concat_ranges,
    unpack_strings,
)

SPACE = 0x20
_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Byte translation tables for the word normalization modes. Lowercasing only affects A to Z.
AS_WRITTEN = _build_translation_table(_WHITE_SPACE, lower_case=False)
LOWER_CASE = _build_translation_table(_WHITE_SPACE, lower_case=True)
LETTERS_AND_DIGITS = _build_translation_table(_ASCII_PUNCTUATION, lower_case=True)


class Words(NamedTuple):
    """The words of a batch of texts in one buffer, each followed by a single space.

    Word ``i`` begins at byte ``starts[i]``, and text ``j`` at word ``offsets[j]``. Both arrays end with the total.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        """Return each word with its trailing space."""
        return pack_strings(self.data, self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)
        starts = self.starts[:-1]
        sizes = np.diff(self.starts)
        hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            extra_blocks = (sizes[long_words] - 1) // 8
            word_ids = long_words.repeat(extra_blocks)
            offsets = 8 * concat_ranges(1, extra_blocks)
            parts = blocks[starts[word_ids] + offsets] & _LOW_BYTE_MASKS.take(
                sizes[word_ids] - offsets, mode="clip"
            )
            parts = mix64(parts + offsets.view(np.uint64) * np.uint64(GOLDEN_RATIO_64))
            hashes[long_words] = mix64(
                hashes[long_words]
                + np.add.reduceat(parts, sizes_to_offsets(extra_blocks)[:-1])
            )
        return hashes


def parse_spaced_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Parse texts in which every word is already followed by exactly one space."""
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return Words(data, starts, starts.searchsorted(offsets))


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into words using one of the three translation tables above. Null text has no words."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    data, offsets = unpack_strings(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    return parse_spaced_words(
        data[~is_extra_space],
        offsets - np.flatnonzero(is_extra_space).searchsorted(offsets),
    )
