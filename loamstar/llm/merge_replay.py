"""Vectorized byte-pair encoding (BPE) of a batch of words, applying merges the way a trainer does.

All words are stored in one linked list of tokens. An inverted index maps each mergeable pair's rank
to the positions where it occurs. Merges are replayed in rank order; each is applied to all of its
occurrences at once, and only the pairs adjacent to the new tokens are looked up again.
"""

import heapq

import numpy as np
import pyarrow as pa

from loamstar.llm.arrays import changes, concat_ranges, find_runs, unpack_strings
from loamstar.llm.vocabulary import Vocabulary

_NONE = -1
_PAIRS_PER_BATCH = 2**19


class _PairIndex:
    """Inverted index from merge rank to pair positions. Deletion is lazy: ``rank_at`` identifies the valid entries."""

    def __init__(self, size: int):
        self.rank_at = np.full(size, _NONE, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.waiting: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        entries = (ranks << 32 | positions)[ranks != _NONE]
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_starts, run_lengths = find_runs(changes(ranks))
        for rank, start, size in zip(
            ranks[run_starts].tolist(), run_starts.tolist(), run_lengths.tolist()
        ):
            if rank not in self.positions:
                heapq.heappush(self.waiting, rank)
            self.positions.setdefault(rank, []).append(positions[start : start + size])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.waiting)
        positions = np.concatenate(self.positions.pop(rank))
        return rank, np.sort(positions[self.rank_at[positions] == rank])


def _select_non_overlapping(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Select every other pair, starting from the left, in runs of a repeated token such as "aaaaa"."""
    _, run_lengths = find_runs(np.concatenate([[True], left[1:] != right[:-1]]))
    return left[concat_ranges(0, run_lengths) % 2 == 0]


def replay_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.LargeListArray:
    """Apply the vocabulary's merges and return the token ids of each byte string."""
    data, offsets = unpack_strings(words)
    tokens = vocabulary.byte_ids[data]
    prev_pos = np.arange(-1, len(data), dtype=np.int32)
    next_pos = np.arange(1, len(data) + 2, dtype=np.int32)
    prev_pos[offsets] = next_pos[offsets - 1] = _NONE
    index = _PairIndex(len(data))

    def index_pairs(left: np.ndarray) -> None:
        left = left[next_pos[left] != _NONE]
        index.add(left, vocabulary.rank_of(tokens[left], tokens[next_pos[left]]))

    for start in range(0, len(data), _PAIRS_PER_BATCH):
        index_pairs(np.arange(start, min(start + _PAIRS_PER_BATCH, len(data))))
    while index.waiting:
        rank, left = index.pop_lowest()
        if not len(left):
            continue
        if (left[1:] == next_pos[left[:-1]]).any():
            left = _select_non_overlapping(left, next_pos[left])
        right = next_pos[left]
        tokens[left], tokens[right] = vocabulary.results[rank], _NONE
        index.rank_at[left] = index.rank_at[right] = _NONE
        # The pointer arrays end in a sentinel slot that absorbs writes for missing neighbours (index -1).
        next_pos[left] = following = next_pos[right]
        prev_pos[following] = left
        preceding = prev_pos[left]
        preceding[1:][preceding[1:] == left[:-1]] = _NONE
        index_pairs(np.concatenate([preceding, left]))

    token_positions = np.flatnonzero(tokens != _NONE)
    return pa.LargeListArray.from_arrays(
        token_positions.searchsorted(offsets), tokens[token_positions]
    )
