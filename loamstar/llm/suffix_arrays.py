"""Build suffix arrays by Lyndon grouping, following Baier (2016), "Linear-time suffix sorting".

A suffix's *context* starts as its first byte and grows into its longest Lyndon prefix. Suffixes with
equal contexts form a group, which occupies a range of the suffix array. The first phase visits the groups
in descending order and appends each one's context to that of its members' previous smaller suffixes.
The second visits them in ascending order and sorts each group by what follows its context. The
algorithm needs neither alphabet renaming nor recursion.

The algorithm is sequential within one text. To vectorize it with numpy, each step processes one group
from every text, so the number of steps scales with the longest text rather than the total length.
"""

from typing import NamedTuple

import numpy as np

from loamstar.llm.arrays import (
    changes,
    sizes_to_offsets,
    owners,
    concat_ranges,
    find_runs,
)


class _Step(NamedTuple):
    """One finalized group per text: its slots, its members, and the decomposition of each member's suffix.

    A member's suffix is its context repeated ``repeats`` times, followed by the smaller suffix at ``tail``.
    """

    slots: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    tail: np.ndarray


class _Groups:
    """An ordered partition of the positions. Each group is a range of slots, identified by its first slot."""

    def __init__(self, keys: np.ndarray):
        self.member = np.argsort(keys, kind="stable")
        self.slot, self.group, self.size = (
            np.zeros(len(keys), np.int64) for _ in range(3)
        )
        self._found(np.arange(len(keys)), self.member, changes(keys[self.member]))

    def _found(
        self, slots: np.ndarray, members: np.ndarray, is_group_start: np.ndarray
    ) -> None:
        run_starts, sizes = find_runs(is_group_start)
        self.member[slots], self.slot[members] = members, slots
        self.group[members] = slots[run_starts].repeat(sizes)
        self.size[slots[run_starts]] = sizes

    def promote(self, positions: np.ndarray, level: np.ndarray) -> None:
        """Split the positions into new groups at the end of their current group, one per level in ascending order."""
        key = self.group[positions] << 32 | level
        order = key.argsort(kind="stable")
        positions, key = positions[order], key[order]
        old_groups = key >> 32
        run_starts, moved_counts = find_runs(changes(old_groups))
        self.size[old_groups[run_starts]] -= moved_counts
        boundaries = old_groups + self.size[old_groups]
        slots = concat_ranges(boundaries[run_starts], moved_counts)
        old_members = self.member[slots]
        freed_slots = self.slot[positions]
        self._found(slots, positions, changes(key))
        displaced = old_members[self.group[old_members] < boundaries]
        freed_slots = freed_slots[freed_slots < boundaries]
        self.member[freed_slots], self.slot[displaced] = displaced, freed_slots


def _group_by_lyndon_prefix(groups: _Groups, offsets: np.ndarray) -> list[_Step]:
    """Group suffixes by their longest Lyndon prefix (phase 1).

    The contexts of the unvisited positions partition each text and form a doubly linked list. By the
    time a group is visited all larger ones have been merged, so a member's predecessor in the list is
    its previous smaller suffix, unless it belongs to the same group.
    """
    prev_pos = np.arange(-1, offsets[-1])
    next_pos = np.arange(1, offsets[-1] + 1)
    lower, upper = offsets[:-1] + 1, offsets[1:]
    steps = []
    while (is_active := upper > lower).any():
        lower, end = lower[is_active], upper[is_active]
        upper = groups.group[groups.member[end - 1]]
        slots = concat_ranges(upper, end - upper)
        members = np.sort(groups.member[slots])
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = prev_pos[members[1:]] != members[:-1]
        run_starts, repeats = find_runs(is_run_start)
        prev_smaller = prev_pos[members[run_starts]]
        tail = next_pos[members[run_starts + repeats - 1]]
        next_pos[prev_smaller], prev_pos[tail] = tail, prev_smaller
        groups.promote(prev_smaller, repeats)
        remaining = (run_starts + repeats).repeat(repeats) - np.arange(len(members))
        steps.append(_Step(slots, members, remaining, tail.repeat(repeats)))
    return steps


def _emit_groups(groups: _Groups, steps: list[_Step]) -> np.ndarray:
    """Sort the suffixes within each group (phase 2). Every tail lies in a smaller group that is already sorted."""
    rank = np.zeros(len(groups.member) + 1, np.int64)
    for slots, members, repeats, tail in reversed(steps):
        # A repeat count never exceeds the group size, so the sort keys of different texts cannot overlap.
        ordered = members[
            ((groups.group[members] + repeats) << 32 | rank[tail]).argsort(
                kind="stable"
            )
        ]
        groups.member[slots], rank[ordered] = ordered, slots
    return groups.member


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``."""
    # Prefix each text with a sentinel that sorts before all bytes and also terminates the previous text.
    sizes = np.diff(offsets) + 1
    text_ids = owners(sizes)
    padded_offsets = sizes_to_offsets(sizes)
    groups = _Groups(
        text_ids * 257 + np.insert(data.astype(np.int16) + 1, offsets[:-1], 0)
    )
    order = _emit_groups(groups, _group_by_lyndon_prefix(groups, padded_offsets))
    return np.delete(order - text_ids - 1, padded_offsets[:-1])
