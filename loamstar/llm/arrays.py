"""Vectorized building blocks for the work inside tasks: runs, ragged ranges, byte strings and hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The golden ratio in 64 bits, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these sizes begin, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive stretches, the number of its stretch."""
    return np.arange(len(sizes)).repeat(sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + size)``, one after another."""
    offsets = sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers between each offset and the next."""
    return np.diff(sizes_to_offsets(values)[offsets])


def changes(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each that differs from the row before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of every run, given a mask of the rows that begin one."""
    edges = np.concatenate([begins, [True]]).nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to less than ``limit`` plus their last element's."""
    firsts, _ = find_runs(changes(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(sizes)])
    )


def merge_spans(
    owner: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unite each owner's spans that touch or overlap. Gives the row that starts each union, and its end."""
    base = owner.astype(np.int64) << 32
    order = np.argsort(base + starts, kind="stable")
    reach = np.maximum.accumulate((base + ends)[order])
    begins = np.ones(len(order), bool)
    begins[1:] = (base + starts)[order][1:] > reach[:-1]
    firsts, sizes = find_runs(begins)
    return order[firsts], reach[firsts + sizes - 1] - base[order[firsts]]


def uncovered_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the positions outside the spans, which are sorted and don't overlap."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [length]])
    return (np.arange(len(edges) - 1) % 2 == 0).repeat(np.diff(edges))


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings and their offsets, without copying the bytes. Null counts as empty."""
    strings = strings.cast(pa.large_binary())
    if strings.null_count:
        strings = strings.fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``unpack``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The strings ``data[start:end]``, which may overlap."""
    # Every second slot is a wanted slice. The slots between them may run backwards, but are never read.
    offsets = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    return pack_strings(data, offsets).take(np.arange(1, 2 * len(starts), 2))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive 64-bit values, built by doubling."""
    if width == 1:
        return values
    step = width // 2
    halves = ngram_hashes(values, step)
    hashes = halves[:-step] * np.uint64(pow(GOLDEN_RATIO_64, step, 2**64))
    hashes += halves[step:]
    return (
        hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + values[width - 1 :]
        if width % 2
        else hashes
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit hashes. Sorting values with the row in their low bits is much faster."""
    low = np.uint64(2 ** len(hashes).bit_length() - 1)
    rough = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    return rough[np.argsort(hashes[rough], kind="stable")]


def duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """A mask of the hashes that occur more than once."""
    order = argsort_hashes(hashes)
    _, sizes = find_runs(changes(hashes[order]))
    again = np.empty(len(hashes), bool)
    again[order] = (sizes > 1).repeat(sizes)
    return again


def find_sorted(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value is in a sorted array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = ordered.searchsorted(wanted)
    return np.where(ordered.take(places, mode="clip") == wanted, places, -1)


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Numeric columns without nulls, as numpy arrays."""
    return [batch[name].to_numpy() for name in names]
