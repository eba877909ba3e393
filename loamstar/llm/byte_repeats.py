"""Exact substring deduplication with suffix arrays, as in Lee et al. (2022), "Deduplicating training data".

A suffix array of the whole corpus is too large for one task. Identical substrings have the same
minimiser, so the corpus is partitioned into independent shards, one per minimiser, each holding the
distinct text segments around it. Shards with a single segment need no comparison. Every other shard
gets a suffix array, in which identical substrings are adjacent.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loamstar.llm.arrays import (
    changes,
    ngram_hashes,
    merge_spans,
    mix64,
    duplicate_mask,
    sizes_to_offsets,
    pack_strings,
    batch_slices,
    concat_ranges,
    find_runs,
    extract_substrings,
    segment_sums,
    unpack_strings,
)
from loamstar.llm.frames import text_bytes, with_computed_columns
from loamstar.llm.repeats import (
    Units,
    WindowConfig,
    outside_spans,
    to_span_lists,
    merge_span_lists,
    with_repeated_spans,
)
from loamstar.llm.suffix_arrays import build_suffix_arrays

# Total size of the shards whose suffix arrays are built together. Construction needs about 100 bytes per input byte.
_BYTES_PER_BATCH = 2**20
_STRINGS_PER_BATCH = 2**15
_LONG_SHARD_THRESHOLD = 32
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))


def _byte_units(texts: pa.Array) -> Units:
    data, offsets = unpack_strings(texts)
    return Units(
        data,
        lambda selection: _BYTE_HASHES.take(data[selection]),
        lambda position: position,
        offsets,
    )


def _classify_shards(
    data: np.ndarray, shard_offsets: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Assign class ids to the ``length``-byte windows at ``starts``, one per run of equal windows in suffix order."""
    window_indices = np.full(len(data), -1)
    window_indices[starts] = np.arange(len(starts))
    order = window_indices[build_suffix_arrays(data, shard_offsets)]
    order = order[order >= 0]
    is_run_start = np.ones(len(order), bool)
    for batch_start in range(0, len(order) - 1, _STRINGS_PER_BATCH):
        window_starts = starts[
            order[batch_start : batch_start + _STRINGS_PER_BATCH + 1]
        ]
        windows = extract_substrings(data, window_starts, window_starts + length)
        is_run_start[batch_start + 1 : batch_start + len(window_starts)] = pc.not_equal(
            windows[1:], windows[:-1]
        )
    class_ids = np.empty(len(order), np.int64)
    class_ids[order] = is_run_start.cumsum() - 1
    return class_ids


def _select_rows_to_sort(segments: pa.RecordBatch, length: int) -> np.ndarray:
    """Return the row indices to include in suffix arrays, skipping long-shard rows with only unique window hashes.

    A common line that appears in many different contexts produces a long shard with few duplicates.
    """
    _, row_counts = find_runs(changes(segments["key"].to_numpy()))
    needs_sort = (row_counts <= _LONG_SHARD_THRESHOLD).repeat(row_counts)
    data, offsets = unpack_strings(segments["packed"].filter(~needs_sort))
    window_counts = np.diff(offsets) - length + 1
    hashes = ngram_hashes(_BYTE_HASHES.take(data), length)[
        concat_ranges(offsets[:-1], window_counts)
    ]
    needs_sort[~needs_sort] = (
        segment_sums(duplicate_mask(hashes), sizes_to_offsets(window_counts)) > 0
    )
    return np.flatnonzero(needs_sort)


def _classify_by_suffix_arrays(segments: pa.RecordBatch, length: int) -> np.ndarray:
    """Assign an equivalence class id to each window. Similar-sized shards are batched because they finish together."""
    window_counts = segments["windows"].to_numpy()
    window_offsets = sizes_to_offsets(window_counts)
    selected_rows = _select_rows_to_sort(segments, length)
    shard_starts, row_counts = find_runs(
        changes(segments["key"].to_numpy()[selected_rows])
    )
    shard_sizes = segment_sums(
        window_counts[selected_rows] + length - 1, sizes_to_offsets(row_counts)
    )
    size_order = np.argsort(-shard_sizes, kind="stable")
    class_ids = np.arange(window_offsets[-1])
    next_id = window_offsets[-1]
    for shards in (
        size_order[batch]
        for batch in batch_slices(shard_sizes[size_order], _BYTES_PER_BATCH)
    ):
        rows = selected_rows[concat_ranges(shard_starts[shards], row_counts[shards])]
        data, offsets = unpack_strings(segments["packed"].take(rows))
        local_ids = _classify_shards(
            data,
            sizes_to_offsets(shard_sizes[shards]),
            concat_ranges(offsets[:-1], window_counts[rows]),
            length,
        )
        class_ids[concat_ranges(window_offsets[rows], window_counts[rows])] = (
            next_id + local_ids
        )
        next_id += len(local_ids)
    return class_ids


def _expand_to_utf8_boundaries(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
):
    """Expand spans to UTF-8 character boundaries. A character has at most three continuation bytes."""
    doc_offsets = offsets[doc_indices]
    doc_sizes = np.diff(offsets)[doc_indices]
    for _ in range(3):
        starts = starts - ((data[doc_offsets + starts] >> 6 == 2) & (starts > 0))
        ends = ends + (
            (data.take(doc_offsets + ends, mode="clip") >> 6 == 2) & (ends < doc_sizes)
        )
    rows, ends = merge_spans(doc_indices, starts, ends)
    return doc_indices[rows], starts[rows], ends


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    minimiser: int = 24,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier in the corpus.

    Earlier means a lower ``doc_id``, or a lower start offset in the same document. Substrings may overlap,
    never cross document boundaries, and are matched against the original input. Adds ``n_bytes``,
    ``n_removed``, ``removed`` (maximal byte spans, end-exclusive) and ``kept`` (the remaining bytes).
    Spans can split a character; ``whole_characters`` expands them so that ``kept`` is valid UTF-8.
    ``minimiser`` only affects performance.

    Null text is treated as empty, and text shorter than ``length`` is left unchanged. Duplicate rows do
    not count as earlier occurrences of each other, and null ids sort last. Output columns overwrite
    columns of the same name, and empty input produces an empty result.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> list:
        data, offsets = unpack_strings(texts)
        removed = merge_span_lists(spans)
        doc_indices, starts, ends = removed = (
            _expand_to_utf8_boundaries(data, offsets, *removed)
            if whole_characters
            else removed
        )
        removed_offsets = sizes_to_offsets(ends - starts)[
            doc_indices.searchsorted(np.arange(len(offsets)))
        ]
        deduplicated = pack_strings(
            data[outside_spans(offsets, *removed)], offsets - removed_offsets
        )
        return [
            np.diff(offsets),
            np.diff(removed_offsets),
            to_span_lists(len(texts), *removed),
            deduplicated,
        ]

    config = WindowConfig(
        _byte_units, unit_bytes=1, window=length, gram=min(minimiser, length)
    )
    docs_with_spans = with_repeated_spans(
        docs, config, lambda segments: _classify_by_suffix_arrays(segments, length)
    )
    schema = "n_bytes long, n_removed long, removed array<struct<start: int, end: int>>, kept binary"
    return with_computed_columns(
        docs_with_spans, [text_bytes(), col("removed")], remove_spans, schema
    )
