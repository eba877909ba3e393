"""Deduplicate word sequences using super-k-mer partitioning, a technique from k-mer counting.

See Li et al. (2013), "Memory efficient minimum substring partitioning". Consecutive windows that share a
minimiser are shuffled as a single string. Within each bucket the windows are sorted by their bytes, so
hashes are used only for partitioning, never for equality checks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loamstar.llm.arrays import (
    changes,
    sizes_to_offsets,
    owners,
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
from loamstar.llm.words import AS_WRITTEN, parse_spaced_words, split_words

_WINDOWS_PER_SORT = 2**16


def _word_units(texts: pa.Array) -> Units:
    words = split_words(texts, AS_WRITTEN)
    return Units(
        words.data, words.hashes().__getitem__, words.starts.take, words.offsets
    )


def _count_windows(
    super_kmers: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and sort all windows. Return the sort indices and the count of each distinct window."""
    words = parse_spaced_words(*unpack_strings(super_kmers["packed"]))
    first_words = concat_ranges(words.offsets[:-1], super_kmers["windows"].to_numpy())
    windows = extract_substrings(
        words.data, words.starts[first_words], words.starts[first_words + window]
    )
    order = pc.sort_indices(windows)
    windows = windows.take(order)
    is_run_start = pc.not_equal(windows[1:], windows[:-1]).to_numpy(
        zero_copy_only=False
    )
    return (
        order.to_numpy().astype(np.int64),
        find_runs(np.concatenate([[True], is_run_start]))[1],
    )


def _classify_by_sorting(super_kmers: pa.RecordBatch, window: int) -> np.ndarray:
    """Assign equal windows the same id. Minimisers are batched because unpacking multiplies memory use."""
    window_counts = super_kmers["windows"].to_numpy()
    window_offsets = sizes_to_offsets(window_counts)
    minimiser_offsets = sizes_to_offsets(
        find_runs(changes(super_kmers["key"].to_numpy()))[1]
    )
    class_ids = np.empty(window_offsets[-1], np.int64)
    for batch in batch_slices(
        segment_sums(window_counts, minimiser_offsets), _WINDOWS_PER_SORT
    ):
        start = minimiser_offsets[batch.start]
        end = minimiser_offsets[batch.stop]
        order, counts = _count_windows(super_kmers[start:end], window)
        class_ids[window_offsets[start] + order] = window_offsets[start] + owners(
            counts
        )
    return class_ids


def _cut_words(texts: pa.Array, spans: pa.Array) -> list:
    words = split_words(texts, AS_WRITTEN)
    removed = merge_span_lists(spans)
    is_kept = outside_spans(words.offsets, *removed)
    data, starts = unpack_strings(words.strings().filter(is_kept))
    text_offsets = starts[sizes_to_offsets(is_kept)[words.offsets]]
    joined = extract_substrings(
        data, text_offsets[:-1], np.maximum(text_offsets[1:] - 1, text_offsets[:-1])
    )
    return [
        np.diff(words.offsets),
        segment_sums(~is_kept, words.offsets),
        to_span_lists(len(texts), *removed),
        joined,
    ]


def remove_repeated_words(
    docs: DataFrame, window: int = 20, minimiser: int = 5
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id``, or
    an earlier start in the same document; windows are matched against the original input. Adds
    ``n_words``, ``n_removed``, ``removed`` (maximal half-open spans of word positions) and
    ``kept_text`` (the remaining words, joined by single spaces). ``minimiser`` only affects performance.

    Null or empty text has no words and yields an empty string; text shorter than a window keeps all its
    words. A duplicate row does not count as an earlier occurrence of itself, and null ids sort last.
    Existing columns with an output name are overwritten, and empty input produces empty output.
    """
    config = WindowConfig(
        _word_units, unit_bytes=6, window=window, gram=min(minimiser, window)
    )
    marked = with_repeated_spans(
        docs, config, lambda super_kmers: _classify_by_sorting(super_kmers, window)
    )
    schema = "n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text binary"
    deduplicated = with_computed_columns(
        marked, [text_bytes(), col("removed")], _cut_words, schema
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))
