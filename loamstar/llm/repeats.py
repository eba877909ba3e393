"""Co-locate identical text windows by minimiser, for both word-level and byte-level deduplication.

A window is a fixed number of units, which are words or bytes. Its minimiser is the smallest hash among
its shorter n-grams, so equal windows have equal minimisers. Consecutive windows that share a minimiser
form a *super-k-mer* (a term from genomics), which is shuffled to the minimiser's bucket as one string.

Two measures limit bucket skew. Super-k-mers are deduplicated before every shuffle. And a hot minimiser
with very many super-k-mers, such as one from a line in every third document, is not used as a shuffle
key: each of its windows is partitioned by its own hash instead.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc, struct

from loamstar.llm.arrays import (
    changes,
    columns,
    find_sorted,
    ngram_hashes,
    argsort_hashes,
    merge_spans,
    mix64,
    duplicate_mask,
    owners,
    concat_ranges,
    find_runs,
    extract_substrings,
    sliding_minimum,
    uncovered_mask,
)
from loamstar.llm.frames import (
    DOC_KEY_COLUMNS,
    join_doc_attributes,
    split_batches,
    identity,
    stored,
    text_bytes,
    total_bytes,
)
from loamstar.llm.parcels import Batches, add_counts, bucket_count, exchange

# A minimiser is hot if it has at least this many super-k-mers, which fill about a quarter of a bucket.
CROWD = 40_000

# Only the hottest minimisers are sent to every task (2 MB). Any others are partitioned as usual.
MAX_CROWDED = 250_000

_WINDOWS_PER_BATCH = 2**16
_RECORD_OVERHEAD = 36
_SPAN_SCHEMA = "doc long, version int, start int, end int"


class Units(NamedTuple):
    """Texts split into units: their bytes, each unit's hash and byte offset, and each text's unit offset."""

    data: np.ndarray
    hashes: Callable[[slice], np.ndarray]
    first_byte: Callable[[np.ndarray], np.ndarray]
    offsets: np.ndarray


class WindowConfig(NamedTuple):
    """How to split texts into units, the typical unit size in bytes, and the window and n-gram lengths in units."""

    units: Callable[[pa.Array], Units]
    unit_bytes: int
    window: int
    gram: int


class _SuperKmers(NamedTuple):
    key: np.ndarray
    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def _split_super_kmers(
    units: Units, config: WindowConfig, hot_keys: np.ndarray
) -> Iterator[_SuperKmers]:
    """Group windows into super-k-mers. The windows in each share one minimiser occurrence, so they are distinct."""
    total_windows = units.offsets[-1] - config.window + 1
    for base in range(0, total_windows, _WINDOWS_PER_BATCH):
        count = min(_WINDOWS_PER_BATCH, total_windows - base)
        hashes = units.hashes(slice(base, base + count + config.window - 1))
        ngrams = ngram_hashes(hashes, config.gram)
        minimisers = sliding_minimum(ngrams, config.window - config.gram + 1)
        is_start = changes(minimisers)
        is_start[1:] |= ngrams[: count - 1] == minimisers[:-1]
        is_start[
            units.offsets[slice(*units.offsets.searchsorted([base, base + count]))]
            - base
        ] = True
        starts, windows = find_runs(is_start)
        text_idx = units.offsets.searchsorted(base + starts, "right") - 1
        windows = np.minimum(
            windows, units.offsets[text_idx + 1] - config.window + 1 - base - starts
        )
        key = mix64(minimisers[starts])
        is_hot = find_sorted(hot_keys, key) >= 0
        unsplit = (windows > 0) & ~is_hot
        split = (windows > 0) & is_hot
        yield _SuperKmers(
            key[unsplit], text_idx[unsplit], base + starts[unsplit], windows[unsplit]
        )
        if split.any():
            positions = concat_ranges(starts[split], windows[split])
            window_key = mix64(ngram_hashes(hashes, config.window)[positions])
            yield _SuperKmers(
                window_key,
                text_idx[split].repeat(windows[split]),
                base + positions,
                np.ones_like(positions),
            )


def _find_hot_minimisers(
    texts: DataFrame, config: WindowConfig, estimated_super_kmers: float
) -> np.ndarray:
    """Count the super-k-mers per minimiser across the corpus and return the hot keys, sorted."""

    def emit_minimisers(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            for super_kmers in _split_super_kmers(
                config.units(batch["text"]), config, np.zeros(0, np.uint64)
            ):
                yield pa.record_batch(
                    {
                        "key": super_kmers.key,
                        "count": np.ones(len(super_kmers.key), np.int64),
                    }
                )

    def select_hot_keys(bucket: pa.RecordBatch) -> Iterator[Sequence]:
        key, count = columns(bucket, "key", "count")
        yield key[count >= CROWD].view(np.int64), count[count >= CROWD]

    num_buckets = bucket_count(texts.sparkSession, 16 * estimated_super_kmers)
    counts = exchange(
        texts.select("text"), emit_minimisers, add_counts, num_buckets
    ).reduce(select_hot_keys, "key long, count long")
    top_keys = counts.orderBy(desc("count"), "key").limit(MAX_CROWDED).toArrow()
    return np.sort(top_keys["key"].to_numpy().view(np.uint64))


def is_later_occurrence(kind: np.ndarray, *order_by: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that sort strictly after the first row of their ``kind`` group by ``order_by``."""
    order = np.lexsort((*reversed(order_by), kind))
    starts, sizes = find_runs(changes(kind[order]))
    earliest = np.empty(len(kind), np.int64)
    earliest[order] = order[starts].repeat(sizes)
    return np.logical_or.reduce([column != column[earliest] for column in order_by])


def _merge_doc_spans(
    doc: np.ndarray, version: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list[np.ndarray]:
    order = np.lexsort((version, doc))
    rows, ends = merge_spans(
        changes(doc[order], version[order]).cumsum(), start[order], end[order]
    )
    return [
        *(column[order[rows]] for column in (doc, version, start)),
        ends.astype(np.int32),
    ]


def _deduplicate_super_kmers(records: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first occurrence of each super-k-mer and replace later ones with span-only records.

    Every window of a later occurrence is a known duplicate, so its text can be dropped. These resolved
    records only pass through a bucket, and reuse the keys of the retained records to avoid skew.
    """
    key, doc, version, start, windows = columns(
        records, "key", *DOC_KEY_COLUMNS, "start", "windows"
    )
    resolved = pc.binary_length(records["packed"]).to_numpy() == 0
    keep_mask = ~resolved
    candidates = np.flatnonzero(keep_mask)[duplicate_mask(key[keep_mask])]
    group_ids = (
        records["packed"].take(candidates).dictionary_encode().indices.to_numpy()
    )
    is_duplicate = is_later_occurrence(
        group_ids, doc[candidates], version[candidates], start[candidates]
    )
    resolved[candidates[is_duplicate]] = True
    keep_mask[candidates] = False
    keep_mask[
        candidates[~is_duplicate][
            np.unique(group_ids[~is_duplicate], return_index=True)[1]
        ]
    ] = True

    doc, version, start, end = _merge_doc_spans(
        doc[resolved], version[resolved], start[resolved], (start + windows)[resolved]
    )
    reused_keys = np.resize(key[keep_mask] if keep_mask.any() else key, len(doc))
    empty_text = pa.repeat(pa.scalar(b"", pa.large_binary()), len(doc))
    span_records = pa.record_batch(
        [reused_keys, doc, version, start, end - start, empty_text], records.schema
    )
    return pa.concat_batches([records.filter(keep_mask), span_records])


def with_repeated_spans(
    docs: DataFrame,
    config: WindowConfig,
    label_windows: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Add a ``removed`` column with the spans of windows that also occur earlier, or null if there are none.

    The spans are unordered and may overlap.

    ``label_windows`` receives distinct super-k-mers (``key``, ``windows``, ``packed``) sorted by key. It returns
    one integer label per window, in order, such that two windows share a label if and only if they are equal.
    """
    if not 0 < config.gram <= config.window:
        raise ValueError(
            "a minimiser must have at least one unit, and no more than a window"
        )

    def compute_spans() -> DataFrame:
        texts = docs.select(*identity(), text_bytes())
        windows_per_super_kmer = (config.window - config.gram + 2) / 2
        estimated_super_kmers = (
            total_bytes(docs) / config.unit_bytes / windows_per_super_kmer
        )
        hot_keys = _find_hot_minimisers(texts, config, estimated_super_kmers)

        def pack_super_kmers(batches: Batches) -> Batches:
            for batch in split_batches(batches, "text"):
                units = config.units(batch["text"])
                doc, version = columns(batch, *DOC_KEY_COLUMNS)
                for key, text_idx, first_unit, windows in _split_super_kmers(
                    units, config, hot_keys
                ):
                    bounds = units.first_byte(first_unit), units.first_byte(
                        first_unit + windows + config.window - 1
                    )
                    start = (first_unit - units.offsets[text_idx]).astype(np.int32)
                    yield pa.record_batch(
                        [
                            key,
                            doc[text_idx],
                            version[text_idx],
                            start,
                            windows.astype(np.int32),
                            extract_substrings(units.data, *bounds),
                        ],
                        ["key", *DOC_KEY_COLUMNS, "start", "windows", "packed"],
                    )

        def find_duplicates(bucket: pa.RecordBatch) -> Iterator[Sequence]:
            key, doc, version, start, windows = columns(
                bucket, "key", *DOC_KEY_COLUMNS, "start", "windows"
            )
            has_text = pc.binary_length(bucket["packed"]).to_numpy() > 0
            candidates = np.flatnonzero(has_text)[duplicate_mask(key[has_text])]
            candidates = candidates[argsort_hashes(key[candidates])]
            row = candidates.repeat(windows[candidates])
            position = concat_ranges(start[candidates], windows[candidates])
            is_duplicate = is_later_occurrence(
                label_windows(bucket.take(candidates)), doc[row], version[row], position
            )
            row = np.concatenate([row[is_duplicate], np.flatnonzero(~has_text)])
            first_window = np.concatenate([position[is_duplicate], start[~has_text]])
            last_window = np.concatenate(
                [position[is_duplicate], (start + windows - 1)[~has_text]]
            )
            yield _merge_doc_spans(
                doc[row], version[row], first_window, last_window + config.window
            )

        record_bytes = (
            windows_per_super_kmer + config.window - 1
        ) * config.unit_bytes + _RECORD_OVERHEAD
        num_buckets = bucket_count(
            docs.sparkSession, estimated_super_kmers * record_bytes
        )
        return exchange(
            texts, pack_super_kmers, _deduplicate_super_kmers, num_buckets
        ).reduce(find_duplicates, _SPAN_SCHEMA)

    spans = stored(docs.sparkSession, compute_spans)
    # A document's length bounds its number of distinct spans, even if its row is duplicated many times.
    return join_doc_attributes(
        docs,
        spans.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_set(struct("start", "end")).alias("removed")
        ),
    )


def merge_span_lists(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's list of spans, which may be null, and return sorted (text index, start, end) arrays."""
    text_idx = owners(pc.list_value_length(spans).fill_null(0).to_numpy())
    start, end = (field.to_numpy() for field in spans.flatten().flatten())
    rows, end = merge_spans(text_idx, start, end)
    return text_idx[rows], start[rows], end


def to_span_lists(
    num_texts: int, text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Convert the flat arrays from ``merge_span_lists`` back into one list of spans per text."""
    spans = pa.StructArray.from_arrays(
        [start.astype(np.int32), end.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        text.searchsorted(np.arange(num_texts + 1)).astype(np.int32), spans
    )


def outside_spans(
    offsets: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return a mask of the units, across all texts, that are not covered by any merged span."""
    return uncovered_mask(offsets[-1], offsets[text] + start, offsets[text] + end)
