"""A positional inverted index of the corpus, with exact phrase and proximity search.

The index is partitioned by document, as in search engines: every few megabytes of text form a
segment with its own posting lists. Building it therefore needs no shuffle, and the segment size bounds
every posting list, even for a word that occurs in every document. A search reads only the posting
lists of its terms and intersects them, rarest term first.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_remove,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from loamstar.llm.arrays import (
    changes,
    merge_spans,
    sizes_to_offsets,
    owners,
    pack_strings,
    batch_slices,
    concat_ranges,
    unpack_strings,
)
from loamstar.llm.frames import (
    DOC_KEY_COLUMNS,
    arrow_schema,
    to_record_batch,
    split_batches,
    coalesce_batches,
    identity,
    map_batches,
    returning_memory,
    text_bytes,
)
from loamstar.llm.words import LETTERS_AND_DIGITS, split_words
from loamstar.operators.joins import union_all
from loamstar.sources.scratch import materialize, scratch_folder

SEGMENT_BYTES = 8 * 2**20

# Phrases are searched in blocks of about this many terms, which bounds the data sent to each task.
BLOCK_TERMS = 2_000_000

# Sentinel term whose row lists a segment's documents; its positions are the document end offsets.
_DOCUMENT_LIST_TERM = ""
_INDEX_SCHEMA = (
    "segment long, term binary, gaps binary, doc array<long>, version array<int>"
)
_MATCH_SCHEMA = "phrase long, doc long, version int, start int, end int"
_GAP_TYPE = np.dtype("<u4")
_CANDIDATES_PER_BATCH = 2**19


def index_terms(text: str) -> str:
    """Return a SQL expression that tokenizes ``text`` as the index does, into runs of letters and digits.

    Only A to Z are lower-cased, and every non-ASCII character counts as a letter.
    """
    lowercased = (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return rf"regexp_extract_all({lowercased}, r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', 0)"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Build one row per segment and term. Positions are delta-encoded so that they compress well."""
    first_segment_id = TaskContext.get().partitionId() << 32
    for segment_id, batch in enumerate(
        coalesce_batches(split_batches(batches, "text"), SEGMENT_BYTES),
        first_segment_id,
    ):
        words = split_words(batch["text"], LETTERS_AND_DIGITS)
        gaps = np.diff(words.offsets).astype(_GAP_TYPE).tobytes()
        yield [segment_id], [_DOCUMENT_LIST_TERM], [gaps], *(
            [batch[name].to_pylist()] for name in DOC_KEY_COLUMNS
        )

        encoded = words.strings().dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(np.bincount(term_ids))
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(_GAP_TYPE)
        gaps = np.diff(positions, prepend=positions[:1])
        gaps[offsets[:-1]] = positions[offsets[:-1]]
        terms = pc.binary_slice(encoded.dictionary, 0, -1)
        nulls = pa.nulls(len(encoded.dictionary))
        yield np.full(len(terms), segment_id), terms, pack_strings(
            gaps, _GAP_TYPE.itemsize * offsets
        ), nulls, nulls


class _PostingLists:
    """The posting lists of one segment, stored as a single sorted array of (list_id << 32 | position)."""

    def __init__(self, gaps: pa.Array):
        data, offsets = unpack_strings(gaps)
        self.offsets = offsets // _GAP_TYPE.itemsize
        self.sizes = np.diff(self.offsets)
        prefix_sums = sizes_to_offsets(data.view(_GAP_TYPE))
        bases = (np.arange(len(gaps)) << 32) - prefix_sums[self.offsets[:-1]]
        self.entries = np.append(
            prefix_sums[1:] + bases.repeat(self.sizes), len(gaps) << 32
        )

    def positions(self, list_ids: np.ndarray) -> np.ndarray:
        return (
            self.entries[concat_ranges(self.offsets[list_ids], self.sizes[list_ids])]
            & 0xFFFFFFFF
        )

    def next_from(self, list_ids: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after ``min_position``, or a value past all positions if none."""
        return self.entries[
            self.entries.searchsorted(list_ids << 32 | np.maximum(min_position, 0))
        ] - (list_ids << 32)


def _intersect_postings(
    postings: _PostingLists, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate start positions for each phrase (a row of ``terms``).

    Candidates come from the rarest term and are then filtered by each remaining term.
    """
    by_frequency = np.argsort(postings.sizes[terms], axis=1, kind="stable")
    terms = np.take_along_axis(terms, by_frequency, axis=1)
    candidate_counts = postings.sizes[terms[:, 0]]
    for batch_slice in batch_slices(
        candidate_counts * (slop + 1), _CANDIDATES_PER_BATCH
    ):
        phrase = batch_slice.start + owners(candidate_counts[batch_slice])
        start = postings.positions(terms[batch_slice, 0]) - by_frequency[phrase, 0]
        for rank in range(1, terms.shape[1]):
            expected = start + by_frequency[phrase, rank]
            within_slop = (
                postings.next_from(terms[phrase, rank], expected - slop)
                <= expected + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]
        yield phrase, start


def _find_minimal_spans(
    postings: _PostingLists,
    terms: np.ndarray,
    phrase: np.ndarray,
    candidates: np.ndarray,
    slop: int,
) -> tuple:
    """Find the minimal spans around the candidate start positions that contain a phrase's terms in order."""
    phrase = phrase.repeat(slop + 1)
    min_start = (candidates[:, None] - np.arange(slop + 1)).ravel()
    start = last = postings.next_from(terms[phrase, 0], min_start)
    for term_idx in range(terms.shape[1]):
        if term_idx:
            last = postings.next_from(terms[phrase, term_idx], last + 1)
        in_range = last <= min_start + term_idx + slop
        phrase = phrase[in_range]
        min_start = min_start[in_range]
        start = start[in_range]
        last = last[in_range]
    order = np.lexsort((-start, last, phrase))
    minimal_idx = order[changes(phrase[order], last[order])]
    return phrase[minimal_idx], start[minimal_idx], last[minimal_idx] + 1


def _search_segment(
    segment: pa.Table, ids: np.ndarray, phrases: pa.Array, slop: int, unite: bool
) -> Iterator[Sequence]:
    vocabulary = segment["term"].combine_chunks()
    postings = _PostingLists(segment["gaps"].combine_chunks())
    doc_list_row = pc.index(vocabulary, _DOCUMENT_LIST_TERM).as_py()
    doc, version = (
        segment[name][doc_list_row].values.to_numpy() for name in DOC_KEY_COLUMNS
    )
    doc_offsets = np.append(0, postings.positions(np.array([doc_list_row])))

    list_ids = (
        pc.index_in(phrases.values.dictionary, vocabulary)
        .fill_null(-1)
        .to_numpy()[phrases.values.indices]
    )
    offsets = phrases.offsets.to_numpy()
    lengths = np.diff(offsets)
    has_all_terms = np.minimum.reduceat(list_ids, offsets[:-1]) >= 0
    for length in np.unique(lengths[has_all_terms]):
        selected = np.flatnonzero(has_all_terms & (lengths == length))
        terms = list_ids[offsets[selected, None] + np.arange(length)].astype(np.int64)
        for phrase, start in _intersect_postings(postings, terms, slop):
            end = start + length
            if slop:
                phrase, start, end = _find_minimal_spans(
                    postings, terms, phrase, start, slop
                )
            doc_idx = doc_offsets.searchsorted(start, "right") - 1
            in_doc = end <= doc_offsets[doc_idx + 1]
            phrase_ids = ids[selected[phrase[in_doc]]]
            doc_idx = doc_idx[in_doc]
            start = start[in_doc]
            end = end[in_doc]
            if unite:
                # Insert a one-position gap between documents so that spans never merge across them.
                first, end = merge_spans(
                    np.unique(phrase_ids, return_inverse=True)[1],
                    start + doc_idx,
                    end + doc_idx,
                )
                phrase_ids, doc_idx, start, end = (
                    phrase_ids[first],
                    doc_idx[first],
                    start[first],
                    end - doc_idx[first],
                )
            yield phrase_ids, doc[doc_idx], version[doc_idx], start - doc_offsets[
                doc_idx
            ], end - doc_offsets[doc_idx]


class PositionalIndex(NamedTuple):
    """A stored index that identifies documents by ``doc`` and ``version``.

    Use ``frames.join_doc_attributes`` to join results back to the source rows.
    """

    postings: DataFrame

    def documents(self) -> DataFrame:
        """Return ``doc``, ``version`` and ``n_words`` for every indexed row."""

        def extract_word_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Sequence]:
            for batch in batches:
                yield *(
                    batch[name].flatten() for name in DOC_KEY_COLUMNS
                ), unpack_strings(batch["gaps"])[0].view(_GAP_TYPE)

        doc_lists = self.postings.filter(col("term") == _DOCUMENT_LIST_TERM).select(
            *DOC_KEY_COLUMNS, "gaps"
        )
        return map_batches(
            doc_lists, extract_word_counts, "doc long, version int, n_words long"
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, unite: bool = False
    ) -> DataFrame:
        """Find every occurrence of the phrases, each given as a numeric ``phrase`` id and a ``terms`` array.

        Returns ``phrase``, ``doc``, ``version``, and the word positions ``start`` and ``end`` (exclusive).
        With ``slop``, the terms must appear in order with at most that many other words among them, and
        only minimal spans (containing no shorter match) are returned. Phrases may share an id, and ``unite``
        allows their overlapping matches to be merged. A phrase with a null id or no terms matches nothing.
        """
        terms = array_remove(array_compact("terms"), "").alias("terms")
        phrases = phrases.select(col("phrase").cast("long"), terms)
        phrases = materialize(
            phrases.filter("phrase IS NOT NULL AND size(terms) > 0").distinct()
        )
        num_blocks = math.ceil(
            (phrases.agg(F.sum(size("terms"))).first()[0] or 0) / BLOCK_TERMS
        )
        empty_df = self.postings.sparkSession.createDataFrame(
            arrow_schema(_MATCH_SCHEMA).empty_table()
        )
        block_id = pmod(xxhash64("phrase", "terms"), lit(max(num_blocks, 1)))
        matches = [
            self._search_block(phrases.filter(block_id == i), slop, unite)
            for i in range(num_blocks)
        ]
        return union_all(matches or [empty_df])

    def _search_block(self, phrases: DataFrame, slop: int, unite: bool) -> DataFrame:
        block = phrases.toArrow().sort_by("phrase")
        ids = block["phrase"].to_numpy()
        term_lists = block["terms"].combine_chunks()
        encoded_phrases = pa.ListArray.from_arrays(
            term_lists.offsets, term_lists.values.dictionary_encode()
        )
        schema = arrow_schema(_MATCH_SCHEMA)

        def search_segment(segment: pa.Table) -> pa.Table:
            with returning_memory():
                matches = _search_segment(segment, ids, encoded_phrases, slop, unite)
                return pa.Table.from_batches(
                    [to_record_batch(values, schema) for values in matches], schema
                )

        terms = phrases.select(
            explode(array_append("terms", _DOCUMENT_LIST_TERM)).alias("term")
        ).distinct()
        matching_postings = self.postings.join(broadcast(terms), "term", "semi")
        return materialize(
            matching_postings.groupBy("segment").applyInArrow(
                search_segment, _MATCH_SCHEMA
            )
        )


def build_index(docs: DataFrame, path: str | None = None) -> PositionalIndex:
    """Build a positional index and write it to a new directory at ``path``, or to a scratch directory by default."""
    path = path or f"{scratch_folder(docs.sparkSession, 'index')}/postings"
    postings = map_batches(
        docs.select(*identity(), text_bytes()), _segments, _INDEX_SCHEMA
    )
    postings.withColumn("term", col("term").cast("string")).write.parquet(
        path, compression="zstd"
    )
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Load the index that ``build_index`` wrote to ``path``."""
    return PositionalIndex(spark.read.parquet(path))
