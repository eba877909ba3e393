"""Language identification with a byte-level recurrent network, based on Kocmi and Bojar (2017), "LanideNN".

The bidirectional network processes a text in windows and labels every byte. Document probabilities
are mean-pooled over all bytes. Training uses a bounded sample; prediction needs no shuffle, and the
model is a few dozen kilobytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from loamstar.llm.arrays import (
    changes,
    sizes_to_offsets,
    owners,
    concat_ranges,
    find_runs,
    segment_sums,
    unpack_strings,
)
from loamstar.llm.frames import limit_batch_sizes, text_bytes, with_computed_columns
from loamstar.llm.gru import PADDING, Weights, fit, init_weights, label_probabilities
from loamstar.operators.joins import lookup
from loamstar.sources.scratch import materialize

UNDETERMINED = "und"

WINDOW_BYTES = 128
EXCERPT_CHARACTERS = 1024

_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.04
_HASH_RANGE = 2**40


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    weights: Weights


def has_letter() -> Column:
    """Return whether ``text`` contains a letter in any script."""
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the symbols of the windows beginning at ``starts``, padded from ``ends`` onwards."""
    positions = np.arange(WINDOW_BYTES)[:, None] + starts
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )


def _sample_excerpts(labelled_docs: DataFrame, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` distinct excerpts by text hash, roughly balanced across languages."""
    valid_docs = labelled_docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & has_letter()
    )
    counts = materialize(
        valid_docs.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    )
    text_hash = pmod(xxhash64("text"), lit(_HASH_RANGE))
    start = 1 + text_hash % greatest(length("text") - EXCERPT_CHARACTERS + 1, lit(1))
    excerpt = (
        substring("text", start.cast("int"), EXCERPT_CHARACTERS)
        .cast("binary")
        .alias("excerpt")
    )
    # ``turn`` approximates a text's rank within its language: consecutive values are about 1 apart.
    ranked_docs = lookup(valid_docs, counts, "lang").withColumn(
        "turn", text_hash / _HASH_RANGE * col("texts")
    )
    excerpts = (
        ranked_docs.filter(col("turn") < sample_size)
        .select("turn", "lang", excerpt)
        .distinct()
    )
    return (
        excerpts.orderBy(*excerpts.columns).limit(sample_size).toArrow().sort_by("lang")
    )


def _training_batches(
    excerpts: pa.Array, counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield window batches sampled evenly by language. Some windows switch language so the model learns local labels."""
    data, offsets = unpack_strings(excerpts)

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(counts), size=_TRAINING_BATCH_SIZE)
        rows = sizes_to_offsets(counts)[labels] + rng.integers(counts[labels])
        max_start = np.maximum(offsets[rows + 1] - offsets[rows] - WINDOW_BYTES, 0)
        return (
            _extract_windows(
                data, offsets[rows] + rng.integers(max_start + 1), offsets[rows + 1]
            ),
            labels,
        )

    while True:
        (symbols, labels), (other_symbols, other_labels) = (
            sample_windows(),
            sample_windows(),
        )
        switch_positions = rng.integers(1, 4 * WINDOW_BYTES, _TRAINING_BATCH_SIZE)
        switch_mask = (np.arange(WINDOW_BYTES)[:, None] >= switch_positions) & (
            symbols != PADDING
        )
        yield np.where(switch_mask, other_symbols, symbols), np.where(
            switch_mask, other_labels, labels
        )


def train_language_model(
    labelled_docs: DataFrame,
    sample_size: int = 4000,
    units: int = 8,
    steps: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, using one excerpt each from at most ``sample_size`` texts.

    Rows with no language or no letters are ignored, and duplicates count once. If no rows remain, the
    model has no languages. The default ``units`` per direction suits a handful of languages; increase it
    and ``steps`` for more. The result is independent of row order and partitioning.
    """
    limit_batch_sizes(labelled_docs.sparkSession)
    sample = _sample_excerpts(labelled_docs, sample_size)
    languages = sample["lang"].combine_chunks().dictionary_encode()
    rng = np.random.default_rng(seed)
    weights = init_weights(len(languages.dictionary), units, rng)
    if len(sample):
        batches = _training_batches(
            sample["excerpt"].combine_chunks(), np.bincount(languages.indices), rng
        )
        fit(weights, batches, np.linspace(_LEARNING_RATE, 0, steps, endpoint=False))
    return LanguageModel(tuple(languages.dictionary.to_pylist()), weights)


def _predict_windows(
    weights: Weights, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text indices, non-padding mask and label probabilities for each batch of windows, in order."""
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    rows = owners(window_counts)
    starts = offsets[rows] + WINDOW_BYTES * concat_ranges(0, window_counts)
    for batch_start in range(0, len(rows), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        symbols = _extract_windows(data, starts[batch], offsets[rows[batch] + 1])
        yield rows[batch], symbols != PADDING, label_probabilities(weights, symbols)


def _mean_pool_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Average the label probabilities over all bytes of each text."""
    data, offsets = unpack_strings(texts)
    totals = np.zeros((len(texts), len(weights.bias)))
    for rows, mask, probabilities in _predict_windows(weights, data, offsets):
        np.add.at(
            totals,
            rows,
            np.einsum("ltw,tw->wl", probabilities, mask.astype(np.float32)),
        )
    return np.clip(totals / np.maximum(np.diff(offsets), 1)[:, None], 0, 1)


def _predict_character_labels(
    weights: Weights, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most likely label at each character's first byte, and each text's character count."""
    data, offsets = unpack_strings(texts)
    labels = np.zeros(len(data), np.int64)
    if len(data) and len(weights.bias):
        labels = np.concatenate(
            [
                scores.argmax(axis=0).T[mask.T]
                for _, mask, scores in _predict_windows(weights, data, offsets)
            ]
        )
    is_char_start = data & 0xC0 != 0x80
    return labels[is_char_start], segment_sums(is_char_start, offsets)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``lang_scores`` in the order of ``model.languages``.

    Only ``text`` is read, and it is never truncated. A text that is null or has no letters is labelled ``und``
    with scores of 0, as is every text if the model has no languages. Ties go to the first language in
    alphabetical order. Rows are scored independently, so ids may be null or duplicated. Existing columns
    with an output name are overwritten, and empty input gives empty output.
    """
    languages = pa.array([UNDETERMINED, *model.languages])
    weights = model.weights

    def predict_languages(texts: pa.Array) -> list:
        scores = (
            _mean_pool_probabilities(weights, texts)
            if len(weights.bias)
            else np.zeros((len(texts), 0))
        )
        scores_with_und = np.column_stack([np.zeros(len(texts)), scores])
        score_lists = pa.LargeListArray.from_arrays(
            scores.shape[1] * np.arange(len(texts) + 1), scores.ravel()
        )
        return [
            languages.take(scores_with_und.argmax(axis=1)),
            scores_with_und.max(axis=1),
            score_lists,
        ]

    schema = "lang_pred string, score double, lang_scores array<double>"
    return with_computed_columns(
        docs, [when(has_letter(), text_bytes())], predict_languages, schema
    )


def with_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: runs of characters with the same label, as ``start``, ``end`` (exclusive) and ``lang``.

    Positions are zero-based, and the spans cover the whole text. Labels are not smoothed, so a name or a
    number can form a short span of its own. A text that ``identify_languages`` labels ``und`` has no spans.
    Ties, ids, existing columns and empty input are handled as in ``identify_languages``.
    """
    languages = pa.array(model.languages, pa.string())
    weights = model.weights

    def predict_spans(texts: pa.Array) -> list:
        labels, char_counts = _predict_character_labels(weights, texts)
        rows = owners(char_counts)
        run_starts, run_lengths = find_runs(changes(rows, labels))
        span_starts = run_starts - sizes_to_offsets(char_counts)[rows[run_starts]]
        fields = [
            span_starts,
            span_starts + run_lengths,
            languages.take(labels[run_starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return [
            pa.LargeListArray.from_arrays(
                sizes_to_offsets(np.bincount(rows[run_starts], minlength=len(texts))),
                spans,
            )
        ]

    schema = "lang_spans array<struct<start: int, end: int, lang: string>>"
    is_classifiable = has_letter() & lit(bool(model.languages))
    return with_computed_columns(
        docs, [when(is_classifiable, text_bytes())], predict_spans, schema
    )
