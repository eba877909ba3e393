"""Brute-force Python reference implementations of the corpus operators."""

import base64
import re
from collections.abc import Callable, Sequence
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

from loamstar.llm.vocabulary import SPLIT_PATTERN
from tests.llm.corpora import Rows


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def bytes_of(text: str | None) -> bytes:
    return (text or "").encode()


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", bytes_of(text).lower().decode())
    )


def removal_masks(
    rows: Rows, tokenizer: Callable[[str | None], Sequence], window_size: int
) -> dict[tuple, list[bool]]:
    """Return a mask for each distinct row, marking the tokens covered by a previously seen n-gram."""
    seen_ngrams, masks = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        tokens = tokenizer(text)
        mask = masks[doc_id, text] = [False] * len(tokens)
        for start in range(len(tokens) - window_size + 1):
            if tokens[start : start + window_size] in seen_ngrams:
                mask[start : start + window_size] = [True] * window_size
            seen_ngrams.add(tokens[start : start + window_size])
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for removed, run in groupby(range(len(mask)), mask.__getitem__)
        if removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def get_shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = words_of(bytes_of(text).lower().decode())
    return frozenset(
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_similar_pairs(
    rows: Rows, shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple[tuple, tuple, float]]:
    shingles = {row: get_shingles(row[1], shingle_size) for row in rows}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    pair_counts = (
        (a, b, overlap, len(shingles[a]) + len(shingles[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pair_counts
        if 100 * overlap >= threshold_pct * union
    ]


def components(
    rows: Rows, shingle_size: int = 5, threshold_pct: int = 80
) -> dict[tuple, int | None]:
    """Map each distinct row to the minimum ID in its connected component of near-duplicates."""
    clusters = {row: {row} for row in rows}
    for a, b, _ in find_similar_pairs(rows, shingle_size, threshold_pct):
        if b not in clusters[a]:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return {
        row: min((doc_id for doc_id, _ in cluster if doc_id is not None), default=None)
        for row, cluster in clusters.items()
    }


def benchmark_overlap(
    text: str | None, items: Rows, window_size: int = 13
) -> tuple[int, int, list[int]]:
    """Return the text's word count, its contaminated word count and the matching benchmark item IDs."""
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    vocabulary = set(words)
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(window_size, len(item_words))
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        if item_words and any(map(vocabulary.issuperset, ngrams)):
            for start in range(len(words)):
                if words[start : start + ngram_size] in ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
