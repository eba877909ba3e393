"""Tests for the corpus pipeline using injected cases, and for the built-in reports against brute-force results."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loamstar.llm import queries
from loamstar.llm.bpe import ID_TYPE
from loamstar.llm.vocabulary import resolve_tokenizer_path
from loamstar.session import run_in_parallel
from loamstar.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import COLLIDING_COLUMNS


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def write_corpus(corpus_dir, rows, items):
    ids, texts, languages = zip(*rows) if rows else ((), (), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages, pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in [*COLLIDING_COLUMNS, "lang_pred", "contaminated"]
    }
    pq.write_table(pa.table(columns | extra_columns), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_filters_its_injected_cases(spark, sample_dump, tmp_path):
    sample = pq.read_table(f"{sample_dump}/documents.parquet").to_pylist()
    rng = np.random.default_rng(1)
    words = {
        lang: " ".join(row["text"] for row in sample if row["lang"] == lang).split()
        for lang in ("en", "fr")
    }

    def make_text(n_words, lang="en"):
        return " ".join(
            words[lang][n] for n in rng.integers(len(words[lang]), size=n_words)
        )

    clean_rows = [
        (n, make_text(200, lang), lang) for n, lang in enumerate(["en", "fr"] * 20)
    ] + [(40, make_text(100_000), None)]
    passage = make_text(60, "fr")
    benchmark_item = make_text(30)
    prefix = make_text(100) + " é"
    suffix = "à " + make_text(100)
    injected_rows = [
        *[
            (100 + n, invalid_text, "en")
            for n, invalid_text in enumerate([None, "", "12 34 !?"])
        ],
        (200, clean_rows[0][1], "en"),
        (201, clean_rows[1][1] + " un mot", "fr"),
        clean_rows[2],
        (300, f"{make_text(100)} ©{passage}á {make_text(100)}", "en"),
        (301, prefix + passage + suffix, "en"),
        (400, f"{make_text(100)} {benchmark_item} {make_text(100)}", "en"),
        (None, make_text(200), None),
    ]
    corpus_dir = write_corpus(tmp_path, clean_rows + injected_rows, [benchmark_item])
    docs_df = queries.read_table(spark, corpus_dir)
    schema, id_counts, dropped_by_stage = (
        docs_df.dtypes,
        Counter(row[0] for row in clean_rows + injected_rows),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == schema
        remaining_counts = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
        dropped_by_stage[name], id_counts = (
            set(id_counts - remaining_counts),
            remaining_counts,
        )
    assert dropped_by_stage == {
        "language_id": {100, 101, 102},
        "jaccard_join": {2, 200, 201},
        "suffix_array_dedup": set(),
        "decontamination": {400},
    }
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    reference_tokenizer = brute_force.load_tiktoken_encoding(
        resolve_tokenizer_path(queries.RANKS_FILE)
    )
    encoded_rows = corpus_pipeline.encode_tokens(spark, docs_df, corpus_dir).collect()
    texts = {
        row.doc_id: reference_tokenizer.decode(
            np.frombuffer(row.token_ids, ID_TYPE).tolist()
        )
        for row in encoded_rows
    }
    assert texts == {
        row[0]: row[1] for row in clean_rows + injected_rows if row[0] in id_counts
    } | {301: prefix[:-1] + suffix[1:]}


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    corpus_pipeline.main(
        [
            write_corpus(tmp_path, [], ["an item"]),
            output_path := str(tmp_path / "tokens"),
        ]
    )
    assert spark.read.parquet(output_path).select("token_ids").collect() == []


def test_language_filter_without_labels_drops_only_texts_with_no_letters(
    spark, tmp_path
):
    corpus_dir = write_corpus(
        tmp_path,
        [(1, "some words", None), (2, "123", "en"), (3, None, None)],
        ["an item"],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, queries.read_table(spark, corpus_dir), corpus_dir
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def rows(small):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small}/documents.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def reports(spark, small):
    """Run each report and return its rows keyed by document ID."""
    report_queries = [
        queries.token_counts,
        queries.token_round_trip,
        queries.document_languages,
        queries.repeated_words,
        queries.repeated_bytes,
        queries.document_shards,
        queries.benchmark_contamination,
        queries.near_duplicates,
    ]
    return run_in_parallel(
        spark,
        lambda query: {row[0]: row[1:] for row in query(spark, small).collect()},
        report_queries,
    )


def test_token_reports(reports, rows):
    reference_tokenizer = brute_force.load_tiktoken_encoding(
        resolve_tokenizer_path(queries.RANKS_FILE)
    )
    for doc_id, text in rows:
        ids = np.array(reference_tokenizer.encode_ordinary(text), ID_TYPE)
        assert reports[queries.token_counts][doc_id] == (
            len(text.encode()),
            len(ids),
            len(ids) > 1024,
        )
        assert reports[queries.token_round_trip][doc_id] == (
            len(ids),
            sha256(ids.tobytes()),
            sha256(text.encode()),
        )


def test_substring_deduplication_reports(reports, rows):
    for (doc_id, text), mask in brute_force.removal_masks(
        rows, brute_force.words_of, 20
    ).items():
        deduplicated = " ".join(
            word
            for word, is_removed in zip(brute_force.words_of(text), mask)
            if not is_removed
        )
        assert reports[queries.repeated_words][doc_id] == (
            len(mask),
            sum(mask),
            sha256(deduplicated.encode()),
        )
    for (doc_id, text), mask in brute_force.removal_masks(
        rows, brute_force.bytes_of, 100
    ).items():
        deduplicated = bytes(
            byte for byte, is_removed in zip(text.encode(), mask) if not is_removed
        )
        spans = brute_force.mask_to_spans(mask)
        assert reports[queries.repeated_bytes][doc_id] == (
            len(mask),
            sum(mask),
            len(spans),
            sha256(deduplicated),
        )


def test_near_duplicate_report(reports, rows):
    for (doc_id, text), component_id in brute_force.components(rows).items():
        assert reports[queries.near_duplicates][doc_id][:2] == (
            len(brute_force.get_shingles(text)),
            component_id,
        )


def test_contamination_report(reports, rows, small):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{small}/benchmark.parquet").to_pylist()
    ]
    for doc_id, text in rows:
        n_words, n_hit, matched_items = brute_force.benchmark_overlap(text, items)
        items_digest = sha256(",".join(sorted(map(str, matched_items))).encode())
        expected = (
            n_words,
            n_hit,
            len(matched_items),
            items_digest,
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        assert reports[queries.benchmark_contamination][doc_id] == expected


def test_shard_and_language_reports(reports, rows):
    shard_sizes = Counter()
    for doc_id, text in rows:
        size, checksum, weighting, shard, _, growth = reports[queries.document_shards][
            doc_id
        ]
        assert (size, checksum, weighting, growth) == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "bytes",
            None,
        )
        assert reports[queries.document_languages][doc_id][0] == (
            zlib.crc32(str(doc_id).encode()) % 3 == 1
        )
        shard_sizes[shard] += size
    max_doc_bytes = max(len(text.encode()) for _, text in rows)
    assert [shard_sizes[shard] for shard in range(8)] == pytest.approx(
        [shard_sizes.total() / 8] * 8, abs=max_doc_bytes
    )
