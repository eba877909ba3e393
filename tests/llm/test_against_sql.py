"""Check corpus reports against their reference SQL, where a SQL equivalent exists."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loamstar.llm import queries
from loamstar.session import run_in_parallel
from tests.helpers import assert_same_as_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_rows

QUERIES_WITH_SQL = [
    queries.repeated_words,
    queries.repeated_bytes,
    queries.near_duplicates,
    queries.benchmark_contamination,
]


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory) -> str:
    """Write an edge-case corpus with unique IDs and a benchmark containing excerpts from it."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [text for _, text in make_edge_case_rows(seed=9)]
    items = [*EDGE_CASE_TEXTS, *[text[:300] for text in texts[::20] if text]]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(spark, query, sample_dump, awkward_corpus):
    def check_corpus(corpus_dir):
        assert_same_as_sql(query(spark, corpus_dir), query, corpus_dir)

    run_in_parallel(spark, check_corpus, [sample_dump, awkward_corpus])
