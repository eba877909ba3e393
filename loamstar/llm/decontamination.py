"""Benchmark contamination detection for training documents, using phrase search over a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from loamstar.llm.frames import DOC_KEY_COLUMNS, join_doc_attributes, stored
from loamstar.llm.postings import PositionalIndex, build_index, index_terms
from loamstar.operators.joins import lookup
from loamstar.sources.scratch import materialize


def compute_benchmark_overlap(
    index: PositionalIndex, benchmark: DataFrame, ngram_size: int = 13, slop: int = 0
) -> DataFrame:
    """Return ``n_words``, ``n_hit`` and the sorted benchmark ``items`` with matching n-grams per indexed document.

    The same stored index can be reused across benchmarks.
    """
    item_terms = benchmark.select(
        "item_id", expr(index_terms("text")).alias("terms")
    ).filter("size(terms) > 0")
    items = materialize(
        item_terms.select("item_id")
        .distinct()
        .withColumn("phrase", monotonically_increasing_id())
    )
    starts = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("terms", start, ngram_size))
    phrases = lookup(item_terms, items, "item_id").select(
        "phrase", explode(ngrams).alias("terms")
    )
    matches = lookup(
        index.search(phrases, slop, unite=True).distinct(), items, "phrase"
    )

    preceding_window = (
        Window.partitionBy(*DOC_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits = (
        matches.withColumn("newly_hit", new_hit_count)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
    )
    overlap = lookup(index.documents().distinct(), hits, DOC_KEY_COLUMNS)
    return overlap.withColumns(
        {"n_hit": expr("nvl(n_hit, 0)"), "items": expr("nvl(items, array())")}
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    threshold_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` (at least ``threshold_percent`` of words match).

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters and digits, with A-Z
    lowercased. Each item is split into n-grams of ``ngram_size`` words; a shorter item is used in full.
    A document word matches if it falls within an occurrence of an n-gram, which may be interrupted by
    up to ``slop`` other words.

    Documents with null text or no words are never flagged, and such items match nothing. The threshold
    is inclusive. Items with the same id count as one; items with a null id contribute to ``n_hit`` but
    are omitted from ``items``. Duplicate rows get the same result, and document ids may be null. Output
    columns overwrite columns of the same name. Empty input produces an empty result, and an empty
    benchmark flags no documents.
    """
    overlap = stored(
        docs.sparkSession,
        lambda: compute_benchmark_overlap(
            build_index(docs), benchmark, ngram_size, slop
        ),
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= threshold_percent * col("n_words")
    )
    return join_doc_attributes(
        docs, overlap.withColumn("contaminated", is_contaminated)
    )
