"""Run the corpus operators on a directory with the Parquet tables ``documents``, ``embeddings`` and ``benchmark``.

These are reporting queries, so they return SHA-256 digests in place of full texts or token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    log,
    octet_length,
    replace,
)

from loamstar.llm.bpe import encode_and_decode
from loamstar.llm.byte_repeats import remove_repeated_bytes
from loamstar.llm.decontamination import flag_contamination
from loamstar.llm.frames import text_bytes
from loamstar.llm.jaccard import near_duplicate_components
from loamstar.llm.language import identify_languages, train_language_model
from loamstar.llm.neighbours import build_vector_index, nearest_neighbours
from loamstar.llm.sharding import kd_tree_shards
from loamstar.llm.substrings import remove_repeated_words
from loamstar.llm.token_counts import count_tokens, proven_tokenizer
from loamstar.llm.vocabulary import read_ranks, resolve_tokenizer_path
from loamstar.sources.folders import open_dump

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    return open_dump(spark, corpus_dir).read(table_name)


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out from language model training for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        build_vector_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    tokenizer = proven_tokenizer(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    return count_tokens(read_table(spark, corpus_dir), tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, corpus_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    vocabulary = read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return encode_and_decode(read_table(spark, corpus_dir), vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_words(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words are removed from each document by deduplicating 20-word sequences."""
    deduplicated = remove_repeated_words(read_table(spark, corpus_dir))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def document_shards(spark: SparkSession, corpus_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, grouped by similar length, line length and script."""
    size = length(text_bytes()).cast("long") + 1
    features = read_table(spark, corpus_dir).select(
        "doc_id",
        size.alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        log(size).alias("log_size"),
        log(size / (size - octet_length(replace("text", lit("\n"))))).alias(
            "log_line_size"
        ),
        (size / (length("text") + 1)).alias("bytes_per_character"),
    )
    dimensions = ["log_size", "log_line_size", "bytes_per_character"]
    return kd_tree_shards(
        features, dimensions, "size", "text_crc32", shards=shards
    ).rows.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words of each document are in a 13-gram shared with a benchmark item, and which items match."""
    flagged = flag_contamination(
        read_table(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return flagged.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component, using a Jaccard threshold of 0.8 on five-word shingles."""
    components = near_duplicate_components(read_table(spark, corpus_dir))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def repeated_bytes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many bytes are removed from each document by deduplicating 100-byte substrings."""
    return remove_repeated_bytes(read_table(spark, corpus_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
