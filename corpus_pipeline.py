"""From raw documents to token ids for training: filter by language, deduplicate, decontaminate, encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its result is
materialized to the shared scratch directory before the next stage starts, so executor loss never causes
a completed stage to be recomputed.

All stages accept null texts and ids, duplicate rows, arbitrary extra columns and empty tables. Every
stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from loamstar.llm.bpe import encode_and_decode
from loamstar.llm.byte_repeats import remove_repeated_bytes
from loamstar.llm.decontamination import flag_contamination
from loamstar.llm.jaccard import drop_near_duplicates
from loamstar.llm.language import has_letter, identify_languages, train_language_model
from loamstar.llm.queries import RANKS_FILE, read_table
from loamstar.llm.vocabulary import read_ranks, resolve_tokenizer_path
from loamstar.session import build_session
from loamstar.sources.scratch import materialize

# Set below 0.5 so that documents mixing two known languages are kept.
MIN_LANGUAGE_SCORE = 0.35


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all columns in a ``row`` struct to avoid collisions with operator output."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the labelled languages.

    The model is trained on the documents' own labels. If there are none, all documents with a letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    return (
        identify_languages(_wrap_rows(docs), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of substrings of at least 100 bytes, and update ``n_chars`` on modified rows.

    No rows are dropped, even if their text becomes empty. Null text stays null.
    """
    updates = {
        "text": col("kept").cast("string"),
        "n_chars": length(col("kept").cast("string")),
    }
    row = col("row")
    for name in updates.keys() & set(docs.columns):
        row = row.withField(name, updates[name].cast(docs.schema[name].dataType))
    deduped = remove_repeated_bytes(_wrap_rows(docs), whole_characters=True)
    return deduped.select(
        when(col("n_removed") > 0, row).otherwise(col("row")).alias("row")
    ).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are in passages matching the ``benchmark`` table."""
    flagged = flag_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and add SHA-256 hashes of the token ids and decoded text. Null text yields no tokens."""
    vocabulary = read_ranks(resolve_tokenizer_path(RANKS_FILE))
    return encode_and_decode(docs.select("doc_id", "text"), vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    spark = build_session("loamstar corpus pipeline")
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
