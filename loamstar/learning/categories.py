"""Naive Bayes classifier that predicts a plant's category from its description.

The model is a DataFrame of word counts, so the vocabulary is not capped as the catalogue grows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    expr,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    rint,
)

from loamstar.functions.text import WAREHOUSE_PASSES, plain_text
from loamstar.operators.joins import lookup
from loamstar.sources.scratch import materialize

# Plants whose id is divisible by this are held out of training to measure accuracy.
HOLDOUT_MODULUS = 5

# Fixed-point unit for summing logarithms, so identical descriptions score the same in any summation order.
_LOG_UNIT = 2.0**-24


def _build_examples(plants: DataFrame, categories: DataFrame) -> DataFrame:
    # Deduplicate words within each description so that a very long one cannot dominate the counts.
    text = lower(plain_text("description", WAREHOUSE_PASSES))
    words = array_distinct(regexp_extract_all(text, lit(r"\p{L}+"), 0))
    known_categories = categories.selectExpr(
        "id AS plant_category_id", "id AS known_category_id"
    )
    return lookup(plants, known_categories, "plant_category_id").select(
        col("id").alias("plant_id"),
        "known_category_id",
        (col("id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        words.alias("words"),
    )


def _count_words_by_category(train_df: DataFrame, labels: list[int]) -> DataFrame:
    """Return each ``word`` with a ``uses`` array of its count per category, in ``labels`` order."""
    counts = array(*[count_if(col("known_category_id") == label) for label in labels])
    return (
        train_df.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(counts.alias("uses"))
    )


def _log_likelihoods(word_counts: DataFrame, class_sizes: list[int]) -> Column:
    """Build an aggregate expression that scores a description's words per category, with Laplace smoothing."""
    count_cols = [col("uses")[i] for i in range(len(class_sizes))]
    vocab_size, *totals = word_counts.agg(count("*"), *map(F.sum, count_cols)).first()
    scores = []
    for count_col, total, class_size in zip(count_cols, totals, class_sizes):
        log_count_sum = (
            coalesce(F.sum(rint(log1p(count_col) / _LOG_UNIT).cast("long")), lit(0))
            * _LOG_UNIT
        )
        smoothed_total = total + vocab_size if vocab_size else 1
        scores.append(
            math.log(class_size + 1)
            + log_count_sum
            - count("uses") * math.log(smoothed_total)
        )
    return array(*scores)


def suggest_categories(plants: DataFrame, categories: DataFrame) -> DataFrame:
    """Predict each plant's category with a confidence score. Both are null if there is no labelled training data."""
    examples = materialize(_build_examples(plants, categories))
    base_cols = ["plant_id", "known_category_id", "held_out"]
    train_df = examples.filter("known_category_id IS NOT NULL AND NOT held_out")
    # Safe to collect: the categories are a small, fixed set.
    class_sizes = dict(train_df.groupBy("known_category_id").count().collect())
    labels = sorted(class_sizes)
    if not labels:
        return examples.selectExpr(
            *base_cols,
            "bigint(NULL) AS suggested_category_id",
            "double(NULL) AS confidence",
        )
    word_counts = materialize(_count_words_by_category(train_df, labels))
    scored_df = (
        lookup(
            examples.select(*base_cols, explode_outer("words").alias("word")),
            word_counts,
            "word",
        )
        .groupBy(base_cols)
        .agg(
            _log_likelihoods(
                word_counts, [class_sizes[label] for label in labels]
            ).alias("scores")
        )
        .withColumn("best", array_max("scores"))
    )
    best_position = array_position("scores", col("best")).cast("int")
    return scored_df.select(
        *base_cols,
        element_at(lit(labels).cast("array<bigint>"), best_position).alias(
            "suggested_category_id"
        ),
        expr(
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best)) AS confidence"
        ),
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on held-out plants with a known category."""
    return (
        predictions.filter("held_out")
        .selectExpr("avg(int(suggested_category_id = known_category_id))")
        .first()[0]
    )
