"""Queries that train and apply each model on a Parquet dump and log its evaluation metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loamstar.analytics.common import get_user_plant_pairs
from loamstar.functions.times import timestamp_ntz_literal
from loamstar.learning import categories, lapse, recommend, segments
from loamstar.session import run_in_parallel
from loamstar.sources.folders import read_source, read_sources
from loamstar.sources.scratch import materialize

log = logging.getLogger(__name__)


def recommend_plants(
    spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Recommend five new plants per user, training on ownership before ``cutoff`` and evaluating on the rest."""
    user_plants = read_source(spark, source_dir, "user_plants")
    before_cutoff = col("created_at") < timestamp_ntz_literal(cutoff)
    train_df = materialize(get_user_plant_pairs(user_plants.filter(before_cutoff)))
    rule_builders = {
        "learned": recommend.learn_rules,
        "most_owned": recommend.popularity_rules,
    }
    recommendations = run_in_parallel(
        spark,
        lambda name: materialize(
            recommend.recommend_top_plants(train_df, rule_builders[name](train_df))
        ),
        rule_builders,
    )
    log.info(
        "hit rates: %s",
        recommend.compute_hit_rates(
            train_df,
            get_user_plant_pairs(user_plants.filter(~before_cutoff)),
            **recommendations
        ),
    )
    return recommendations["learned"]


def predict_watering_lapse(
    spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Predict the probability that each user active shortly before ``cutoff`` stops watering."""
    predictions = lapse.predict_lapse(
        read_source(spark, source_dir, "watering_histories"), cutoff
    )
    log.info("area under the ROC curve: %s", lapse.area_under_roc(predictions))
    return predictions


def gardener_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each user's activity counts and assign the user to one of five segments."""
    table_names = "users", "user_plants", "user_plant_histories", "watering_histories"
    users, segment_summaries = segments.segment_gardeners(
        *read_sources(spark, source_dir, *table_names)
    )
    for summary in segment_summaries:
        log.info("segment %d has %d users and the centre %s", *summary)
    return users


def suggest_plant_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each plant's category from its description alone."""
    predictions = categories.suggest_categories(
        *read_sources(spark, source_dir, "plants", "plant_categories")
    )
    log.info(
        "accuracy on the held-out plants: %s", categories.held_out_accuracy(predictions)
    )
    return predictions
