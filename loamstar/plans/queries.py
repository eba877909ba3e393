"""Entry points that build individual models from a Parquet dump of the source tables.

Every function overwrites its model in the output layer ``output_dir`` (by default a scratch folder)
and returns the written data. The layer uses Parquet, which distinguishes empty strings from nulls.
Missing audit timestamps default to ``DEFAULT_RUN_TIME``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loamstar.plans import dimensions, facts
from loamstar.plans.inputs import ModelInputs
from loamstar.sources.folders import publish


def _publish(
    model: Callable[[ModelInputs], DataFrame],
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
) -> DataFrame:
    return publish(
        model(ModelInputs.from_dump(spark, source_dir)), model.__name__, output_dir
    )


def dim_users(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleansed user dimension."""
    return _publish(dimensions.dim_users, spark, source_dir, output_dir)


def dim_my_plants(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the owned plant dimension, enriched with user and plant names."""
    return _publish(dimensions.dim_my_plants, spark, source_dir, output_dir)


def dim_planting_histories(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the planting history dimension, enriched with user names."""
    return _publish(dimensions.dim_planting_histories, spark, source_dir, output_dir)


def dim_watering_histories(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the watering history dimension, enriched with user and plant names."""
    return _publish(dimensions.dim_watering_histories, spark, source_dir, output_dir)


def dim_customize_watering_reminders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the custom watering reminder dimension."""
    return _publish(
        dimensions.dim_customize_watering_reminders, spark, source_dir, output_dir
    )


def dim_plants(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the plant catalogue dimension."""
    return _publish(dimensions.dim_plants, spark, source_dir, output_dir)


def dim_watering_reminders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue's watering schedule dimension."""
    return _publish(dimensions.dim_watering_reminders, spark, source_dir, output_dir)


def dim_plant_faqs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the plant FAQ dimension, with questions and answers as plain text."""
    return _publish(dimensions.dim_plant_faqs, spark, source_dir, output_dir)


def dim_plant_instructions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the growing instruction dimension."""
    return _publish(dimensions.dim_plant_instructions, spark, source_dir, output_dir)


def dim_plant_characteristics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the plant characteristics dimension (size and leaf colour)."""
    return _publish(dimensions.dim_plant_characteristics, spark, source_dir, output_dir)


def fact_plants_data(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue fact table."""
    return _publish(facts.fact_plants_data, spark, source_dir, output_dir)


def fact_user_activities(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the activity fact table, joined on user name and canonical plant name."""
    return _publish(facts.fact_user_activities, spark, source_dir, output_dir)


def fact_user_activities_full_names(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the activity fact table, joined on user name and full plant name."""
    inputs = ModelInputs.from_dump(spark, source_dir, canonical_names=False)
    return publish(
        facts.fact_user_activities(inputs),
        "fact_user_activities_full_names",
        output_dir,
    )


def fact_user_activities_by_user_id(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the activity fact table, joined on user id to avoid merging users with the same name."""
    fact_df = facts.fact_user_activities(
        ModelInputs.from_dump(spark, source_dir), facts.USER_ID_JOIN_KEYS
    )
    return publish(fact_df, "fact_user_activities_by_user_id", output_dir)
