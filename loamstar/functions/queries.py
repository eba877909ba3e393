"""Queries that apply each string or timestamp function in isolation to its intended source column."""

from pyspark.sql import DataFrame, SparkSession

from loamstar.functions import text, times
from loamstar.sources.folders import read_source


def strip_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strip HTML tags from plant descriptions, leaving entities encoded."""
    plants = read_source(spark, source_dir, "plants")
    return plants.select("id", text.strip_tags("description").alias("description"))


def decode_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decode one level of HTML entities in FAQ answers, leaving tags intact."""
    faqs = read_source(spark, source_dir, "plant_faqs")
    return faqs.select("id", text.decode_entities("answer").alias("answer"))


def prefix_before(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the first weather condition from each watering schedule."""
    schedules = read_source(spark, source_dir, "plant_reminders")
    return schedules.select(
        "id", text.prefix_before("weather_condition", ",").alias("first_condition")
    )


def title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert each planting's free-text plant name to title case."""
    plantings = read_source(spark, source_dir, "user_plant_histories")
    return plantings.select("id", text.title_case("plant_name").alias("plant_name"))


def canonical_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each plant's source name and its canonical warehouse name."""
    plants = read_source(spark, source_dir, "plants")
    return plants.select(
        "id", "name", text.warehouse_plant_name("name").alias("plant_name")
    )


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the raw timestamp strings sent by mobile clients and their parsed values."""
    user_plants = read_source(spark, source_dir, "user_plants")
    return user_plants.select(
        "id",
        "last_watered_at",
        times.parse_timestamp("last_watered_at").alias("parsed_at"),
    )
