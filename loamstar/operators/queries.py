"""Standalone queries that apply each table operator to a representative source table.

Use them to inspect the effect of a single step on a dump before a job applies all of them.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loamstar.operators import cleanse, joins, profile
from loamstar.schemas import CREDENTIAL_COLUMNS, DEFAULT_RUN_TIME
from loamstar.sources.folders import (
    ParquetFolder,
    publish,
    read_application_tables,
    read_source,
    read_sources,
)

log = logging.getLogger(__name__)


def project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the users without their credential columns."""
    users = read_source(spark, source_dir, "users")
    return users.select(
        [name for name in users.columns if name not in CREDENTIAL_COLUMNS]
    )


def rename_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the plants with ``id`` and ``name`` renamed to ``plant_id`` and ``plant_name``."""
    return joins.rename_keys(read_source(spark, source_dir, "plants"), "plant")


def fill_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill null and NaN numeric values in the plant characteristics with 0."""
    return cleanse.fill_numeric(read_source(spark, source_dir, "plant_characteristics"))


def fill_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill null strings in the plant instructions with a dash."""
    return cleanse.fill_text(read_source(spark, source_dir, "plant_instructions"))


def fill_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill null timestamps in the watering history with the run time."""
    return cleanse.fill_timestamps(
        read_source(spark, source_dir, "watering_histories"), DEFAULT_RUN_TIME
    )


def fill_unknown_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the key columns of the custom watering reminders, with -1 for missing keys."""
    reminders = read_source(spark, source_dir, "customize_watering_reminders")
    return cleanse.fill_unknown_keys(
        reminders.select("id", "my_plant_id", "user_id", "plant_id")
    )


def backfill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill missing audit timestamps in the planting history with the run time."""
    return cleanse.backfill_audit_timestamps(
        read_source(spark, source_dir, "user_plant_histories"), DEFAULT_RUN_TIME
    )


def floats_to_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncate the sizes in the plant characteristics to integers."""
    return cleanse.floats_to_integers(
        read_source(spark, source_dir, "plant_characteristics")
    )


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop exact duplicates from the user plants, keeping all distinct versions of each id."""
    return cleanse.drop_duplicate_rows(read_source(spark, source_dir, "user_plants"))


def cleanse_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the plant FAQs after one cleansing pass and log the number of duplicate rows removed."""
    faqs = cleanse.clean_values(
        read_source(spark, source_dir, "plant_faqs"), DEFAULT_RUN_TIME
    )
    observation = Observation()
    cleansed = publish(
        cleanse.observe_duplicate_counts(
            cleanse.count_row_occurrences(faqs), observation
        ),
        "plant_faqs",
        output_dir,
    )
    log.info(
        "removed %d repeated rows from plant_faqs", observation.get["duplicate_rows"]
    )
    return cleansed


def normalize_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the mobile client's timestamp strings in the user plants and backfill the audit timestamps."""
    return cleanse.normalize_types(
        read_source(spark, source_dir, "user_plants"), DEFAULT_RUN_TIME
    )


def clean_text_columns(
    spark: SparkSession, source_dir: str, table: str = "pages"
) -> DataFrame:
    """Convert every string column in a table of web articles to plain text."""
    return cleanse.clean_text_columns(ParquetFolder(spark, source_dir).read(table))


def _rename_id(df: DataFrame, key: str) -> DataFrame:
    return df.withColumnRenamed("id", key)


def lookup_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the raw user and plant names to the watering history, keeping unmatched rows."""
    waterings, users, plants = read_sources(
        spark, source_dir, "watering_histories", "users", "plants"
    )
    with_user_names = joins.lookup(
        waterings, users.selectExpr("id AS user_id", "name AS user_name"), "user_id"
    )
    return joins.lookup(
        with_user_names,
        plants.selectExpr("id AS plant_id", "name AS plant_name"),
        "plant_id",
    )


def join_suffixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each plant instruction to its category and plant, adding suffixes to colliding column names."""
    instructions, categories, plants = read_sources(
        spark,
        source_dir,
        "plant_instructions",
        "plant_instruction_categories",
        "plants",
    )
    key = "instruction_category_id"
    instructions = joins.lookup(
        instructions, _rename_id(categories, key), key, suffix="_category"
    )
    return joins.lookup(
        instructions, _rename_id(plants, "plant_id"), "plant_id", suffix="_plant"
    )


def attach_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the user plants' key columns, with table-level distinct owner and plant counts on every row."""
    user_plants = read_source(spark, source_dir, "user_plants").select(
        "id", "user_id", "plant_id"
    )
    return joins.attach_distinct_counts(
        user_plants, {"owner_count": "user_id", "plant_count": "plant_id"}
    )


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the row count of every source table."""
    return profile.describe_tables(
        read_application_tables(spark, source_dir), profile.row_count
    )
