"""Entry points that run data quality audits on a Parquet dump of the source tables."""

from pyspark.sql import DataFrame, SparkSession
from loamstar.operators import cleanse, profile
from loamstar.plans.inputs import ModelInputs
from loamstar.plans.stars import plan_models
from loamstar.quality import accounts, keys, quarantine, text
from loamstar.schemas import DEFAULT_RUN_TIME, FACT_KEYS
from loamstar.session import run_in_parallel, create_report_dataframe
from loamstar.sources.folders import (
    ParquetFolder,
    read_application_tables,
    read_source,
    read_sources,
)
from loamstar.sources.scratch import scratch_folder


def null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing value counts for the columns of the source tables."""
    return profile.describe_tables(
        read_application_tables(spark, source_dir), profile.null_audit
    )


def duplicate_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each source table's duplicate rows, and the duplicate ids that remain after deduplication."""
    return profile.describe_tables(
        read_application_tables(spark, source_dir), profile.duplicate_count
    )


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column in a single scan, without shuffling rows."""
    return profile.describe_tables(
        read_application_tables(spark, source_dir), profile.estimate_cardinality
    )


def cleansing_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values that cleansing fills, changes or empties in each string column."""
    return text.cleansing_impact(read_application_tables(spark, source_dir))


def orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null and orphaned foreign keys, which would produce missing names in lookups."""
    return keys.orphan_key_audit(read_application_tables(spark, source_dir))


def watering_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split waterings into accepted and quarantined tables, and return the quarantined rows with their reasons."""
    target = ParquetFolder(spark, output_dir or scratch_folder(spark, "quarantine"))
    quarantine.quarantine_waterings(
        *read_sources(spark, source_dir, "watering_histories", "users", "plants"),
        target
    )
    return target.read(quarantine.QUARANTINE_TABLE)


def fact_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build both star schemas and validate every fact key against its dimension."""
    builders = plan_models(spark, ModelInputs.from_dump(spark, source_dir))
    model_names = sorted(
        {name for key in FACT_KEYS for name in (key.fact, key.dimension)}
    )
    models = run_in_parallel(spark, lambda name: builders[name](), model_names)
    return create_report_dataframe(
        spark, keys.check_fact_keys(models.__getitem__), keys.KeyCoverage
    )


def activity_fanout_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast activity fact row counts per user name and plant name to detect join explosions early."""
    return keys.forecast_activity_fanout(ModelInputs.from_dump(spark, source_dir))


def name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the normalized names shared by multiple users or multiple plants."""
    return text.find_name_collisions(
        *read_sources(spark, source_dir, "users", "plants")
    )


def namesakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per user or plant whose normalized name is not unique."""
    return text.find_name_collision_records(
        *read_sources(spark, source_dir, "users", "plants")
    )


def match_planting_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match user-entered plant names in the planting history to catalogue plants."""
    return text.match_planting_names(
        *read_sources(spark, source_dir, "user_plant_histories", "plants")
    )


def linked_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email or FCM token."""
    return accounts.find_linked_accounts(read_source(spark, source_dir, "users"))
