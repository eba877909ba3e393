"""Entry points that run the reports on a Parquet dump of the source tables."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loamstar.analytics import (
    catalogue,
    dashboard,
    engagement,
    popularity,
    sketches,
    watering,
)
from loamstar.operators.cleanse import empty_text_to_null
from loamstar.operators.versions import get_latest_versions
from loamstar.plans import dimensions
from loamstar.plans.inputs import ModelInputs
from loamstar.schemas import DEFAULT_RUN_TIME, FACT_MEASURES
from loamstar.sources.folders import publish, read_source, read_sources
from loamstar.sources.scratch import materialize


def catalog_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which plants are excluded from the catalogue fact and which child records they are missing."""
    names = (
        "plants",
        "plant_reminders",
        "plant_faqs",
        "plant_instructions",
        "plant_characteristics",
    )
    return catalogue.catalog_completeness(*read_sources(spark, source_dir, *names))


def plant_care_sheets(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one nested care sheet per plant."""
    tables = read_sources(
        spark,
        source_dir,
        "plants",
        "plant_instructions",
        "plant_faqs",
        "plant_reminders",
    )
    return publish(
        catalogue.plant_care_sheets(*tables), "plant_care_sheets", output_dir
    )


def care_sheet_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per care sheet step, question or schedule."""
    names = "plant_instructions", "plant_faqs", "plant_reminders"
    return catalogue.care_sheet_entries(*read_sources(spark, source_dir, *names))


def weather_advice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the advice for each watering schedule and weather condition."""
    return catalogue.weather_advice(read_source(spark, source_dir, "plant_reminders"))


def plant_height_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return plant height statistics per category, in centimetres."""
    return catalogue.plant_height_by_category(
        *read_sources(spark, source_dir, "plant_characteristics", "plants")
    )


def plant_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ownership, planting and watering counts per plant."""
    names = "plants", "user_plants", "user_plant_histories", "watering_histories"
    return popularity.plant_popularity(*read_sources(spark, source_dir, *names))


def top_plantings_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three most planted plants per month and category."""
    return popularity.top_plantings_by_category(
        read_source(spark, source_dir, "user_plant_histories")
    )


def co_grown_plant_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of plants owned by the same users."""
    return popularity.co_grown_plant_pairs(
        read_source(spark, source_dir, "user_plants")
    )


def plant_influence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each plant's PageRank in the user-plant graph."""
    return popularity.plant_influence_rank(
        read_source(spark, source_dir, "user_plants")
    )


def daily_activity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sign-ups, plantings and waterings per day."""
    names = "users", "user_plant_histories", "watering_histories"
    return engagement.daily_activity_trend(*read_sources(spark, source_dir, *names))


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return activity metrics per user."""
    names = (
        "users",
        "user_plants",
        "user_plant_histories",
        "watering_histories",
        "customize_watering_reminders",
    )
    return engagement.user_activity_summary(*read_sources(spark, source_dir, *names))


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly retention per sign-up cohort, based on watering activity."""
    return engagement.signup_cohort_retention(
        *read_sources(spark, source_dir, "users", "watering_histories")
    )


def activation_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the users who add a plant within a week of sign-up, and then water it within a week of adding it."""
    names = "users", "user_plants", "watering_histories"
    return engagement.activation_funnel(*read_sources(spark, source_dir, *names))


def watering_streaks(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize each user's watering streaks. A streak is current if it ends on the day before ``run_time``."""
    waterings = read_source(spark, source_dir, "watering_histories")
    return engagement.watering_streaks(waterings, run_time.date() - timedelta(days=1))


def watering_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count waterings and gardeners for every dashboard filter on category, month and hour of day."""
    return watering.watering_cube(
        *read_sources(spark, source_dir, "watering_histories", "plants")
    )


def watering_to_planting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each watering to the latest corresponding planting at or before it."""
    names = "watering_histories", "user_plant_histories", "plants"
    return watering.watering_to_planting(*read_sources(spark, source_dir, *names))


def overdue_plants(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the owned plants that are overdue for their scheduled watering as of ``run_time``."""
    names = "user_plants", "watering_histories", "plant_reminders"
    return watering.overdue_plants(*read_sources(spark, source_dir, *names), run_time)


def monthly_water_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate water use in litres per user and month."""
    return watering.monthly_water_use(
        *read_sources(spark, source_dir, "watering_histories", "plant_reminders")
    )


def alarm_follow_through(
    spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count how often each recurring alarm was followed by a watering, up to ``run_time``."""
    names = "customize_watering_reminders", "watering_histories"
    return watering.alarm_follow_through(
        *read_sources(spark, source_dir, *names), run_time
    )


def approx_active_gardeners(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily HyperLogLog sketches of gardeners, and use them to estimate 1-, 7- and 28-day active users."""
    daily = sketches.daily_gardener_sketches(
        read_source(spark, source_dir, "watering_histories")
    )
    return sketches.estimate_active_gardeners(
        publish(daily, "daily_gardener_sketches", output_dir)
    )


def approx_watering_gap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of the hours between waterings, per plant category."""
    return sketches.watering_gap_quantiles(
        *read_sources(spark, source_dir, "watering_histories", "plants")
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the user and plant ids that account for enough waterings to skew a join."""
    return sketches.find_hot_keys(
        read_source(spark, source_dir, "watering_histories"), ["user_id", "plant_id"]
    )


def dashboard_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics as a single row."""
    return dashboard.dashboard_totals(partial(read_source, spark, source_dir))


def dashboard_extracts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the data for every dashboard chart. Dimensions are built on demand; fact tables are not built."""
    totals = materialize(dashboard_totals(spark, source_dir))

    def read_current(name: str) -> DataFrame:
        """Read a source table, deduplicating ``user_plants`` before its dimension drops the tie-breaker columns."""
        table = read_source(spark, source_dir, name)
        return get_latest_versions(table) if name == "user_plants" else table

    def build_table(name: str) -> DataFrame:
        if name in FACT_MEASURES:
            return totals
        return empty_text_to_null(
            getattr(dimensions, name)(ModelInputs(read_current, DEFAULT_RUN_TIME))
        )

    return publish(
        dashboard.dashboard_extracts(build_table, DEFAULT_RUN_TIME),
        "dashboard_extracts",
        output_dir,
    )
