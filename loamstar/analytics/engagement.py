"""Reports on user sign-ups, activity and retention."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from loamstar.analytics.common import count_children, select_distinct
from loamstar.functions.times import month_start
from loamstar.operators.joins import lookup, union_all
from loamstar.operators.profile import count_distinct_ids


def daily_activity_trend(
    users: DataFrame, plantings: DataFrame, waterings: DataFrame
) -> DataFrame:
    """Count daily sign-ups, plantings, waterings and gardeners, with a 7-day average and running total of waterings."""
    metrics = {
        "signups": (users, "id"),
        "plantings": (plantings, "id"),
        "waterings": (waterings, "id"),
        "gardeners": (waterings, "user_id"),
    }
    counts = union_all(
        count_distinct_ids(
            table.withColumn("activity_date", to_date("created_at")),
            name,
            ["activity_date"],
            column,
        )
        for name, (table, column) in metrics.items()
    )
    daily = (
        counts.filter("activity_date IS NOT NULL")
        .groupBy("activity_date")
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in metrics])
    )
    # An unpartitioned window is safe here because the input has only one row per day.
    date_window = Window.orderBy(unix_date("activity_date"))
    return daily.select(
        "*",
        (F.sum("waterings").over(date_window.rangeBetween(-6, 0)) / 7).alias(
            "waterings_7d_avg"
        ),
        F.sum("waterings").over(date_window).alias("waterings_to_date"),
    )


def user_activity_summary(
    users: DataFrame,
    user_plants: DataFrame,
    plantings: DataFrame,
    waterings: DataFrame,
    alarms: DataFrame,
) -> DataFrame:
    """Return each user's activity counts, first and last watering times, and most watered plant."""
    per_plant = (
        select_distinct(waterings, "user_id", "plant_id", "created_at")
        .groupBy("user_id", "plant_id")
        .agg(
            count("*").alias("n"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    watering_stats = per_plant.groupBy("user_id").agg(
        F.sum("n").alias("waterings"),
        F.min("first").alias("first_watered_at"),
        F.max("last").alias("last_watered_at"),
        expr(
            "min_by(plant_id, struct(-n, plant_id)) FILTER (WHERE plant_id IS NOT NULL) AS top_plant_id"
        ),
    )
    counts = count_children(
        users, "user_id", owned_plants=user_plants, plantings=plantings, alarms=alarms
    )
    return counts.join(watering_stats, "user_id", "left").selectExpr(
        "user_id",
        "owned_plants",
        "plantings",
        "nvl(waterings, 0) AS waterings",
        "alarms",
        "first_watered_at",
        "last_watered_at",
        "top_plant_id",
    )


def _assign_cohorts(users: DataFrame) -> DataFrame:
    return users.filter("created_at IS NOT NULL").select(
        col("id").alias("user_id"),
        col("created_at").alias("signed_up_at"),
        month_start("created_at").alias("cohort_month"),
    )


def signup_cohort_retention(users: DataFrame, waterings: DataFrame) -> DataFrame:
    """Return the fraction of each monthly sign-up cohort that watered a plant, by months since sign-up."""
    cohorts = _assign_cohorts(users)
    active_months = waterings.select(
        "user_id", month_start("created_at").alias("month")
    ).distinct()
    active = (
        lookup(active_months, cohorts, "user_id", "inner")
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            expr(
                "12L * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS months_since"
            ),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_users"))
    return active.join(cohort_sizes, "cohort_month").withColumn(
        "retention", expr("active_users / cohort_users")
    )


def activation_funnel(
    users: DataFrame,
    user_plants: DataFrame,
    waterings: DataFrame,
    conversion_window: timedelta = timedelta(days=7),
) -> DataFrame:
    """Count the users in each monthly cohort who signed up, added a plant and then watered it.

    Each step must occur within ``conversion_window`` of the previous one.
    """
    cohorts = _assign_cohorts(users)
    max_delay = lit(conversion_window)
    created_at = col("created_at")
    join_keys = ["user_id", "plant_id"]
    # A user's qualifying additions of a plant are at most ``conversion_window`` apart, so their watering windows
    # merge into one contiguous interval. Each watering then joins to a single row rather than to every addition.
    added = (
        lookup(
            user_plants.select(*join_keys, "created_at"), cohorts, "user_id", "inner"
        )
        .filter(
            created_at.between(col("signed_up_at"), col("signed_up_at") + max_delay)
        )
        .groupBy(*join_keys)
        .agg(
            F.min(created_at).alias("opens"),
            (F.max(created_at) + max_delay).alias("closes"),
        )
    )
    watered = lookup(
        waterings.select(*join_keys, "created_at").dropna(), added, join_keys, "inner"
    ).filter("created_at BETWEEN opens AND closes")
    steps = [
        cohorts.select("user_id", "cohort_month"),
        added.select("user_id"),
        watered.select("user_id"),
    ]
    return (
        union_all(
            step.withColumn("step", lit(index)) for index, step in enumerate(steps)
        )
        .groupBy("user_id")
        .agg(
            F.max("cohort_month").alias("cohort_month"), F.max("step").alias("reached")
        )
        .groupBy("cohort_month")
        .agg(
            count("*").alias("signed_up"),
            expr("count_if(reached >= 1) AS added_plant"),
            expr("count_if(reached >= 2) AS watered_plant"),
        )
    )


def watering_streaks(waterings: DataFrame, as_of_date: date) -> DataFrame:
    """Summarize each user's streaks of consecutive watering days. A streak is current if it ends on ``as_of_date``."""
    days = (
        waterings.select("user_id", to_date("created_at").alias("day"))
        .dropna()
        .distinct()
    )
    # Each user has at most one row per day, so window partition size is bounded by the date range.
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        days.withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("watering_days"),
        count("*").alias("streaks"),
        F.max("days").alias("longest_days"),
        expr("min_by(first, struct(-days, first)) AS longest_start"),
        F.max(when(col("last") == as_of_date, col("days")).otherwise(0)).alias(
            "current_days"
        ),
    )
