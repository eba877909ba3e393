"""Reports on watering times and volumes, compared with plantings, schedules and alarms."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    hour,
    lit,
    max_by,
    try_divide,
)

from loamstar.analytics.common import (
    PERIOD_DAYS,
    select_distinct,
    with_catalogue_name,
    with_category_id,
)
from loamstar.functions.text import (
    map_by_first_letter,
    empty_to_null,
    warehouse_plant_name,
)
from loamstar.functions.times import (
    timestamp_ntz_literal,
    hours_between,
    month_start,
    time_bucket_start,
)
from loamstar.operators.joins import lookup, union_all
from loamstar.operators.ordered import as_of_join, sessionize

# Millilitres per schedule unit, keyed by the unit's first letter: litre, millilitre.
UNIT_MILLILITRES = {"l": 1000, "m": 1}

MAX_SESSION_GAP = timedelta(minutes=30)
ALARM_GRACE_PERIOD = timedelta(hours=2)

_TIME_OF_DAY_PATTERN = r"\A([01]\d|2[0-3]):[0-5]\d\z"
_USER_PLANT_KEYS = ["user_id", "plant_id"]


def watering_cube(waterings: DataFrame, plants: DataFrame) -> DataFrame:
    """Count waterings and exact distinct gardeners for every combination of category, month and hour.

    ``rolled_up`` is the grouping id: one bit per rolled-up dimension, which distinguishes subtotals from null values.
    """
    dimensions = ["plant_category_id", "month_start", "hour_of_day"]
    events = select_distinct(waterings, *_USER_PLANT_KEYS, "created_at").withColumns(
        {
            "month_start": month_start("created_at"),
            "hour_of_day": hour("created_at").cast("long"),
        }
    )
    # The cube expands each row into eight grouping sets, so pre-aggregate to one row per user and cell.
    per_user = (
        with_category_id(events, plants)
        .groupBy(*dimensions, "user_id")
        .agg(count("*").alias("n"))
    )
    cube = per_user.cube(*dimensions).agg(
        grouping_id().cast("long").alias("rolled_up"),
        F.sum("n").alias("waterings"),
        count_distinct("user_id").alias("gardeners"),
    )
    return cube.select("rolled_up", *dimensions, "waterings", "gardeners")


def watering_rounds(waterings: DataFrame) -> DataFrame:
    """Sessionize each user's waterings using ``MAX_SESSION_GAP`` and return one row per session.

    ``waterings`` must be deduplicated and have non-null ``user_id`` and ``created_at``.
    """
    return (
        sessionize(waterings, "user_id", "created_at", MAX_SESSION_GAP)
        .groupBy("user_id", col("session").alias("first_at"))
        .agg(
            F.max("created_at").alias("last_at"),
            count("*").alias("waterings"),
            count_distinct("plant_id").alias("plants"),
        )
    )


def watering_to_planting(
    waterings: DataFrame, plantings: DataFrame, plants: DataFrame
) -> DataFrame:
    """As-of join each watering to the latest planting by user and plant name, and compute the plant's age in days."""
    watering_events = with_catalogue_name(
        select_distinct(waterings, *_USER_PLANT_KEYS, "created_at"), plants
    )
    planting_events = plantings.select(
        "id",
        "user_id",
        "created_at",
        empty_to_null(warehouse_plant_name("plant_name")).alias("plant_name"),
    )
    matched = as_of_join(
        watering_events,
        planting_events,
        ["user_id", "plant_name"],
        "created_at",
        "id",
        "planting",
    )
    return matched.selectExpr(
        "id AS watering_history_id",
        "planting.id AS planting_history_id",
        "planting.created_at AS planted_at",
        "bigint(extract(DAY FROM created_at - planting.created_at)) AS age_days",
    )


def _get_latest_schedule_value(
    reminders: DataFrame, value: Column, name: str
) -> DataFrame:
    """Return ``value`` from each plant's latest schedule (by id) in which it is positive."""
    valid = reminders.select("id", "plant_id", value.alias(name)).filter(
        f"plant_id IS NOT NULL AND {name} > 0"
    )
    return valid.groupBy("plant_id").agg(max_by(name, "id").alias(name))


def overdue_plants(
    user_plants: DataFrame, waterings: DataFrame, reminders: DataFrame, now: datetime
) -> DataFrame:
    """Return owned plants overdue for watering, measured from the last watering or, if none, when they were added."""
    interval = try_divide(
        24 * map_by_first_letter("each", PERIOD_DAYS), "watering_frequency"
    )
    events = union_all(
        [
            user_plants.selectExpr(
                *_USER_PLANT_KEYS, "true AS owned", "created_at AS added_at"
            ),
            waterings.selectExpr(*_USER_PLANT_KEYS, "created_at AS watered_at"),
        ]
    )
    last_activity = (
        events.dropna(subset=_USER_PLANT_KEYS)
        .groupBy(*_USER_PLANT_KEYS)
        .agg(
            F.max("owned").alias("owned"),
            expr("nvl(max(watered_at), min(added_at)) AS last_care_at"),
            expr("max(watered_at) IS NULL AS never_watered"),
        )
        .filter("owned")
        .drop("owned")
    )
    return (
        lookup(
            last_activity,
            _get_latest_schedule_value(reminders, interval, "interval_hours"),
            "plant_id",
        )
        .withColumn(
            "dry_hours", hours_between(col("last_care_at"), timestamp_ntz_literal(now))
        )
        .filter("dry_hours > interval_hours")
    )


def monthly_water_use(waterings: DataFrame, reminders: DataFrame) -> DataFrame:
    """Count waterings per user and month, and estimate the litres used from the catalogue's watering amounts."""
    # Sum in whole millilitres so the floating-point total is exact regardless of task completion order.
    amount_ml = col("watering_amount").cast("double") * map_by_first_letter(
        "unit", UNIT_MILLILITRES
    )
    events = select_distinct(waterings, *_USER_PLANT_KEYS, "created_at").dropna(
        subset=["user_id", "created_at"]
    )
    return (
        lookup(
            events,
            _get_latest_schedule_value(reminders, amount_ml, "millilitres"),
            "plant_id",
        )
        .groupBy("user_id", month_start("created_at").alias("month_start"))
        .agg(
            count("*").alias("waterings"),
            count("millilitres").alias("measured_waterings"),
            expr("nvl(sum(millilitres), 0) / 1000 AS litres"),
        )
    )


def _get_recurring_alarms(alarms: DataFrame, now: datetime) -> DataFrame:
    """Return the valid recurring alarms.

    ``first_ring`` is the first trigger time and ``rings`` is the number of triggers before ``now``.
    """
    valid = (
        alarms.filter((col("recurring") == 1) & col("time").rlike(_TIME_OF_DAY_PATTERN))
        .select(
            "id",
            *_USER_PLANT_KEYS,
            "created_at",
            "time",
            map_by_first_letter("type", PERIOD_DAYS).alias("period_days"),
        )
        .dropna()
        .distinct()
    )
    return (
        valid.withColumn("now", timestamp_ntz_literal(now))
        .selectExpr(
            "*",
            "make_dt_interval(int(period_days)) AS period",
            "try_cast(concat(date(created_at), ' ', time) AS timestamp_ntz) AS same_day",
        )
        .selectExpr(
            "*", "if(same_day < created_at, same_day + period, same_day) AS first_ring"
        )
        .selectExpr(
            "id AS reminder_id",
            *_USER_PLANT_KEYS,
            "period_days",
            "if(first_ring < now, (now - first_ring - INTERVAL 1 MICROSECOND) div period + 1, 0) AS rings",
            "first_ring",
        )
    )


def alarm_follow_through(
    alarms: DataFrame, waterings: DataFrame, now: datetime
) -> DataFrame:
    """Count each recurring alarm's triggers, and those followed by a watering within ``ALARM_GRACE_PERIOD``.

    To avoid enumerating every trigger or alarm-watering pair, waterings are grouped into time buckets the
    size of the grace period. A trigger counts as followed if the last watering in its bucket is at or after
    it, or the first watering in the next bucket is within the grace period. An alarm always triggers in the
    same bucket of the day, so it joins to at most one row per day.
    """
    grace_period = lit(ALARM_GRACE_PERIOD)
    watered_at = col("created_at")
    buckets = (
        waterings.select(
            *_USER_PLANT_KEYS,
            watered_at,
            time_bucket_start(watered_at, ALARM_GRACE_PERIOD).alias("own"),
        )
        .dropna(subset=[*_USER_PLANT_KEYS, "created_at"])
        .withColumn("slot", explode(array("own", col("own") - grace_period)))
        .groupBy(*_USER_PLANT_KEYS, "slot")
        .agg(
            expr("max(created_at) FILTER (WHERE slot = own) AS last_within"),
            expr("min(created_at) FILTER (WHERE slot < own) AS first_after"),
        )
        .withColumn("hour", hour("slot"))
    )
    recurring_alarms = _get_recurring_alarms(alarms, now)
    followed_counts = (
        recurring_alarms.withColumn(
            "hour", hour(time_bucket_start(col("first_ring"), ALARM_GRACE_PERIOD))
        )
        .transform(lookup, buckets, [*_USER_PLANT_KEYS, "hour"], "inner")
        .selectExpr("*", "datediff(date(slot), date(first_ring)) AS day")
        .filter("day >= 0 AND day % period_days = 0 AND day < rings * period_days")
        .selectExpr("*", "first_ring + make_dt_interval(day) AS ring")
        .filter(
            (col("last_within") >= col("ring"))
            | (col("first_after") < col("ring") + grace_period)
        )
        .groupBy("reminder_id")
        .agg(count("*").alias("followed"))
    )
    return (
        recurring_alarms.drop("first_ring")
        .join(followed_counts, "reminder_id", "left")
        .fillna(0, ["followed"])
    )
