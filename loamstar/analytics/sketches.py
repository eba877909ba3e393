"""Approximate aggregations using fixed-size sketches, where exact results would shuffle far more data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    percentile_approx,
    to_date,
)

from loamstar.analytics.common import select_distinct, with_category_id
from loamstar.functions.times import hours_between
from loamstar.operators.ordered import max_preceding, with_running_aggregates
from loamstar.operators.profile import SKETCH_BITS

ACTIVE_PERIODS = (1, 7, 28)
GAP_PERCENTILES = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Keeps the frequent-items sketch's error below 0.03% of the row count.
_MAX_TRACKED_KEYS = 10_000


def daily_gardener_sketches(waterings: DataFrame) -> DataFrame:
    """Build a daily HyperLogLog sketch of the users who watered. Sketches can be merged across days."""
    activity = waterings.select(to_date("created_at").alias("day"), "user_id").dropna()
    return activity.groupBy("day").agg(
        hll_sketch_agg("user_id", SKETCH_BITS).alias("gardeners")
    )


def estimate_active_gardeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users over each day's trailing ``ACTIVE_PERIODS`` windows, using only the daily sketches."""
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(gardeners) FILTER (WHERE age < {days})) AS users_{days}d"
        )
        for days in ACTIVE_PERIODS
    ]
    return (
        sketches.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVE_PERIODS) - 1})) AS age"
        )
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(F.min("age").alias("youngest"), *estimates)
        .filter("youngest = 0")
        .drop("youngest")
    )


def watering_gap_quantiles(waterings: DataFrame, plants: DataFrame) -> DataFrame:
    """Estimate per-category percentiles of the hours between a user's consecutive waterings of the same plant."""
    events = select_distinct(waterings, "user_id", "plant_id", "created_at").dropna()
    with_previous = with_running_aggregates(
        events,
        ["user_id", "plant_id"],
        ["created_at", "id"],
        previous=max_preceding("created_at"),
    )
    gaps = with_previous.filter("previous IS NOT NULL").select(
        "plant_id", hours_between(col("previous"), col("created_at")).alias("hours")
    )
    quantiles = percentile_approx(
        "hours",
        [percentile / 100 for percentile in GAP_PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    return (
        with_category_id(gaps, plants)
        .groupBy("plant_category_id")
        .agg(count("*").alias("gaps"), quantiles.alias("quantiles"))
        .selectExpr(
            "plant_category_id",
            "gaps",
            *[
                f"quantiles[{index}] AS p{percentile}_hours"
                for index, percentile in enumerate(GAP_PERCENTILES)
            ],
        )
    )


def find_hot_keys(
    df: DataFrame, columns: list[str], min_fraction: float = 0.003
) -> DataFrame:
    """Find values of the integer ``columns``, including null, whose estimated row share exceeds ``min_fraction``."""
    top_k = int(1 / min_fraction) + 1
    map_entries = ", ".join(f"""'{column}', array_append(
            approx_top_k({column}, {top_k}, {_MAX_TRACKED_KEYS}) FILTER (WHERE {column} IS NOT NULL),
            named_struct('item', bigint(NULL), 'count', count_if({column} IS NULL))
        )""" for column in columns)
    return (
        df.selectExpr(f"map({map_entries}) AS found", "count(*) AS table_rows")
        .selectExpr("explode(found) AS (column_name, keys)", "table_rows")
        .selectExpr(
            "column_name", "inline(keys) AS (key_value, rows_estimate)", "table_rows"
        )
        .filter(f"rows_estimate > {min_fraction}D * table_rows")
    )
