"""Pre-aggregated dashboard tables, so charts never have to scan the warehouse."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, count, lit, nullif
from pyspark.sql.types import TimestampType

from loamstar.functions.columns import columns_of_type, map_columns
from loamstar.functions.times import instant_to_utc_ntz, timestamp_ntz_literal
from loamstar.operators.joins import union_all
from loamstar.operators.profile import count_distinct_ids
from loamstar.operators.versions import get_latest_versions
from loamstar.plans.facts import CATALOGUE_KEYS
from loamstar.schemas import AUDIT_COLUMNS, FACT_MEASURES

UNKNOWN = "(unknown)"

_MONTH = "left(string(created_at), 7)"

# Warehouse table -> chart name -> SQL expression for the label that the chart groups by.
CHARTS = {
    "dim_users": {
        "signups_by_month": _MONTH,
        "users_by_status": "if(is_active = 1, 'active', 'inactive')",
    },
    "dim_my_plants": {"additions_by_month": _MONTH, "most_owned_plants": "plant_name"},
    "dim_planting_histories": {
        "plantings_by_month": _MONTH,
        "plantings_by_category": "plant_category",
        "most_planted_plants": "plant_name",
    },
    "dim_watering_histories": {
        "waterings_by_month": _MONTH,
        "most_watered_plants": "plant_name",
    },
    "dim_customize_watering_reminders": {"alarms_by_period": "type"},
    "dim_plants": {
        "plants_by_category": "plant_category",
        "plants_by_toxicity": "if(is_toxic = 1, 'toxic', 'not toxic')",
        "plants_by_sunlight": "sunlight",
        "plants_by_season": "planting_time",
        "plants_by_climate": "climate_condition",
    },
    "dim_watering_reminders": {"schedules_by_period": "each"},
    "dim_plant_faqs": {"questions_by_month": _MONTH},
    "dim_plant_instructions": {"steps_by_stage": "name_instruction_categories"},
    "dim_plant_characteristics": {"leaf_colours": "leaf_color"},
}

# Dimensions that can have multiple versions per id, mapped to the columns needed to chart the latest version.
_VERSIONED_DIMENSIONS = {
    "dim_my_plants": ["my_plant_id", "plant_name", *AUDIT_COLUMNS],
    "dim_plant_faqs": ["plant_faqs_id", *AUDIT_COLUMNS],
}


def _chart_counts(
    table_name: str, dimension: DataFrame, fill_time: datetime
) -> DataFrame:
    """Compute the counts for all of a dimension's charts in one scan, using only the latest version of each id."""
    timestamp_cols = columns_of_type(dimension, TimestampType)
    audit_cols = set(AUDIT_COLUMNS) & set(dimension.columns)
    dimension = map_columns(
        dimension, timestamp_cols, lambda column: instant_to_utc_ntz(col(column))
    )
    dimension = map_columns(
        dimension,
        audit_cols,
        lambda column: nullif(column, timestamp_ntz_literal(fill_time)),
    )
    if table_name in _VERSIONED_DIMENSIONS:
        dimension = get_latest_versions(
            dimension.select(_VERSIONED_DIMENSIONS[table_name]),
            key=dimension.columns[0],
        )
    labels = ", ".join(
        f"'{chart}', nvl({label}, '{UNKNOWN}')"
        for chart, label in CHARTS[table_name].items()
    )
    unpivoted = dimension.selectExpr(
        f"stack({len(CHARTS[table_name])}, {labels}) AS (chart, label)"
    )
    return unpivoted.groupBy("chart", "label").agg(count("*").alias("value"))


def dashboard_extracts(
    read: Callable[[str], DataFrame], fill_time: datetime
) -> DataFrame:
    """Return the ``label`` and ``value`` rows for every chart, from the warehouse tables loaded by ``read``.

    ``fill_time`` is the run time that the refresh used to fill null timestamps. These are treated as null
    here: their month is unknown, and a version without a timestamp sorts as the oldest. The "totals" chart
    holds the fact tables' table-level measures, so only one row is read from each fact table.
    """
    totals = [
        read(fact)
        .limit(1)
        .selectExpr(
            "'totals' AS chart",
            *[f"nvl(max({name}), 0) AS {name}" for name in measures],
        )
        .unpivot("chart", list(measures), "label", "value")
        for fact, measures in FACT_MEASURES.items()
    ]
    return union_all(
        [*(_chart_counts(name, read(name), fill_time) for name in CHARTS), *totals]
    )


def dashboard_totals(read: Callable[[str], DataFrame]) -> DataFrame:
    """Return a single row of summary metrics, from the source tables loaded by ``read``."""
    tables = [
        read("plants").selectExpr("id AS plant_id"),
        *(read(name).select("plant_id") for name in CATALOGUE_KEYS),
    ]
    tables_per_plant = (
        union_all(
            table.withColumn("kind", lit(1 << bit)) for bit, table in enumerate(tables)
        )
        .groupBy("plant_id")
        .agg(bit_count(bit_or("kind")).alias("kinds"))
    )
    metrics = union_all(
        [
            read("users").selectExpr(
                "count(*) AS user_count", "count_if(is_active = 1) AS active_users"
            ),
            read("plants").selectExpr(
                "count(*) AS plant_count", "count_if(is_toxic = 1) AS toxic_plants"
            ),
            count_distinct_ids(read("user_plants"), "user_plant_count"),
            count_distinct_ids(read("user_plant_histories"), "planting_count"),
            count_distinct_ids(read("watering_histories"), "watering_count"),
            tables_per_plant.selectExpr(
                f"count_if(kinds = {len(tables)}) AS total_plants"
            ),
        ]
    )
    return metrics.selectExpr(*[f"max({name}) AS {name}" for name in metrics.columns])
