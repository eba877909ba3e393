"""The two fact tables. Each holds the Cartesian product of its dimensions' rows per join key.

The measures are non-additive: they are table-level constants repeated on every row and must never be summed.
They are computed from the inputs, before the join fans out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from loamstar.operators.cleanse import fill_unknown_keys
from loamstar.operators.ids import count_ids_by_bucket
from loamstar.operators.joins import union_all
from loamstar.operators.products import CELL_ROWS, Cogroup
from loamstar.plans.dimensions import with_plant_name, with_user_name
from loamstar.plans.inputs import ModelInputs
from loamstar.schemas import DUPLICATE_ID_TABLES
from loamstar.sources.scratch import materialize

NAME_JOIN_KEYS = ("user_name", "plant_name")
USER_ID_JOIN_KEYS = ("user_id", "plant_name")

# Maps each source table to its key column in the fact table.
ACTIVITY_KEYS = {
    "user_plants": "my_plant_id",
    "user_plant_histories": "planting_history_id",
    "watering_histories": "watering_history_id",
}
CATALOGUE_KEYS = {
    "plant_faqs": "plant_faqs_id",
    "plant_characteristics": "plant_characteristic_id",
    "plant_instructions": "plant_instruction_id",
    "plant_reminders": "watering_reminders_id",
}

# Maps each activity fact measure to the key column whose distinct values it counts.
_ACTIVITY_COUNTS = {
    "watering_count": "watering_history_id",
    "planting_count": "planting_history_id",
    "user_plant_count": "my_plant_id",
}


def activity_columns(source: str) -> tuple[str, str]:
    """Return the columns that identify the user and the plant in an activity source table."""
    return "user_id", "plant_name" if source == "user_plant_histories" else "plant_id"


def union_activities(
    inputs: ModelInputs, on: Sequence[str] = NAME_JOIN_KEYS
) -> DataFrame:
    """Union user plants, plantings and waterings, keeping the join keys ``on`` and each source's fact key.

    Duplicate plantings and waterings are retained here. They are dropped later, when the rows are
    cogrouped by key, which saves a shuffle of the largest tables.
    """
    activity_dfs = []
    for source, key in ACTIVITY_KEYS.items():
        read_table = (
            inputs.table_with_copies if source in DUPLICATE_ID_TABLES else inputs.table
        )
        activity_dfs.append(
            with_plant_name(
                read_table(source, *activity_columns(source)), inputs
            ).withColumnRenamed("id", key)
        )
    activities = (
        with_user_name(union_all(activity_dfs), inputs)
        if "user_name" in on
        else union_all(activity_dfs)
    )
    return activities.select(*on, *ACTIVITY_KEYS.values())


def _count_ids(rows: DataFrame) -> Row:
    """Compute the fact measures and ``most_copies``, an upper bound on rows per id, in one scan of the keys."""
    ids = rows.select(
        [col(key).alias(measure) for measure, key in _ACTIVITY_COUNTS.items()]
    )
    measures = [
        f"nvl(sum(if(measure = '{name}', ids, 0)), 0) AS {name}"
        for name in _ACTIVITY_COUNTS
    ]
    bucket_counts = count_ids_by_bucket(
        ids.unpivot([], None, "measure", "id"), ["measure"]
    )
    return bucket_counts.selectExpr(
        *measures, "nvl(max(rows), 0) AS most_copies"
    ).first()


def combine_activities(
    rows: DataFrame, on: Sequence[str] = NAME_JOIN_KEYS
) -> DataFrame:
    """Build the activity fact from materialized ``union_activities`` output or a union of the three stored dimensions.

    Plantings and waterings are deduplicated, while a user plant is included once per version.
    """
    keys = ACTIVITY_KEYS.values()
    counts = _count_ids(rows)
    dedup_keys = [
        key for source, key in ACTIVITY_KEYS.items() if source in DUPLICATE_ID_TABLES
    ]
    rows = rows.select(*on, *keys)
    if counts.most_copies > CELL_ROWS:
        # This many duplicates would overload a single cogroup cell, so deduplicating first is worth the extra shuffle.
        is_versioned = coalesce(*dedup_keys).isNull()
        rows = materialize(
            rows.filter(~is_versioned).distinct().union(rows.filter(is_versioned))
        )
    fact = fill_unknown_keys(
        Cogroup(rows, on, outer=True).product(distinct=dedup_keys).select(*keys)
    )
    return fact.withColumns(
        {name: lit(counts[name]).cast("long") for name in _ACTIVITY_COUNTS}
    )


def fact_user_activities(
    inputs: ModelInputs, on: Sequence[str] = NAME_JOIN_KEYS
) -> DataFrame:
    """Outer join user plants, plantings and waterings by the keys ``on``, using -1 for a missing activity type.

    Joining by name mixes the activities of users with the same name; ``USER_ID_JOIN_KEYS`` keeps them separate.
    """
    return combine_activities(materialize(union_activities(inputs, on)), on)


def fact_plants_data(inputs: ModelInputs) -> DataFrame:
    """Build the Cartesian product of each plant's FAQs, characteristics, instructions and watering schedules.

    A plant missing any of the four produces no rows and is excluded from ``total_plants``.
    """
    plants = inputs.read("plants").select(
        col("id").alias("plant_id"), lit(True).alias("listed")
    )
    details = [
        inputs.table(source, "plant_id").toDF(key, "plant_id")
        for source, key in CATALOGUE_KEYS.items()
    ]
    cogroup = Cogroup.of([plants, *details], "plant_id", outer=False)
    return (
        cogroup.product()
        .drop("listed")
        .withColumn("total_plants", lit(cogroup.complete_keys()).cast("long"))
    )
