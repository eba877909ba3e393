"""Both stars as a whole: what they need, and how all their models are built together."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loamstar.operators.joins import fits_broadcast, union_all
from loamstar.plans import dimensions, facts
from loamstar.plans.inputs import ModelInputs
from loamstar.schemas import SOURCE_SCHEMAS
from loamstar.session import run_in_parallel
from loamstar.sources.folders import ParquetFolder
from loamstar.sources.scratch import scratch_folder

_FULLY_REQUIRED_TABLES = (
    "users",
    "customize_watering_reminders",
    *facts.ACTIVITY_KEYS,
    *facts.CATALOGUE_KEYS,
)
REQUIRED_COLUMNS = {
    **{name: SOURCE_SCHEMAS[name].names for name in _FULLY_REQUIRED_TABLES},
    "plants": [
        name
        for name in SOURCE_SCHEMAS["plants"].names
        if name != "plant_characteristic_id"
    ],
    "plant_categories": ["id", "name"],
    "plant_instruction_categories": ["id", "name"],
}

_ACTIVITY_DIMENSIONS = (
    dimensions.dim_my_plants,
    dimensions.dim_planting_histories,
    dimensions.dim_watering_histories,
)
_INDEPENDENT_MODELS = (
    facts.fact_plants_data,
    dimensions.dim_users,
    dimensions.dim_customize_watering_reminders,
    dimensions.dim_plants,
    dimensions.dim_watering_reminders,
    dimensions.dim_plant_faqs,
    dimensions.dim_plant_instructions,
    dimensions.dim_plant_characteristics,
)


class MissingInputError(LookupError):
    """A table or column that a model needs is not there."""


def check_inputs(tables: Mapping[str, DataFrame]) -> None:
    """Fail before any work is done, naming everything that is missing."""
    missing = []
    for name, columns in REQUIRED_COLUMNS.items():
        if name in tables:
            missing += [
                f"column {name}.{column}"
                for column in columns
                if column not in tables[name].columns
            ]
        else:
            missing.append(f"table {name}")
    if missing:
        raise MissingInputError(f"the models need {', '.join(missing)}")


def plan_models(
    spark: SparkSession,
    inputs: ModelInputs,
    admins: bool = False,
    keep_in: ParquetFolder | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """For each model, a function that builds it; the slowest come first.

    The three activity dimensions are computed here and now, so that the activity fact doesn't
    repeat their lookups. They are written to ``keep_in``, or else to a scratch folder. Each task puts
    equal names side by side, where they compress to almost nothing in all later files and shuffles.
    """
    folder = keep_in or ParquetFolder(spark, scratch_folder(spark, "models"))
    inputs = replace(
        inputs,
        broadcast_plant_names=fits_broadcast(
            inputs.read("plants").select("id", "name")
        ),
    )

    def compute(model: Callable[[ModelInputs], DataFrame]) -> DataFrame:
        rows = model(inputs)
        folder.write(
            model.__name__,
            rows.sortWithinPartitions(*facts.NAME_JOIN_KEYS, rows.columns[0]),
        )
        return folder.read(model.__name__)

    activity = run_in_parallel(spark, compute, _ACTIVITY_DIMENSIONS)
    others = (
        (*_INDEPENDENT_MODELS, dimensions.dim_admins) if admins else _INDEPENDENT_MODELS
    )
    return {
        "fact_user_activities": partial(
            facts.combine_activities, union_all(activity.values())
        ),
        **{
            model.__name__: partial(table.alias, model.__name__)
            for model, table in activity.items()
        },
        **{model.__name__: partial(model, inputs) for model in others},
    }
