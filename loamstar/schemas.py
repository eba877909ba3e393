"""Schemas and key metadata for the application's tables."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default run timestamp for the predefined queries. It is fixed so that their results are
# reproducible; the CLI uses the current time.
DEFAULT_RUN_TIME = datetime(2024, 7, 1)

AUDIT_COLUMNS = ("created_at", "updated_at")
TIME_COLUMNS = (*AUDIT_COLUMNS, "last_watered_at")
CREDENTIAL_COLUMNS = ("password", "otp", "fcm_token")

_TYPES = {
    "int": LongType(),
    "real": DoubleType(),
    "text": StringType(),
    "time": TimestampNTZType(),
}
_AUDIT = "created_at time, updated_at time"


def _schema(columns: str) -> StructType:
    column_specs = (column.split() for column in columns.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in column_specs]
    )


# Source table schemas. Column names match the application database exactly.
SOURCE_SCHEMAS = {
    "admins": _schema(
        f"id int, name text, email text, password text, url_image text, {_AUDIT}"
    ),
    "articles": _schema(f"id int, title text, content text, image text, {_AUDIT}"),
    "customize_watering_reminders": _schema(
        f"id int, my_plant_id int, time text, recurring int, type text, {_AUDIT}, user_id int, plant_id int"
    ),
    "fertilizers": _schema(
        "id int, name text, compostition text, create_at time, plant_id int, updated_at time"
    ),
    "plant_categories": _schema(f"id int, name text, image_url text, {_AUDIT}"),
    "plant_characteristics": _schema(
        "id int, plant_id int, height real, height_unit text, wide real, wide_unit text, leaf_color text"
    ),
    "plant_earliest_waterings": _schema("plant_id int, watering_time text, id int"),
    "plant_faqs": _schema(
        f"id int, plant_id int, question text, answer text, {_AUDIT}"
    ),
    "plant_images": _schema(
        f"id int, plant_id int, file_name text, is_primary int, {_AUDIT}"
    ),
    "plant_instruction_categories": _schema(
        f"id int, name text, description text, image_url text, {_AUDIT}"
    ),
    "plant_instructions": _schema(
        "id int, plant_id int, step_number int, step_title text, step_description text, "
        f"step_image_url text, additional_tips text, {_AUDIT}, instruction_category_id int"
    ),
    "plant_progresses": _schema(
        f"id int, plant_id int, user_id int, image_url text, {_AUDIT}"
    ),
    "plant_reminders": _schema(
        "id int, plant_id int, watering_frequency int, each text, watering_amount int, unit text, "
        f"watering_time text, weather_condition text, condition_description text, {_AUDIT}"
    ),
    "plants": _schema(
        "id int, name text, description text, is_toxic int, harvest_duration int, sunlight text, "
        "planting_time text, plant_category_id int, climate_condition text, plant_characteristic_id int, "
        f"{_AUDIT}, additional_tips text"
    ),
    "user_plant_histories": _schema(
        f"id int, user_id int, plant_name text, plant_category text, {_AUDIT}"
    ),
    "user_plants": _schema(
        f"id int, user_id int, plant_id int, {_AUDIT}, last_watered_at text, customize_name text, "
        "instruction_category1 int, instruction_category2 int, instruction_category3 int, "
        "instruction_category4 int"
    ),
    "users": _schema(
        "id int, name text, email text, password text, is_active int, otp text, url_image text, "
        f"{_AUDIT}, fcm_token text"
    ),
    "watering_histories": _schema(f"id int, plant_id int, user_id int, {_AUDIT}"),
}

# Tables with unique ids, which need no deduplication.
UNIQUE_ID_TABLES = frozenset(
    {"users", "plants", "plant_categories", "plant_instruction_categories"}
)

# Tables where rows sharing an id are exact duplicates, so any columns that include the id can deduplicate them.
# All remaining tables may contain multiple versions of an id.
DUPLICATE_ID_TABLES = frozenset(
    {
        "customize_watering_reminders",
        "plant_characteristics",
        "plant_instructions",
        "plant_reminders",
        "user_plant_histories",
        "watering_histories",
    }
)

# Maps each foreign key column to the table it references.
PARENT_TABLES = {
    "user_id": "users",
    "plant_id": "plants",
    "plant_category_id": "plant_categories",
    "instruction_category_id": "plant_instruction_categories",
    "my_plant_id": "user_plants",
}

# Each fact's table-level measures, which are constant across its rows.
FACT_MEASURES = {
    "fact_user_activities": ("watering_count", "planting_count", "user_plant_count"),
    "fact_plants_data": ("total_plants",),
}


class FactKey(NamedTuple):
    """A foreign key from a fact table to the dimension column of the same name."""

    fact: str
    column: str
    dimension: str


FACT_KEYS = (
    FactKey("fact_user_activities", "my_plant_id", "dim_my_plants"),
    FactKey("fact_user_activities", "planting_history_id", "dim_planting_histories"),
    FactKey("fact_user_activities", "watering_history_id", "dim_watering_histories"),
    FactKey("fact_plants_data", "plant_id", "dim_plants"),
    FactKey("fact_plants_data", "plant_faqs_id", "dim_plant_faqs"),
    FactKey("fact_plants_data", "plant_characteristic_id", "dim_plant_characteristics"),
    FactKey("fact_plants_data", "plant_instruction_id", "dim_plant_instructions"),
    FactKey("fact_plants_data", "watering_reminders_id", "dim_watering_reminders"),
)
