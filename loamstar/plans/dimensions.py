"""The eleven dimension tables.

Cleansing runs before the lookups, so a row with a missing parent is kept with a null name.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loamstar.operators.joins import lookup, rename_keys
from loamstar.plans.inputs import ModelInputs
from loamstar.schemas import AUDIT_COLUMNS, CREDENTIAL_COLUMNS


def with_user_name(df: DataFrame, inputs: ModelInputs) -> DataFrame:
    """Add ``user_name`` by joining on ``user_id``."""
    return lookup(df, rename_keys(inputs.table("users", "name"), "user"), "user_id")


def with_plant_name(df: DataFrame, inputs: ModelInputs) -> DataFrame:
    """Add ``plant_name`` by joining on ``plant_id``, or convert an existing one to the warehouse format."""
    if "plant_name" in df.columns:
        return df.withColumn("plant_name", inputs.plant_name("plant_name"))
    plant_names = rename_keys(
        inputs.table("plants", "name").select("id", inputs.plant_name("name")), "plant"
    )
    return lookup(
        df,
        broadcast(plant_names) if inputs.broadcast_plant_names else plant_names,
        "plant_id",
    )


def _build_activity_dimension(
    inputs: ModelInputs, source: str, key: str, plant_col: str, *attribute_cols: str
) -> DataFrame:
    # Users exceed the broadcast limit before plants do. Join them first to keep plant names out of that shuffle.
    df = with_plant_name(
        with_user_name(
            inputs.table(source, "user_id", plant_col, *attribute_cols), inputs
        ),
        inputs,
    )
    return df.withColumnRenamed("id", key).select(
        key, "user_name", "plant_name", *attribute_cols
    )


def _build_account_dimension(inputs: ModelInputs, source: str, role: str) -> DataFrame:
    accounts = rename_keys(inputs.table(source), role)
    return accounts if inputs.credentials else accounts.drop(*CREDENTIAL_COLUMNS)


def _replace_key_with_name(
    df: DataFrame, inputs: ModelInputs, key: str, parent_table: str, name: str
) -> DataFrame:
    joined = lookup(df, inputs.table(parent_table, "name").toDF(key, name), key)
    return joined.select(*[name if column == key else column for column in df.columns])


def dim_admins(inputs: ModelInputs) -> DataFrame:
    """Return one row per administrator."""
    return _build_account_dimension(inputs, "admins", "admin")


def dim_users(inputs: ModelInputs) -> DataFrame:
    """Return one row per user account."""
    return _build_account_dimension(inputs, "users", "user")


def dim_my_plants(inputs: ModelInputs) -> DataFrame:
    """Return every version of each user plant, with the owner and plant names."""
    return _build_activity_dimension(
        inputs,
        "user_plants",
        "my_plant_id",
        "plant_id",
        *AUDIT_COLUMNS,
        "last_watered_at",
    )


def dim_planting_histories(inputs: ModelInputs) -> DataFrame:
    """Return every planting event, with the user name and the user-entered plant name and category."""
    return _build_activity_dimension(
        inputs,
        "user_plant_histories",
        "planting_history_id",
        "plant_name",
        "plant_category",
        *AUDIT_COLUMNS,
    )


def dim_watering_histories(inputs: ModelInputs) -> DataFrame:
    """Return every watering event, with the user and plant names."""
    return _build_activity_dimension(
        inputs, "watering_histories", "watering_history_id", "plant_id", *AUDIT_COLUMNS
    )


def dim_customize_watering_reminders(inputs: ModelInputs) -> DataFrame:
    """Return the user-defined watering reminders. No fact table references this dimension."""
    return rename_keys(
        inputs.table("customize_watering_reminders"), "customize_watering_reminder"
    )


def dim_plants(inputs: ModelInputs) -> DataFrame:
    """Return the catalogue plants with their category names."""
    plants = inputs.table(
        "plants",
        "name",
        "description",
        "is_toxic",
        "harvest_duration",
        "sunlight",
        "planting_time",
        "plant_category_id",
        "climate_condition",
        "additional_tips",
        *AUDIT_COLUMNS,
    )
    plants = rename_keys(plants.withColumn("name", inputs.plant_name("name")), "plant")
    return _replace_key_with_name(
        plants, inputs, "plant_category_id", "plant_categories", "plant_category"
    )


def _build_plant_detail_dimension(
    inputs: ModelInputs, source: str, key: str
) -> DataFrame:
    """Build a dimension from a catalogue child table. Only the fact table links it to its plant."""
    return inputs.table(source).drop("plant_id").withColumnRenamed("id", key)


def dim_watering_reminders(inputs: ModelInputs) -> DataFrame:
    """Return the catalogue's watering schedules."""
    return _build_plant_detail_dimension(
        inputs, "plant_reminders", "watering_reminders_id"
    )


def dim_plant_faqs(inputs: ModelInputs) -> DataFrame:
    """Return the plant FAQs, keeping all versions that differ by more than markup."""
    return _build_plant_detail_dimension(inputs, "plant_faqs", "plant_faqs_id")


def dim_plant_instructions(inputs: ModelInputs) -> DataFrame:
    """Return the plant instructions with their instruction category names."""
    key = "plant_instruction_id"
    category_col = "name_instruction_categories"
    instructions = _build_plant_detail_dimension(inputs, "plant_instructions", key)
    instructions = _replace_key_with_name(
        instructions,
        inputs,
        "instruction_category_id",
        "plant_instruction_categories",
        category_col,
    )
    return instructions.select(
        key, category_col, *instructions.drop(key, category_col).columns
    )


def dim_plant_characteristics(inputs: ModelInputs) -> DataFrame:
    """Return plant sizes, as integers in their original units, and leaf colours."""
    return _build_plant_detail_dimension(
        inputs, "plant_characteristics", "plant_characteristic_id"
    )
