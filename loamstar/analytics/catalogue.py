"""Reports on the plant catalogue, for its editors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    trim,
    when,
)

from loamstar.analytics.common import count_children, select_distinct
from loamstar.functions.text import warehouse_plant_name, warehouse_text
from loamstar.operators.joins import lookup, union_all
from loamstar.operators.ordered import exact_median

# Accepted spellings of each height unit, keyed by its conversion factor to centimetres.
HEIGHT_UNITS = {1: ("cm", "centimetre"), 100: ("m", "metre", "metres")}


def catalog_completeness(
    plants: DataFrame,
    reminders: DataFrame,
    faqs: DataFrame,
    instructions: DataFrame,
    characteristics: DataFrame,
) -> DataFrame:
    """Return each plant's child counts, whether it is in the catalogue fact, and whether its steps run 1 to n."""
    child_counts = count_children(
        plants,
        "plant_id",
        reminders=reminders,
        faqs=faqs,
        instructions=instructions,
        characteristics=characteristics,
    )
    step_stats = (
        instructions.filter("step_number > 0")
        .groupBy("plant_id")
        .agg(
            count_distinct("step_number").alias("numbers"),
            F.max("step_number").alias("last"),
        )
    )
    return lookup(child_counts, step_stats, "plant_id").selectExpr(
        *child_counts.columns,
        "least(reminders, faqs, instructions, characteristics) > 0 AS in_fact",
        "numbers <=> instructions AND last <=> instructions AS steps_in_order",
    )


def care_sheet_entries(
    instructions: DataFrame, faqs: DataFrame, reminders: DataFrame
) -> DataFrame:
    """Return one row per care sheet step, question or schedule, with normalized text."""
    steps = instructions.selectExpr(
        "plant_id", "'step' AS kind", "id", "step_number", "step_title AS text"
    )
    questions = faqs.selectExpr(
        "plant_id", "'question' AS kind", "id", "question AS text"
    )
    text_entries = union_all([steps, questions]).withColumn(
        "text", warehouse_text("text")
    )
    entries = union_all(
        [text_entries, reminders.selectExpr("plant_id", "'schedule' AS kind", "id")]
    )
    return entries.filter("plant_id IS NOT NULL").distinct()


def plant_care_sheets(
    plants: DataFrame, instructions: DataFrame, faqs: DataFrame, reminders: DataFrame
) -> DataFrame:
    """Return one row per plant with child records nested in arrays, avoiding the catalogue fact's join fan-out.

    Arrays are never truncated, so each sheet must fit in a single row; ``care_sheet_entries`` has no such limit.
    """

    def collect_sorted(kind: str, expr: str) -> str:
        return f"sort_array(collect_list({expr}) FILTER (WHERE kind = '{kind}'))"

    names = plants.select(
        col("id").alias("plant_id"),
        lit("name").alias("kind"),
        warehouse_plant_name("name").alias("text"),
    )
    entries = lookup(
        care_sheet_entries(instructions, faqs, reminders), names, "plant_id", "semi"
    )
    return (
        union_all([names, entries])
        .groupBy("plant_id")
        .agg(
            F.expr(f"{collect_sorted('name', 'text')}[0] AS plant_name"),
            F.expr(
                f"{collect_sorted('step', 'struct(step_number IS NULL, step_number, id, text)')}.text AS step_titles"
            ),
            F.expr(
                f"{collect_sorted('question', 'struct(id, text)')}.text AS questions"
            ),
            F.expr(f"{collect_sorted('schedule', 'id')} AS reminder_ids"),
        )
    )


def weather_advice(reminders: DataFrame) -> DataFrame:
    """Explode each schedule into one row per weather condition, paired with its advice by list position."""
    arrays = select_distinct(
        reminders, "plant_id", "weather_condition", "condition_description"
    ).selectExpr(
        "id",
        "plant_id",
        "split(weather_condition, ',') AS weather",
        "nvl(split(condition_description, ','), array()) AS advice",
    )
    exploded = arrays.selectExpr(
        "id",
        "plant_id",
        "size(weather) = size(advice) AS lists_match",
        "posexplode(arrays_zip(weather, advice)) AS (place, item)",
    )
    return exploded.selectExpr(
        "id AS watering_reminders_id",
        "plant_id",
        "place + 1L AS item_number",
        "trim(item.weather) AS weather",
        "nullif(trim(item.advice), '') AS advice",
        "lists_match",
    ).filter("weather != ''")


def plant_height_by_category(
    characteristics: DataFrame, plants: DataFrame
) -> DataFrame:
    """Return the mean, median and maximum height in centimetres per category, with valid and invalid counts."""
    unit = trim("height_unit")
    height = col("height")
    factor = coalesce(
        *[
            when(unit.rlike(rf"(?i)\A({'|'.join(names)})\z"), cm)
            for cm, names in HEIGHT_UNITS.items()
        ]
    )
    raw_heights = select_distinct(characteristics, "plant_id", "height", "height_unit")
    # Spark sorts NaN above infinity, so the upper bound excludes it too.
    heights = lookup(
        raw_heights,
        plants.selectExpr("id AS plant_id", "plant_category_id"),
        "plant_id",
        "inner",
    ).select(
        "plant_category_id",
        when((height > 0) & (height < float("inf")), height * factor).alias("cm"),
    )
    summary = heights.groupBy("plant_category_id").agg(
        count("cm").alias("measured"),
        F.expr("count_if(cm IS NULL) AS unusable"),
        avg("cm").alias("mean_cm"),
        F.max("cm").alias("max_cm"),
    )
    medians = exact_median(heights, ["plant_category_id"], "cm", "median_cm")
    return lookup(summary, medians, "plant_category_id").select(
        "plant_category_id", "measured", "unusable", "mean_cm", "median_cm", "max_cm"
    )
