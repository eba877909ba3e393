"""Version history of user plants, built from a Parquet dump of the source tables."""

from pyspark.sql import DataFrame, SparkSession

from loamstar.operators.versions import build_version_history
from loamstar.sources.folders import publish, read_source


def my_plants_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of user plants, which a full reload does not preserve."""
    history = build_version_history(
        read_source(spark, source_dir, "user_plants")
    ).selectExpr(
        "id AS my_plant_id",
        "version_number",
        "user_id",
        "plant_id",
        "customize_name",
        "last_watered_at",
        "updated_at AS valid_from",
        "valid_to",
        "is_current",
    )
    return publish(history, "my_plants_history", output_dir)
