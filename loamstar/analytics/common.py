"""Transformations shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from loamstar.functions.text import warehouse_plant_name
from loamstar.operators.joins import lookup, union_all

# Length in days of a schedule or alarm period, keyed by its first letter: day, week, month.
PERIOD_DAYS = {"d": 1, "w": 7, "m": 30}


def select_distinct(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``id`` and ``columns`` and deduplicate, since the application's logs contain duplicate rows."""
    return df.select("id", *columns).distinct()


def get_user_plant_pairs(user_plants: DataFrame) -> DataFrame:
    """Return the distinct non-null (``user_id``, ``plant_id``) pairs across all versions in ``user_plants``."""
    return user_plants.select("user_id", "plant_id").dropna().distinct()


def with_category_id(df: DataFrame, plants: DataFrame) -> DataFrame:
    """Add ``plant_category_id``, which is null for an unknown plant."""
    return lookup(
        df, plants.selectExpr("id AS plant_id", "plant_category_id"), "plant_id"
    )


def with_catalogue_name(df: DataFrame, plants: DataFrame) -> DataFrame:
    """Replace ``plant_id`` with the warehouse's ``plant_name``, which is null for an unknown plant."""
    names = plants.select(
        col("id").alias("plant_id"), warehouse_plant_name("name").alias("plant_name")
    )
    return lookup(df, names, "plant_id").drop("plant_id")


def count_children(parents: DataFrame, key: str, **children: DataFrame) -> DataFrame:
    """Return one row per parent, keyed by ``key``, counting the distinct ids that reference it in each child table.

    All tables are unioned and aggregated once, so adding a child table does not add a join.
    """
    tables = [parents.withColumn(key, col("id")), *children.values()]
    unioned = union_all(
        table.select(key, "id", lit(index).alias("kind"))
        for index, table in enumerate(tables)
    )
    counts = [
        expr(f"count_if(kind = {index}) AS {name}")
        for index, name in enumerate(["_listed", *children])
    ]
    return (
        unioned.distinct()
        .groupBy(key)
        .agg(*counts)
        .filter("_listed > 0")
        .drop("_listed")
    )
