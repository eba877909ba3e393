"""Text quality audits: cleansing impact, name collisions and fuzzy name matching."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType

from loamstar.functions.columns import columns_of_type, quoted
from loamstar.functions.text import plain_text, warehouse_plant_name, warehouse_text
from loamstar.operators.fuzzy import find_one_edit_pairs
from loamstar.operators.joins import lookup, union_all
from loamstar.session import create_report_dataframe
from loamstar.sources.scratch import materialize


class _TextColumn(NamedTuple):
    number: int
    table_name: str
    column_name: str


def cleansing_impact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values that the two cleansing passes would fill, change or empty in each string column."""
    string_columns = [
        (name, column)
        for name in tables
        for column in columns_of_type(tables[name], StringType)
    ]
    columns = [_TextColumn(i, *names) for i, names in enumerate(string_columns)]

    def unpivot_strings(name: str) -> DataFrame:
        structs = [
            f"({i} AS number, {quoted(column)} AS text)"
            for i, table, column in columns
            if table == name
        ]
        return tables[name].selectExpr(f"inline(array({', '.join(structs)}))")

    values_df = union_all(unpivot_strings(name) for name in dict(string_columns))
    impact_df = (
        values_df.select(
            "*",
            plain_text("text").alias("once"),
            plain_text("text", passes=2).alias("twice"),
        )
        .groupBy("number")
        .agg(
            expr("count_if(text IS NULL) AS null_values"),
            expr("count_if(text = '') AS empty_values"),
            expr("count_if(once != text) AS changed_first"),
            expr("count_if(once = '' AND text != '') AS emptied_first"),
            expr("count_if(twice != once) AS changed_second"),
            expr("sum(length(text) - length(twice)) AS chars_removed"),
        )
    )
    return (
        lookup(
            create_report_dataframe(values_df.sparkSession, columns, _TextColumn),
            impact_df,
            "number",
        )
        .drop("number")
        .fillna(0)
    )


def _warehouse_names(users: DataFrame, plants: DataFrame) -> DataFrame:
    return union_all(
        df.select(
            lit(entity).alias("entity"),
            normalized_name.alias("shared_name"),
            "id",
            "name",
        )
        for entity, df, normalized_name in (
            ("user", users, warehouse_text("name")),
            ("plant", plants, warehouse_plant_name("name")),
        )
    )


def find_name_collision_records(users: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each user or plant whose normalized name is not unique; ``id_count`` is the number sharing it."""
    names = materialize(_warehouse_names(users, plants))
    keys = ["entity", "shared_name"]
    collisions = (
        names.groupBy(*keys).agg(count("*").alias("id_count")).filter("id_count > 1")
    )
    return lookup(names, collisions, keys, "inner")


def find_name_collisions(users: DataFrame, plants: DataFrame) -> DataFrame:
    """Return one row per name under which the activity fact would merge different users or different plants.

    Each row collects all colliding ids, so row size is unbounded; ``find_name_collision_records`` avoids this.
    """
    records = find_name_collision_records(users, plants)
    keys = ["entity", "shared_name"]
    # Wrap the name in a struct so that null counts as a distinct spelling.
    spelling_counts = records.groupBy(*keys).agg(
        count_distinct(struct("name")).alias("spellings")
    )
    id_lists = records.groupBy(*keys, "id_count").agg(
        sort_array(collect_list("id")).alias("ids")
    )
    return lookup(id_lists, spelling_counts, keys).select(
        *keys, "id_count", "spellings", "ids"
    )


def match_planting_names(plantings: DataFrame, plants: DataFrame) -> DataFrame:
    """Match user-entered plant names to the catalogue, ignoring case and allowing an edit distance of one.

    ``candidates`` counts the plants at the minimum ``distance``, and ``plant_id`` is their lowest id.
    """
    planting_counts = plantings.groupBy(col("plant_name").alias("name")).agg(
        count_distinct("id").alias("plantings")
    )
    names = materialize(
        union_all([planting_counts, plants.select("name", "id")])
        .groupBy(warehouse_plant_name("name").alias("plant_name"))
        .agg(
            F.sum("plantings").alias("plantings"),
            count("id").alias("plants"),
            F.min("id").alias("id"),
        )
    ).filter("plant_name != ''")
    entered_names = names.filter("plantings > 0").select(
        "plant_name", "plantings", lower("plant_name").alias("typed")
    )
    agg_exprs = F.min("id").alias("id"), F.sum("plants").alias("plants")
    catalogue_names = (
        names.filter("plants > 0")
        .groupBy(lower("plant_name").alias("listed"))
        .agg(*agg_exprs)
    )

    exact_matches = catalogue_names.withColumnRenamed("listed", "typed")
    unmatched_names = lookup(
        entered_names.select("typed").distinct(), exact_matches, "typed", "anti"
    )
    fuzzy_matches = (
        lookup(
            find_one_edit_pairs(unmatched_names, catalogue_names.select("listed")),
            catalogue_names,
            "listed",
        )
        .groupBy("typed")
        .agg(*agg_exprs)
    )
    matches = exact_matches.selectExpr("*", "0L AS distance").unionByName(
        fuzzy_matches.selectExpr("*", "1L AS distance")
    )
    return lookup(entered_names, matches, "typed").selectExpr(
        "plant_name",
        "plantings",
        "id AS plant_id",
        "distance",
        "nvl(plants, 0) AS candidates",
    )
