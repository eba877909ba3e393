"""Reports on plant popularity and co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    row_number,
    zeroifnull,
)

from loamstar.analytics.common import get_user_plant_pairs, with_catalogue_name
from loamstar.functions.text import warehouse_plant_name, warehouse_text
from loamstar.functions.times import month_start
from loamstar.operators.graphs import bipartite_pagerank, find_cooccurring_pairs
from loamstar.operators.joins import lookup, union_all
from loamstar.operators.ordered import rank_by_count
from loamstar.sources.scratch import materialize


def plant_popularity(
    plants: DataFrame,
    user_plants: DataFrame,
    plantings: DataFrame,
    waterings: DataFrame,
) -> DataFrame:
    """Return ownership, planting, watering and distinct user counts per normalized plant name, ranked by waterings."""
    owners = with_catalogue_name(
        user_plants.select("id", "user_id", "plant_id"), plants
    )
    # Pre-aggregate per user so that far fewer rows need a name lookup or normalization.
    watering_counts = waterings.groupBy("user_id", "plant_id").agg(
        count_distinct("id").alias("waterings")
    )
    planting_counts = plantings.groupBy("user_id", "plant_name").agg(
        count_distinct("id").alias("plantings")
    )
    # Versions of the same user plant can have different owners, so count ids separately from owners.
    counts = union_all(
        [
            with_catalogue_name(watering_counts, plants),
            planting_counts.withColumn(
                "plant_name", warehouse_plant_name("plant_name")
            ),
            owners.select("plant_name", "user_id"),
            owners.groupBy("plant_name").agg(count_distinct("id").alias("owned")),
        ]
    )
    per_name = counts.groupBy("plant_name").agg(
        *[
            zeroifnull(F.sum(metric)).alias(metric)
            for metric in ("owned", "plantings", "waterings")
        ],
        count_distinct("user_id").alias("gardeners"),
    )
    return rank_by_count(materialize(per_name), "waterings", "watering_rank")


def top_plantings_by_category(plantings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most planted plants per month and category, breaking ties by ascending name."""
    # Pre-aggregate on the raw strings so that fewer rows need text normalization.
    raw_counts = (
        plantings.filter("created_at IS NOT NULL")
        .groupBy(
            month_start("created_at").alias("month_start"),
            "plant_category",
            "plant_name",
        )
        .agg(count_distinct("id").alias("plantings"))
    )
    normalized = {
        "plant_category": warehouse_text("plant_category"),
        "plant_name": warehouse_plant_name("plant_name"),
    }
    keys = ["month_start", "plant_category"]
    counts = (
        raw_counts.withColumns(normalized)
        .groupBy(*keys, "plant_name")
        .agg(F.sum("plantings").alias("plantings"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("plantings").alias("category_plantings"))
    # Spark applies the top-N limit within each task before the window shuffle.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("plantings"), "plant_name")
    )
    top_plants = counts.withColumn("place", rank).filter(col("place") <= top_n)
    return lookup(top_plants, totals, keys).selectExpr(
        *keys, "bigint(place) AS place", "plant_name", "plantings", "category_plantings"
    )


def co_grown_plant_pairs(user_plants: DataFrame) -> DataFrame:
    """Return the plant pairs that share at least two owners, with each pair's lift."""
    edges = materialize(get_user_plant_pairs(user_plants))
    n_owners = edges.agg(count_distinct("user_id")).scalar()
    pairs = find_cooccurring_pairs(edges, "user_id", "plant_id").toDF(
        "plant_a", "plant_b", "shared_owners", "owners_a", "owners_b"
    )
    return pairs.withColumn(
        "lift",
        expr("double(shared_owners)") * n_owners / expr("double(owners_a) * owners_b"),
    )


def plant_influence_rank(
    user_plants: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each owned plant's PageRank in the bipartite user-plant graph."""
    scores = bipartite_pagerank(
        get_user_plant_pairs(user_plants), "plant_id", "user_id", iterations, damping
    )
    return scores.withColumnRenamed("degree", "owners")
