"""Plant recommendations using collaborative filtering over MinHash user clusters.

Clustering follows Das et al. (2007), "Google News personalization": for each hash function, a user is
assigned to the cluster (``circle``) of their plant with the minimum hash. Two users therefore collide
with probability equal to the Jaccard similarity of their plant sets. A rule scores a plant by the
fraction of cluster members who own it, considering all plants of every member. No plant pairs are
generated, so the cost is linear in the number of ownerships, however many plants a user owns.

A plant's score for a user is the maximum of its rule scores in the user's clusters and its global
popularity. Because the score is a maximum, a user's top plants are among the top entries of each rule
list, so the exact top-k can be computed without scoring the full catalogue for every user.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    min_by,
    xxhash64,
)

from loamstar.operators.joins import lookup, union_all
from loamstar.operators.ordered import row_number, with_running_aggregates

NUM_RECOMMENDATIONS = 5
NUM_HASH_FUNCTIONS = 8

# Smoothing term added to each cluster's size to discount rules supported by few users.
SHRINKAGE = 5

_USER_PLANT_KEYS = ["user_id", "plant_id"]


def popularity_rules(ownerships: DataFrame) -> DataFrame:
    """Return global rules (null ``circle``) that score each plant by the fraction of all users who own it."""
    num_users = ownerships.agg(count_distinct("user_id")).scalar()
    owner_counts = ownerships.groupBy("plant_id").agg(count("*").alias("owners"))
    return owner_counts.select(
        expr("bigint(NULL) AS circle"),
        "plant_id",
        (col("owners") / num_users).alias("score"),
    )


def assign_user_clusters(ownerships: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` and MinHash cluster (``circle``) that the user belongs to."""
    min_hash_plants = [
        min_by("plant_id", xxhash64(lit(seed), "plant_id"))
        for seed in range(NUM_HASH_FUNCTIONS)
    ]
    user_clusters = ownerships.groupBy("user_id").agg(
        array_distinct(array(*min_hash_plants)).alias("circles")
    )
    return user_clusters.select("user_id", explode("circles").alias("circle"))


def learn_rules(ownerships: DataFrame) -> DataFrame:
    """Return per-cluster rules for plants owned by at least two members, plus ``popularity_rules``."""
    user_clusters = assign_user_clusters(ownerships)
    owner_counts = (
        lookup(ownerships, user_clusters, "user_id")
        .groupBy("circle", "plant_id")
        .agg(count("*").alias("owners"))
    )
    cluster_sizes = user_clusters.groupBy("circle").agg(count("*").alias("members"))
    shared_plants = lookup(owner_counts.filter("owners >= 2"), cluster_sizes, "circle")
    rules = shared_plants.selectExpr(
        "circle", "plant_id", f"owners / (members + {SHRINKAGE}) AS score"
    )
    return rules.union(popularity_rules(ownerships))


def recommend_top_plants(
    ownerships: DataFrame, rules: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each user's ``top_k`` highest-scoring unowned plants, breaking ties by lowest plant id."""
    candidates = union_all(
        [
            _generate_candidates(ownerships, rules, top_k),
            ownerships.withColumn("owned", lit(True)),
        ]
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "plant_id")
    )
    return (
        candidates.groupBy(_USER_PLANT_KEYS)
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter("owned IS NULL")
        .withColumn("place", rank)
        .filter(col("place") <= top_k)
        .selectExpr("user_id", "bigint(place) AS place", "plant_id", "score")
    )


def _generate_candidates(
    ownerships: DataFrame, rules: DataFrame, top_k: int
) -> DataFrame:
    """Select enough candidates from each of a user's rule lists to leave ``top_k`` after excluding owned plants.

    Lists are joined in pages whose size grows with the square root of the rank, so users with few plants
    read few rules and users with very many are spread across tasks.
    """
    ranked_rules = with_running_aggregates(
        rules, ["circle"], [desc("score"), "plant_id"], rank=row_number()
    )
    rule_counts = ranked_rules.groupBy("circle").agg(count("*").alias("length"))
    user_limits = ownerships.groupBy("user_id").agg(
        (count("*") + top_k).alias("wanted")
    )
    user_clusters = union_all(
        [lookup(assign_user_clusters(ownerships), user_limits, "user_id"), user_limits]
    )
    pages = lookup(user_clusters, rule_counts, "circle", "inner").selectExpr(
        "user_id",
        "circle",
        "wanted",
        "explode(sequence(1, int(sqrt(least(wanted, length))))) AS page",
    )
    candidates = lookup(
        pages,
        ranked_rules.selectExpr("*", "int(sqrt(rank)) AS page"),
        ["circle", "page"],
    )
    return candidates.filter("rank <= wanted").select(*_USER_PLANT_KEYS, "score")


def compute_hit_rates(
    ownerships: DataFrame, holdout: DataFrame, **recommendations: DataFrame
) -> dict[str, float | None]:
    """Return, per recommendation set, the fraction of users who added a recommended plant in ``holdout``.

    Only users who already own a plant, and then add one that is new to them but owned by others, are evaluated.
    """
    new_ownerships = lookup(holdout, ownerships, _USER_PLANT_KEYS, "anti")
    for key in _USER_PLANT_KEYS:
        new_ownerships = lookup(
            new_ownerships, ownerships.select(key).distinct(), key, "semi"
        )
    recommended = union_all(
        df.select(*_USER_PLANT_KEYS, lit(name).alias("list"))
        for name, df in recommendations.items()
    )
    user_hits = (
        lookup(new_ownerships, recommended, _USER_PLANT_KEYS)
        .groupBy("user_id")
        .agg(
            *[
                expr(f"max(int(list <=> '{name}')) AS {name}")
                for name in recommendations
            ]
        )
    )
    return (
        user_hits.agg(*[avg(name).alias(name) for name in recommendations])
        .first()
        .asDict()
    )
