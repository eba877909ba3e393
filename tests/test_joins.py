"""Test lookup and many-to-many joins for correct results and skew handling."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loamstar.operators.joins import attach_distinct_counts, lookup
from tests.helpers import (
    LARGE_INPUT_SETTINGS,
    final_plan,
    sort_rows,
    collect_sorted_rows,
    settings,
)

# Lower the AQE thresholds so that a partition of a few thousand rows counts as skewed.
TINY_PARTITION_SETTINGS = LARGE_INPUT_SETTINGS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def test_lookup_keeps_unmatched_rows_and_suffixes_parent_columns(spark):
    children = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "k long, name string"
    )
    parents = spark.createDataFrame([(1, "one")], "k long, name string")
    joined = lookup(children, parents, "k", suffix="_parent")
    assert joined.columns == ["k", "name", "name_parent"]
    assert collect_sorted_rows(joined) == sort_rows(
        [(1, "a", "one"), (2, "b", None), (None, "c", None)]
    )
    with pytest.raises(ValueError, match="name"):
        lookup(children, parents, "k")


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    children = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    parents = spark.range(1000).groupBy(expr("id % 500 AS k")).count()
    with settings(spark, TINY_PARTITION_SETTINGS):
        plan = final_plan(
            lookup(children, parents, "k").groupBy("k").agg(F.sum("id"), F.max("count"))
        )
    assert "skew=true" in plan


def test_attaches_distinct_counts_without_join(spark):
    result = attach_distinct_counts(
        spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long"), {"n": "k"}
    )
    assert [row.n for row in result.collect()] == [2] * 4
    assert "Join" not in final_plan(result)
