"""Split a table into equally sized shards of similar rows, using a k-d tree over its metadata.

All nodes of one level split together, each along its widest dimension at the exact byte-weighted
median. To find it, the level is range-partitioned. Per-partition weight totals identify the partition
containing a node's median, and only that one is sorted. This avoids sending a whole node to a single task.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zip_with,
)

from loamstar.functions.columns import quoted
from loamstar.operators.joins import lookup, union_all
from loamstar.sources.scratch import materialize

# Duplicates stay in one shard, unless their total size exceeds both the largest row and this fraction of a shard.
MAX_GROUP_SHARE = 0.01

_POINT_COLUMNS = ["point", "group"]


class ShardingResult(NamedTuple):
    """The input rows with ``shard`` and ``slot`` added, and the splits of the k-d tree.

    For each row of ``splits``, shards in ``[first, middle)`` lie at or below ``median`` in
    ``dimension``, and shards in ``[middle, end)`` lie at or above it.
    """

    rows: DataFrame
    splits: DataFrame


def _coordinate(name: str) -> Column:
    value = col(quoted(name)).cast("double")
    return when(F.abs(value) < math.inf, value)


def _extents(num_dimensions: int) -> Column:
    coordinates = [col("point")[i] for i in range(num_dimensions)]
    return array(
        *[coalesce(F.max(value) - F.min(value), lit(0.0)) for value in coordinates]
    )


def _weighted_medians(units: DataFrame) -> DataFrame:
    """Find each node's ``pivot`` key, where cumulative weight exceeds ``goal``, and whether it goes ``left``."""
    running_window = Window.partitionBy("first").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    contains_median = "reached - weight <= goal AND goal < reached"
    median_partitions = (
        units.groupBy("first", "stretch", "goal")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reached", F.sum("weight").over(running_window.orderBy("stretch")))
        .filter(contains_median)
        .selectExpr("first", "stretch", "reached - weight AS before")
    )
    return (
        lookup(units, materialize(median_partitions), ["first", "stretch"], "inner")
        .withColumn(
            "reached",
            col("before") + F.sum("weight").over(running_window.orderBy("key")),
        )
        .filter(contains_median)
        .selectExpr(
            "first",
            "middle",
            "end",
            "dimension",
            "key AS pivot",
            "reached - weight / 2 <= goal AS left",
        )
    )


def _split_level(units: DataFrame, scales: list[float]) -> tuple[DataFrame, DataFrame]:
    """Bisect every node, i.e. shard range ``[first, end)``. Return the reassigned units and the medians."""
    widths = zip_with(
        _extents(len(scales)), lit(scales), lambda extent, scale: extent / scale
    )
    nodes = (
        units.groupBy("first", "end")
        .agg(F.sum("weight").alias("total"), widths.alias("widths"))
        .selectExpr(
            "first",
            "int((first + end + 1) DIV 2) AS middle",
            "int(array_position(widths, array_max(widths)) - 1) AS dimension",
            "total / (end - first) * (middle - first) AS goal",
        )
    )
    key = struct(
        col("point")[col("dimension")].alias("coordinate"), "group", "piece", "point"
    )
    keyed = lookup(units, materialize(nodes), "first").withColumn("key", key)
    # Materialize the partition ids because recomputation could sample different range boundaries.
    keyed = materialize(
        keyed.repartitionByRange("first", "key").withColumn(
            "stretch", spark_partition_id()
        )
    )
    medians = materialize(_weighted_medians(keyed))
    is_right = expr("key > pivot OR key = pivot AND NOT left")
    reassigned = lookup(
        keyed, medians.select("first", "pivot", "left"), "first"
    ).withColumns(
        {
            "first": when(is_right, col("middle")).otherwise(col("first")),
            "end": when(is_right, col("end")).otherwise(col("middle")),
        }
    )
    return reassigned.select(*units.columns), medians


def _with_slots(sharded: DataFrame) -> DataFrame:
    """Number each shard's rows by sorting within range partitions and deriving offsets from their row counts."""
    sort_columns = ["shard", "group", "id"]
    numbered = materialize(
        sharded.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"stretch": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("rows").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets = (
        numbered.groupBy("shard", "stretch")
        .agg(count("*").alias("rows"), F.min("serial").alias("least"))
        .select(
            "shard",
            "stretch",
            (running_count - col("rows") - col("least")).alias("offset"),
        )
    )
    return lookup(numbered, materialize(offsets), ["shard", "stretch"]).withColumn(
        "slot", expr("serial + offset")
    )


def kd_tree_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size: str,
    group: str,
    row_id: str = "doc_id",
    target_bytes: int = 2**30,
    shards: int | None = None,
) -> ShardingResult:
    """Split rows into shards of about ``target_bytes``, or into exactly ``shards`` shards (any positive count).

    ``dimensions`` names numeric columns, whose ranges are normalized by their range over the whole table.
    ``size`` holds a row's size in bytes, and rows equal in ``group`` and all dimensions are duplicates. Adds
    ``shard`` and ``slot``, the zero-based row number within the shard. Each split is within half a row or
    duplicate group of its target. The rows are shuffled, so leave out wide columns and join them later.

    Null and non-finite coordinates sort first, and a size that is null or below 1 counts as 1. Ties are
    broken by group and then by id, so even equal rows are evenly distributed; only duplicates that also
    have the same id are guaranteed to share a shard, in distinct slots. Existing columns with an output name
    are overwritten. With few rows some shards stay empty, and empty input produces no shards.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive size or number of shards"
        )
    rows = materialize(
        df.select(
            struct("*").alias("row"),
            array(*map(_coordinate, dimensions)).alias("point"),
            xxhash64(quoted(group)).alias("group"),
            col(quoted(row_id)).alias("id"),
            greatest(col(quoted(size)).cast("long"), lit(1)).alias("weight"),
        )
    )
    total_bytes, max_row_bytes, extents = rows.agg(
        F.sum("weight"), F.max("weight"), _extents(len(dimensions))
    ).first()
    shards = shards or math.ceil((total_bytes or 1) / target_bytes)

    # A unit is never split across shards. It is a duplicate group, or a single id within an oversized group.
    is_oversized = F.sum("weight") > max(
        max_row_bytes or 0, MAX_GROUP_SHARE * (total_bytes or 0) / shards
    )
    oversized_groups = materialize(
        rows.groupBy(*_POINT_COLUMNS).agg(is_oversized.alias("heavy")).filter("heavy")
    )
    rows = lookup(rows, oversized_groups, _POINT_COLUMNS).withColumn(
        "piece", when(col("heavy"), col("id"))
    )
    units = rows.groupBy(*_POINT_COLUMNS, "piece").agg(F.sum("weight").alias("weight"))
    units = materialize(units.withColumns({"first": lit(0), "end": lit(shards)}))

    levels = []
    for _ in range(max(math.ceil(math.log2(shards)), 1)):
        units, medians = _split_level(units, [extent or 1.0 for extent in extents])
        levels.append(medians)
    name = lit(list(dimensions))[col("dimension")].alias("dimension")
    splits = union_all(levels).select(
        "first", "middle", "end", name, col("pivot.coordinate").alias("median")
    )

    leaves = units.select(*_POINT_COLUMNS, "piece", col("first").alias("shard"))
    sharded = _with_slots(
        lookup(rows, leaves, [*_POINT_COLUMNS, "piece"]).select(
            "row", "shard", "group", "id"
        )
    )
    result = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return ShardingResult(sharded.select(result.alias("row")).select("row.*"), splits)


def write_shards(df: DataFrame, path: str) -> None:
    """Write sharded rows to a new directory, one Parquet file per shard, sorted by ``slot``."""
    num_shards = (df.agg(F.max("shard")).first()[0] or 0) + 1
    partitioned = df.repartitionById(num_shards, col("shard")).sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)
