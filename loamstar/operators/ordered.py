"""Skew-resistant calculations over the ordered rows of each key.

A standard window sends all rows of a key to one task. These operators avoid that.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from loamstar.functions.times import time_bucket_start
from loamstar.operators.joins import lookup, union_all
from loamstar.sources.scratch import materialize

_RANGE_PARTITION = "_stretch"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """A per-key window calculation, decomposed for ``with_running_aggregates``.

    ``nearby`` computes the value within the row's range partition. ``summary`` aggregates a partition to one
    value, and ``afar`` derives the other partitions' contribution from those summaries. ``combine`` merges
    the ``nearby`` and ``afar`` results.
    """

    nearby: Callable[[WindowSpec], Column]
    summary: Column
    afar: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _add(first: Column, second: Column) -> Column:
    return zeroifnull(first) + zeroifnull(second)


def sum_preceding(value_col: Column | str) -> RunningAggregate:
    """Sum ``value_col`` over the preceding rows. The first row gets 0."""

    def running_sum(column: Column | str, window: WindowSpec) -> Column:
        return F.sum(column).over(window.rowsBetween(*_PRECEDING_ROWS))

    return RunningAggregate(
        lambda window: running_sum(value_col, window),
        F.sum(value_col),
        running_sum,
        _add,
    )


def row_number() -> RunningAggregate:
    """Number the rows of each key, starting at 1."""
    return sum_preceding(lit(1))._replace(nearby=F.row_number().over)


def max_preceding(value_col: str) -> RunningAggregate:
    """Compute the maximum non-null ``value_col`` over the preceding rows."""

    def running_max(column: str, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(*_PRECEDING_ROWS))

    return RunningAggregate(
        lambda window: running_max(value_col, window),
        F.max(value_col),
        running_max,
        greatest,
    )


def lead_order_value(value_col: str) -> RunningAggregate:
    """Get the next row's ``value_col``, which must be the ordering column and unique within each key."""

    def lead(column: str, window: WindowSpec) -> Column:
        return F.lead(column).over(window)

    return RunningAggregate(
        lambda window: lead(value_col, window), F.min(value_col), lead, coalesce
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add columns equivalent to a window partitioned by ``keys`` and ordered by ``order_by``.

    Rows are split by key and order into similarly sized range partitions, so a skewed key spans many,
    and windows run within each partition. Only a partition's first and last keys can cross its boundaries;
    their summaries supply the cross-partition values. Ties stay in one partition, so end ``order_by`` with an id.
    """
    # Materialize the partitions because re-evaluation could sample different range boundaries.
    df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_PARTITION, spark_partition_id()
        )
    )
    partition_cols = [_RANGE_PARTITION, *keys]
    composite_key = struct(*keys)
    boundary_keys = df.groupBy(_RANGE_PARTITION).agg(
        array(F.min(composite_key), F.max(composite_key)).alias("ends")
    )

    # Both broadcast tables have at most two rows per range partition.
    boundary_rows = lookup(
        df,
        broadcast(boundary_keys.select(_RANGE_PARTITION, inline("ends"))),
        partition_cols,
        "semi",
    )
    summaries = boundary_rows.groupBy(*partition_cols).agg(
        *[agg.summary.alias(name) for name, agg in aggregates.items()]
    )
    summary_window = Window.partitionBy(*keys).orderBy(_RANGE_PARTITION)
    cross_partition_values = summaries.select(
        *partition_cols,
        *[
            agg.afar(name, summary_window).alias(name)
            for name, agg in aggregates.items()
        ]
    )

    local_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    combined = {
        name: agg.combine(agg.nearby(local_window), col(name))
        for name, agg in aggregates.items()
    }
    # Give each range partition its own task; hash partitioning would send several to the same task.
    repartitioned = df.repartitionById(
        max(len(df.inputFiles()), 1), col(_RANGE_PARTITION)
    )
    return (
        lookup(repartitioned, broadcast(cross_partition_values), partition_cols)
        .withColumns(combined)
        .drop(_RANGE_PARTITION)
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the key's latest state at or before each event, or null if there is none.

    The state is a struct of its timestamp followed by its other columns; ties resolve to the greatest struct.
    Null keys and timestamps never match. Both inputs are unioned into one timeline to avoid a range join.
    """
    state_cols = [
        column for column in states.columns if column not in (*keys, time_col)
    ]
    is_valid = reduce(and_, [isnotnull(column) for column in (*keys, time_col)])
    states = states.groupBy(*keys, time_col).agg(
        F.max(when(is_valid, struct(time_col, *state_cols))).alias("_state")
    )
    # States have a null event id and nulls sort first, so a state precedes events with the same timestamp.
    timeline = with_running_aggregates(
        union_all([events, states]),
        keys,
        [time_col, event_id_col],
        **{output_col: max_preceding("_state")}
    )
    return timeline.filter(isnotnull(event_id_col)).drop("_state")


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median non-null ``value_col`` per key. The built-in would collect a key's values in one task."""
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"))
    )
    cumulative_counts = with_running_aggregates(
        value_counts, keys, [value_col], below=sum_preceding("n")
    )
    totals = cumulative_counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    return (
        lookup(cumulative_counts, totals, keys)
        .filter("2 * below <= total AND 2 * (below + n) >= total")
        .groupBy(*keys)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col))
    )


def rank_by_count(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a descending rank as ``output_col``: 1 plus the number of rows with a greater ``count_col``.

    Only the distinct counts are ranked in one task. Counts that sum to n have at most sqrt(2n) + 1 distinct values.
    """
    preceding_count = F.sum(count("*")).over(
        Window.orderBy(desc(count_col)).rowsBetween(*_PRECEDING_ROWS)
    )
    return lookup(
        df,
        df.groupBy(count_col).agg((zeroifnull(preceding_count) + 1).alias(output_col)),
        count_col,
    )


def sessionize(events: DataFrame, key: str, time_col: str, gap: timedelta) -> DataFrame:
    """Add each event's session start time as ``session``. Inactivity longer than ``gap`` starts a new session.

    Events in the same ``gap``-wide time bucket always share a session, so the window processes one row
    per bucket. The time range bounds the number of buckets, regardless of how many events a key has.
    """
    bucketed_events = events.withColumn("_slot", time_bucket_start(col(time_col), gap))
    buckets = bucketed_events.groupBy(key, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    continues_session = col("first") - lag("last").over(window) <= lit(gap)
    sessions = buckets.withColumn(
        "opening", when(continues_session, None).otherwise(col("first"))
    ).select(key, "_slot", F.max("opening").over(window).alias("session"))
    return lookup(bucketed_events, sessions, [key, "_slot"]).drop("_slot")
