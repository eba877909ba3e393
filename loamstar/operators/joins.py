"""Many-to-one joins, unions and table-level aggregates. Many-to-many joins are in ``products``."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, struct
from pyspark.sql.types import StringType

from loamstar.functions.columns import columns_of_type, quoted

BROADCAST_BYTES = 160 * 2**20
# Estimated size of a narrow row in a join's hash table, excluding string data.
_HASHED_ROW_BYTES = 100


def normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rename_keys(df: DataFrame, entity: str) -> DataFrame:
    """Rename ``id`` and ``name``, if present, to ``<entity>_id`` and ``<entity>_name``."""
    return df.withColumnsRenamed({"id": f"{entity}_id", "name": f"{entity}_name"})


def suffix_collisions(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    suffixes: tuple[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to non-key columns present in both DataFrames. An empty suffix keeps that side's names."""
    collisions = sorted(
        set(left.columns) & set(right.columns) - set(normalize_join_keys(on))
    )
    if not collisions:
        return left, right
    if suffixes[0] == suffixes[1]:
        raise ValueError(
            f"both tables have {', '.join(collisions)}; give a suffix to tell them apart"
        )
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in collisions}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in collisions}),
    )


def lookup(
    child: DataFrame,
    parent: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    suffix: str = "",
) -> DataFrame:
    """Join ``child`` rows to their ``parent`` using null-safe key equality.

    ``how`` is "left", "inner", "semi" or "anti". Parent columns with colliding names get ``suffix``.
    The parent should have a bounded number of rows per key, usually one.

    There is no broadcast hint: Spark broadcasts the parent only if it is small enough. Otherwise
    adaptive query execution splits a skewed key's child rows across tasks. That requires both sides
    to be shuffled solely for the join, with no downstream operator relying on the join's partitioning.
    The null-safe condition ensures both, even if the parent was just aggregated by the join key.
    """
    keys = normalize_join_keys(on)
    if how in ("semi", "anti"):
        parent = parent.select(*map(quoted, keys))
    else:
        child, parent = suffix_collisions(child, parent, keys, ("", suffix))
    aliases = {key: f"_parent_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return child.join(parent.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def fits_broadcast(parent: DataFrame) -> bool:
    """Scan a narrow DataFrame to check that it fits in ``BROADCAST_BYTES``. False if broadcasts are disabled.

    Spark's own estimate uses file size, which is unreliable for a few columns of a text-heavy table.
    """
    if parent.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    string_size_exprs = [
        f"nvl(sum(octet_length({quoted(name)})), 0)"
        for name in columns_of_type(parent, StringType)
    ]
    [size_bytes] = parent.selectExpr(
        " + ".join([f"count(*) * {_HASHED_ROW_BYTES}", *string_size_exprs])
    ).first()
    return size_bytes <= BROADCAST_BYTES


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row DataFrame ``totals`` to every row using a scalar subquery."""
    with_totals = df.withColumn("_totals", totals.select(struct("*")).scalar())
    return with_totals.select(*map(quoted, df.columns), "_totals.*")


def attach_distinct_counts(
    df: DataFrame, columns_by_alias: dict[str, str]
) -> DataFrame:
    """Add a constant column with the exact non-null distinct count for each ``{alias: column}`` entry."""
    counts = [
        count_distinct(quoted(column)).alias(name)
        for name, column in columns_by_alias.items()
    ]
    return attach_totals(df, df.agg(*counts))
