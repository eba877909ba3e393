"""Operators for versioned records: latest version, version history and change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when

from loamstar.operators.ordered import (
    lead_order_value,
    row_number,
    with_running_aggregates,
)


def _max_row_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the maximum row per key, comparing ``order_by`` and then the remaining columns. Nulls sort lowest.

    Uses an aggregate instead of a window so rows are partially aggregated before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_row"))
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def get_latest_versions(
    df: DataFrame, key: str = "id", changed_at: str = "updated_at"
) -> DataFrame:
    """Return the latest row per key. Ties are broken by column values, so the result is independent of row order."""
    return _max_row_per_key(df, [key], [changed_at])


def build_version_history(
    df: DataFrame, key: str = "id", changed_at: str = "updated_at"
) -> DataFrame:
    """Return one row per key and change timestamp, with ``version_number``, ``valid_to`` and ``is_current``.

    A version with a null timestamp is the oldest. Each is valid until the next one starts (SCD Type 2).
    """
    versions = _max_row_per_key(df, [key, changed_at], [])
    history = with_running_aggregates(
        versions,
        [key],
        [changed_at],
        version_number=row_number(),
        valid_to=lead_order_value(changed_at),
    )
    return history.withColumn("is_current", isnull("valid_to"))


def build_change_feed(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str = "id",
    changed_at: str = "updated_at",
) -> DataFrame:
    """Return an insert, update or delete row for each key whose latest version differs between two snapshots."""
    value_cols = [name for name in old_df.columns if name != key]
    before, after = (
        get_latest_versions(df, key, changed_at).select(
            key, struct(*value_cols).alias(side)
        )
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed_columns_sql = ", ".join(
        f"if(change_type = 'update' AND NOT old.{name} <=> new.{name}, '{name}', NULL)"
        for name in value_cols
    )
    return (
        before.join(after, key, "full")
        .filter("NOT old <=> new")
        .withColumn("change_type", change_type)
        .selectExpr(
            key,
            "change_type",
            f"array_compact(array({changed_columns_sql})) AS changed_columns",
            f"old.{changed_at} AS old_{changed_at}",
            f"new.{changed_at} AS new_{changed_at}",
        )
    )
