"""Exact counts of integer ids, using bitmaps to reduce shuffle size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    count,
    expr,
    isnotnull,
    lit,
    nvl,
    shiftright,
)
from pyspark.sql.types import IntegralType

from loamstar.functions.columns import columns_of_type

# Maximum size in words of the broadcast bitmap of duplicate ids. Prime, so evenly spaced ids use every word.
BITMAP_WORDS = 524_287


def count_ids_by_bucket(
    df: DataFrame, group_cols: Sequence[str] = (), column: str = "id"
) -> DataFrame:
    """Count distinct ``ids`` and total ``rows`` per group and bucket of 64 consecutive integer values.

    Each bucket is aggregated into a 64-bit bitmap before the shuffle. Ids are assigned sequentially,
    so this shuffles a small fraction of what ``count_distinct`` does, and never more rows.
    """
    bit_mask = expr(f"shiftleft(1L, int({column} & 63))")
    buckets = df.filter(isnotnull(column)).groupBy(*group_cols, shiftright(column, 6))
    return buckets.agg(
        bit_count(bit_or(bit_mask)).alias("ids"), count("*").alias("rows")
    ).select(*group_cols, "ids", "rows")


def ids_are_unique(df: DataFrame, column: str) -> bool:
    """Return whether an integer column has no duplicate values. Null is treated as 0."""
    return (
        count_ids_by_bucket(df.select(nvl(column, lit(0)).cast("long").alias("id")))
        .filter("rows > ids")
        .isEmpty()
    )


def _is_parquet(df: DataFrame) -> bool:
    paths = df.inputFiles()
    return bool(paths) and all(path.endswith(".parquet") for path in paths)


def split_repeated_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a scan into rows with a guaranteed unique ``id`` and candidate duplicates. Null is treated as 0.

    Only the candidates need a shuffle to deduplicate. Duplicate ids are flagged in a bitmap of at most
    ``BITMAP_WORDS`` words. Bitmap collisions only add harmless false positives to the candidates.

    This scans the ids once and the rows twice, which is cheap and deterministic for Parquet. For other
    sources, or tables without integer ids, all rows are returned as candidates.
    """
    if "id" not in columns_of_type(df, IntegralType) or not _is_parquet(df):
        return df.limit(0), df
    bucket = "shiftright(nvl(id, 0L), 5)"
    bit_mask = "shiftleft(1L, int(nvl(id, 0L) & 31))"
    buckets = df.groupBy(expr(f"{bucket} AS run")).agg(
        expr(f"bit_or({bit_mask}) AS present"),
        expr(f"try_sum({bit_mask}) - bit_or({bit_mask}) AS surplus"),
        expr("count(*) AS rows"),
    )
    # ``surplus`` has a bit set for each id that occurs twice. A third occurrence carries, so flag the whole bucket.
    duplicate_bits = (
        "if(bit_count(present) + bit_count(surplus) = rows, surplus, present)"
    )
    duplicate_bitmap = broadcast(
        buckets.filter("rows > bit_count(present)")
        .groupBy(expr(f"pmod(run, {BITMAP_WORDS}) AS _word"))
        .agg(expr(f"bit_or({duplicate_bits}) AS _marks"))
    )
    is_candidate = expr(
        f"_word = pmod({bucket}, {BITMAP_WORDS}) AND (_marks & {bit_mask}) != 0"
    )
    return df.join(duplicate_bitmap, is_candidate, "anti"), df.join(
        duplicate_bitmap, is_candidate, "semi"
    )
