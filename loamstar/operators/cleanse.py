"""Schema-driven table cleansing: null filling, markup removal, deduplication and type normalization."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, count, expr
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType, TimestampType

from loamstar.functions.columns import FLOAT_TYPES, columns_of_type, map_columns, quoted
from loamstar.functions.text import MISSING_TEXT, empty_to_null, make_text_cleaner
from loamstar.functions.times import (
    ntz_to_utc_instant,
    timestamp_ntz_literal,
    parse_timestamp,
)
from loamstar.operators.ids import ids_are_unique
from loamstar.schemas import AUDIT_COLUMNS, TIME_COLUMNS

UNKNOWN_KEY = -1
DUPLICATE_COUNT_COLUMN = "_copies"

# Filling this column with the run time would record a watering that never happened.
FILL_EXCLUDED_COLUMNS = ("last_watered_at",)


def _fill_nulls_by_type(
    df: DataFrame, value: int | str, types: tuple[type, ...], exclude: Collection[str]
) -> DataFrame:
    names = [
        quoted(name) for name in columns_of_type(df, *types) if name not in exclude
    ]
    return df.fillna(value, names) if names else df


def fill_numeric(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Replace null and NaN with 0 in integer and floating-point columns."""
    return _fill_nulls_by_type(df, 0, (IntegralType, *FLOAT_TYPES), exclude)


def fill_unknown_keys(fact: DataFrame) -> DataFrame:
    """Replace missing numeric values with -1, the key of a dimension's unknown member."""
    return _fill_nulls_by_type(fact, UNKNOWN_KEY, (IntegralType, *FLOAT_TYPES), ())


def fill_text(df: DataFrame) -> DataFrame:
    """Replace null strings with a dash, leaving empty strings unchanged."""
    return _fill_nulls_by_type(df, MISSING_TEXT, (StringType,), ())


def fill_timestamps(
    df: DataFrame, run_time: datetime, exclude: Collection[str] = ()
) -> DataFrame:
    """Replace null timestamps with ``run_time``, interpreted as UTC for ``TimestampType`` columns."""
    ntz_columns, ltz_columns = (
        [name for name in columns_of_type(df, data_type) if name not in exclude]
        for data_type in (TimestampNTZType, TimestampType)
    )
    df = map_columns(
        df, ntz_columns, lambda ts: coalesce(ts, timestamp_ntz_literal(run_time))
    )
    return map_columns(
        df,
        ltz_columns,
        lambda ts: coalesce(ts, ntz_to_utc_instant(timestamp_ntz_literal(run_time))),
    )


def backfill_audit_timestamps(df: DataFrame, run_time: datetime) -> DataFrame:
    """Fill null ``created_at`` and ``updated_at`` with ``run_time``, leaving other timestamps unchanged."""
    return fill_timestamps(df, run_time, exclude=set(df.columns) - set(AUDIT_COLUMNS))


def clean_text_columns(
    df: DataFrame, passes: int = 1, placeholder: str | None = None
) -> DataFrame:
    """Convert every string column to plain text; see ``make_text_cleaner``."""
    return map_columns(
        df, columns_of_type(df, StringType), make_text_cleaner(passes, placeholder)
    )


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as a CSV round trip would."""
    return map_columns(df, columns_of_type(df, StringType), empty_to_null)


def clean_values(
    df: DataFrame,
    run_time: datetime,
    skip_fill: Collection[str] = FILL_EXCLUDED_COLUMNS,
) -> DataFrame:
    """Fill missing values by type, except numeric and timestamp columns in ``skip_fill``, then remove markup."""
    filled = fill_timestamps(
        fill_text(fill_numeric(df, skip_fill)), run_time, skip_fill
    )
    return clean_text_columns(filled)


def drop_duplicate_rows(df: DataFrame, likely_key: str | None = None) -> DataFrame:
    """Deduplicate rows across all columns, treating nulls as equal.

    If ``likely_key`` is an integer column, it is eagerly checked for uniqueness first. A unique key
    avoids shuffling the other columns.
    """
    if likely_key in columns_of_type(df, IntegralType) and ids_are_unique(
        df, quoted(likely_key)
    ):
        return df
    return df.distinct()


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``DUPLICATE_COUNT_COLUMN``."""
    return df.groupBy(*map(quoted, df.columns)).agg(
        count("*").alias(DUPLICATE_COUNT_COLUMN)
    )


def observe_duplicate_counts(counted: DataFrame, observation: Observation) -> DataFrame:
    """Observe the ``distinct_rows`` and ``duplicate_rows`` metrics, and drop ``DUPLICATE_COUNT_COLUMN``.

    The metrics are available from ``observation`` once the rows are written.
    """
    metrics = expr("count(*) AS distinct_rows"), expr(
        f"nvl(sum({DUPLICATE_COUNT_COLUMN} - 1), 0) AS duplicate_rows"
    )
    return counted.observe(observation, *metrics).drop(DUPLICATE_COUNT_COLUMN)


def cleanse_table(
    df: DataFrame,
    run_time: datetime,
    skip_fill: Collection[str] = FILL_EXCLUDED_COLUMNS,
    likely_key: str | None = None,
) -> DataFrame:
    """Fill missing values, remove markup, and deduplicate the resulting rows."""
    return drop_duplicate_rows(clean_values(df, run_time, skip_fill), likely_key)


def floats_to_integers(
    df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Truncate floating-point columns toward zero. NaN and values outside the bigint range become null."""
    names = columns_of_type(df, *FLOAT_TYPES) if columns is None else columns
    # The cast alone would clamp exactly 2**63 to the maximum bigint.
    truncate_sql = "CASE WHEN {0} < pow(2, 63) THEN try_cast({0} AS bigint) END"
    return map_columns(df, names, lambda column: expr(truncate_sql.format(column)))


def parse_time_columns(
    df: DataFrame, columns: Collection[str] = TIME_COLUMNS
) -> DataFrame:
    """Parse ``columns`` as timestamps, skipping any that are missing or not strings."""
    names = [name for name in columns_of_type(df, StringType) if name in columns]
    return map_columns(df, names, parse_timestamp)


def normalize_types(df: DataFrame, run_time: datetime) -> DataFrame:
    """Cast floats to integers, parse timestamp strings, and backfill the audit timestamps."""
    return backfill_audit_timestamps(
        parse_time_columns(floats_to_integers(df)), run_time
    )
