"""Table profiling. Each profile scans its table once and aggregates before shuffling."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, posexplode
from pyspark.sql.types import DataType, StringType

from loamstar.functions.columns import FLOAT_TYPES, quoted
from loamstar.operators.cleanse import DUPLICATE_COUNT_COLUMN, count_row_occurrences
from loamstar.operators.ids import count_ids_by_bucket
from loamstar.operators.joins import union_all
from loamstar.session import run_in_parallel

# 2**14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

Statistic = Callable[[str, DataType], str]


def column_statistics(table: DataFrame, **statistics: Statistic) -> DataFrame:
    """Return one row per column with ``column_name``, a zero-based ``column_number`` and each of ``statistics``.

    A statistic takes a column's quoted name and data type and returns a SQL aggregate expression.
    """
    structs_sql = ", ".join(
        "named_struct({})".format(
            ", ".join(
                f"'{name}', {statistic(quoted(field.name), field.dataType)}"
                for name, statistic in statistics.items()
            )
        )
        for field in table.schema
    )
    return (
        table.agg(expr(f"array({structs_sql})").alias("columns"))
        .select(posexplode("columns"))
        .select(
            get(lit(table.columns), "pos").alias("column_name"),
            col("pos").cast("long").alias("column_number"),
            "col.*",
        )
    )


def describe_tables(
    tables: Mapping[str, DataFrame], describe: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``describe`` to every table and union the results into one plan, with a leading ``table_name`` column."""
    if not tables:
        raise ValueError("there are no tables to describe")

    def describe_table(name: str) -> DataFrame:
        return describe(tables[name]).select(lit(name).alias("table_name"), "*")

    return union_all(
        run_in_parallel(
            next(iter(tables.values())).sparkSession, describe_table, tables
        ).values()
    )


def missing_count_sql(table: DataFrame, include_empty_strings: bool = False) -> str:
    """Build a SQL aggregate that counts nulls, and optionally empty strings, across all columns."""
    predicates = [
        (
            f"nvl({quoted(field.name)}, '') = ''"
            if include_empty_strings and isinstance(field.dataType, StringType)
            else f"{quoted(field.name)} IS NULL"
        )
        for field in table.schema
    ]
    return f"nvl(sum({' + '.join(f'int({predicate})' for predicate in predicates)}), 0)"


def row_count(table: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return table.agg(count("*").alias("row_count"))


def count_distinct_ids(
    table: DataFrame,
    output_col: str,
    group_cols: Sequence[str] = (),
    column: str = "id",
) -> DataFrame:
    """Return an integer column's exact distinct count as ``output_col``, overall or per group with non-null values."""
    return (
        count_ids_by_bucket(table, group_cols, column)
        .groupBy(*group_cols)
        .agg(expr(f"nvl(sum(ids), 0) AS {output_col}"))
    )


def null_audit(table: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""

    def missing_count_expr(column: str, data_type: DataType) -> str:
        value_expr = (
            f"nanvl({column}, NULL)" if isinstance(data_type, FLOAT_TYPES) else column
        )
        return f"count(*) - count({value_expr})"

    return column_statistics(table, missing_count=missing_count_expr).selectExpr(
        "column_name", "missing_count", "missing_count > 0 AS has_missing"
    )


def profile_table(table: DataFrame) -> DataFrame:
    """Return each column's position, data type, total row count and non-null count."""
    return column_statistics(
        table,
        data_type=lambda _, data_type: repr(data_type.simpleString()),
        row_count=lambda *_: "count(*)",
        non_null_count=lambda column, _: f"count({column})",
    )


def duplicate_count(table: DataFrame, key: str = "id") -> DataFrame:
    """Return one row counting exact duplicates and the keys that would still conflict after deduplication."""
    counts_by_key = (
        count_row_occurrences(table)
        .groupBy(key)
        .agg(F.sum(DUPLICATE_COUNT_COLUMN).alias("rows"), count("*").alias("versions"))
    )
    return counts_by_key.selectExpr(
        "nvl(sum(rows), 0) AS row_count",
        "nvl(sum(rows - versions), 0) AS duplicate_rows",
        "count(*) AS distinct_ids",
        "count_if(versions > 1) AS conflicting_ids",
    )


def estimate_cardinality(table: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def distinct_estimate_expr(column: str, _: DataType) -> str:
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        hash_expr = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"least(hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS})), count({column}))"

    return column_statistics(
        table,
        non_null_count=lambda column, _: f"count({column})",
        distinct_estimate=distinct_estimate_expr,
    ).drop("column_number")
