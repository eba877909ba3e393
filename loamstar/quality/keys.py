"""Referential integrity and join fan-out checks for the source tables and star schemas."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from loamstar.operators.cleanse import UNKNOWN_KEY
from loamstar.operators.joins import lookup, union_all
from loamstar.plans.dimensions import with_plant_name, with_user_name
from loamstar.plans.facts import ACTIVITY_KEYS, NAME_JOIN_KEYS, activity_columns
from loamstar.plans.inputs import ModelInputs
from loamstar.schemas import FACT_KEYS, PARENT_TABLES
from loamstar.session import create_report_dataframe


class DanglingKeysError(ValueError):
    """Raised when a fact table references keys that are missing from a dimension."""


class _ForeignKey(NamedTuple):
    number: int
    child_table: str
    column_name: str
    parent_table: str


class KeyCoverage(NamedTuple):
    fact_name: str
    key_column: str
    fact_rows: int = 0
    unknown_rows: int = 0
    used_keys: int = 0
    dangling_keys: int = 0
    unused_keys: int = 0


def _key_values(
    read_table: Callable[[str], DataFrame], columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Unpivot the (table, column) pairs into ``number`` (pair index) and ``key``, reading each table once."""

    def unpivot_keys(name: str) -> DataFrame:
        structs = [
            f"({i}L AS number, {column} AS key)"
            for i, (table, column) in enumerate(columns)
            if table == name
        ]
        return read_table(name).selectExpr(f"inline(array({', '.join(structs)}))")

    return union_all(unpivot_keys(name) for name in dict(columns))


def orphan_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and orphaned references for each foreign key in ``tables``."""
    columns = [
        (name, column)
        for name in tables
        for column in tables[name].columns
        if PARENT_TABLES.get(column) in tables
    ]
    key_counts = (
        _key_values(tables.__getitem__, columns)
        .groupBy("number", "key")
        .agg(count("*").alias("rows"))
    )
    key_specs = [
        _ForeignKey(i, name, column, PARENT_TABLES[column])
        for i, (name, column) in enumerate(columns)
    ]
    foreign_keys = create_report_dataframe(
        key_counts.sparkSession, key_specs, _ForeignKey
    )
    parent_keys = union_all(
        tables[name].select(lit(name).alias("parent_table"), col("id").alias("key"))
        for name in sorted({key.parent_table for key in key_specs})
    )
    valid_keys = parent_keys.distinct().withColumn("known", lit(True))
    counts = (
        lookup(
            lookup(key_counts, foreign_keys, "number"),
            valid_keys,
            ["parent_table", "key"],
        )
        .withColumn("orphan", expr("key IS NOT NULL AND known IS NULL"))
        .groupBy("number")
        .agg(
            expr("sum(rows) AS child_rows"),
            expr("sum(rows) FILTER (WHERE key IS NULL) AS null_rows"),
            expr("sum(rows) FILTER (WHERE orphan) AS orphan_rows"),
            expr("count_if(orphan) AS orphan_keys"),
        )
    )
    return lookup(foreign_keys, counts, "number").drop("number").fillna(0)


def check_fact_keys(read_model: Callable[[str], DataFrame]) -> list[KeyCoverage]:
    """Return the dimension coverage of each fact key. Raise ``DanglingKeysError`` if a key has no dimension row."""
    fact_keys = _key_values(read_model, [(key.fact, key.column) for key in FACT_KEYS])
    dimension_keys = _key_values(
        read_model, [(key.dimension, key.column) for key in FACT_KEYS]
    )
    counts = (
        union_all(
            [
                fact_keys.withColumn("in_fact", lit(True)),
                dimension_keys.withColumn("in_fact", lit(False)),
            ]
        )
        .groupBy("number", "key")
        .agg(expr("count_if(in_fact) AS rows"), expr("any(NOT in_fact) AS listed"))
        .withColumn("used", expr(f"rows > 0 AND NOT key <=> {UNKNOWN_KEY}"))
        .groupBy("number")
        .agg(
            expr("sum(rows)"),
            expr(f"sum(if(key = {UNKNOWN_KEY}, rows, 0))"),
            expr("count_if(used)"),
            expr("count_if(used AND NOT listed)"),
            expr("count_if(listed AND NOT used)"),
        )
    )
    metrics = {index: values for index, *values in counts.collect()}
    coverage = [
        KeyCoverage(key.fact, key.column, *metrics.get(i, ()))
        for i, key in enumerate(FACT_KEYS)
    ]
    dangling = [
        f"{row.dangling_keys} in {row.fact_name}.{row.key_column}"
        for row in coverage
        if row.dangling_keys
    ]
    if dangling:
        raise DanglingKeysError(f"keys without a dimension row: {', '.join(dangling)}")
    return coverage


def forecast_activity_fanout(inputs: ModelInputs) -> DataFrame:
    """Compute the activity fact's row count per user name and plant name without building it."""
    count_columns = ["owned_rows", "planting_rows", "watering_rows"]
    count_dfs = []
    for source, column in zip(ACTIVITY_KEYS, count_columns, strict=True):
        # Pre-aggregate by id so that far fewer rows go through the name lookups.
        df = inputs.table(source, *activity_columns(source)).drop("id")
        count_dfs.append(
            with_plant_name(
                df.groupBy(df.columns).agg(count("*").alias(column)), inputs
            )
        )
    enriched_df = with_user_name(union_all(count_dfs), inputs)
    counts = enriched_df.groupBy(*NAME_JOIN_KEYS).agg(
        *[zeroifnull(F.sum(column)).alias(column) for column in count_columns]
    )
    return counts.withColumn(
        "fact_rows",
        expr(" * ".join(f"greatest({column}, 1)" for column in count_columns)),
    )
