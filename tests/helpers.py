"""Test helpers for comparing DataFrames and inspecting query plans."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from loamstar.plain_sql import build_statement

# Disable automatic broadcast joins and partition coalescing to simulate large inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order that ignores floating-point noise."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row],
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def connect(dump_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the dump's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(dump_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "instant" if getattr(data_type, "tz", None) else str(data_type)


def _schema_and_rows(table: pa.Table) -> tuple[list, list[tuple]]:
    columns = [
        c.cast(pa.int64()) if _normalize_type(c.type) == "instant" else c
        for c in table.columns
    ]
    return [(f.name, _normalize_type(f.type)) for f in table.schema], sort_rows(
        zip(*[c.to_pylist() for c in columns])
    )


def assert_same_as_sql(result: DataFrame, query: Callable, dump_dir: str) -> None:
    """Assert that ``result`` matches the schema and rows of the query's reference SQL run on ``dump_dir``."""
    schema, rows = _schema_and_rows(result.toArrow())
    expected_schema, expected_rows = _schema_and_rows(
        pa.table(connect(dump_dir).sql(build_statement(query)))
    )
    assert schema == expected_schema
    assert len(rows) == len(expected_rows)
    for row, expected in zip(rows, expected_rows):
        if row != expected:
            assert list(row) == [
                pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v
                for v in expected
            ]
