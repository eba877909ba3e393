"""Spark session setup and helpers for running concurrent Spark jobs in one application."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar, get_type_hints

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 12

# On-disk bytes per shuffle partition. Rows are several times larger once decoded in memory.
PARTITION_BYTES = 128 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# These settings only affect performance, never results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_TYPES = {str: pa.string(), int: pa.int64()}


def build_session(
    app_name: str = "loamstar", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster size are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shuffle_partitions_configured(spark: SparkSession) -> bool:
    """Return whether the initial shuffle partition count was already set, by the user or for an earlier input."""
    return spark.conf.get(_INITIAL_PARTITIONS, None) is not None


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the initial shuffle partition count so that partitions fit in memory. AQE coalesces small ones."""
    num_partitions = min(input_bytes // PARTITION_BYTES, MAX_SHUFFLE_PARTITIONS)
    if not shuffle_partitions_configured(spark) and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS, num_partitions)


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or Zstandard, which compresses ids and timestamps better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``func`` on the items concurrently, so that small tables don't leave the cluster idle.

    Every item is attempted. The first failure is raised after all of them have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def create_report_dataframe(
    spark: SparkSession, rows: Iterable[tuple], row_type: type[tuple]
) -> DataFrame:
    """Create a DataFrame from job metadata (one named tuple per table, column or task)."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[field_type]
            for name, field_type in get_type_hints(row_type).items()
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in rows], schema)
    )
