"""Parquet datasets partitioned by day, so that a batch reads and writes only the affected partitions."""

import math
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from loamstar.operators.joins import lookup
from loamstar.sources import files
from loamstar.sources.scratch import materialize, scratch_scope

# ``None`` identifies the partition for rows with a null date.
Days = Collection[date | None]

# Target workload per write task. Opening a partition's file costs about as much as writing many rows.
ROWS_PER_TASK = 2_000_000
DAYS_PER_TASK = 32

_PARTITION_COLUMN = "filed_on"
_UNDATED_PARTITION = "undated"


def collect_partition_dates(df: DataFrame, date_column: str) -> set[date | None]:
    """Collect the distinct partition dates in ``df``. The result size is bounded by the date range."""
    return {day for (day,) in df.select(to_date(date_column)).distinct().collect()}


def folder_of(day: date | None) -> str:
    return f"{_PARTITION_COLUMN}={day or _UNDATED_PARTITION}"


def list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, path)
        if name.startswith(f"{_PARTITION_COLUMN}=")
    ]


def day_partitioned_writer(df: DataFrame, date_column: str) -> DataFrameWriter:
    """Return a writer range-partitioned by day, so small partitions get one file and large ones span many tasks."""
    df, day = materialize(df), to_date(date_column)
    num_rows, num_days = df.agg(count("*"), count_distinct(day)).first()
    num_tasks = max(math.ceil(num_rows / ROWS_PER_TASK + num_days / DAYS_PER_TASK), 1)
    repartitioned_df = df.repartitionByRange(num_tasks, day, xxhash64(*df.columns))
    return repartitioned_df.withColumn(
        _PARTITION_COLUMN, coalesce(day.cast("string"), lit(_UNDATED_PARTITION))
    ).write.partitionBy(_PARTITION_COLUMN)


class DayPartitions:
    """A plain Parquet dataset partitioned by the date of ``date_column``.

    An interrupted write may be partially visible. Callers recover by retrying idempotently: they
    append only ``unseen`` rows, and overwrite a partition only with rows that they can recompute.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.dated_by = date_column
        self._schema_note = f"{self.path}/_schema.json"

    def exists(self) -> bool:
        return files.exists(self.spark, self._schema_note)

    def read(self) -> DataFrame:
        return self._scan([self.path])

    def read_days(self, days: Days) -> DataFrame:
        """Read the partitions for ``days`` without listing the files in other partitions."""
        partitions = set(list_day_partitions(self.spark, self.path)).intersection(
            map(folder_of, days)
        )
        return self._scan(
            [f"{self.path}/{partition}" for partition in sorted(partitions)]
        )

    def unseen(
        self, df: DataFrame, key: str | Sequence[str], days: Days | None = None
    ) -> DataFrame:
        """Return the distinct rows of ``df`` whose key is not yet stored.

        A redelivered row has the same date, so only the partitions for the batch's ``days`` are scanned.
        """
        if not self.exists():
            return df.distinct()
        existing_df = self.read_days(
            collect_partition_dates(df, self.dated_by) if days is None else days
        )
        df = df.distinct()
        # An anti join alone would shuffle all stored keys. The semi join lets Spark broadcast a small batch instead.
        return lookup(df, lookup(existing_df, df, key, "semi"), key, "anti")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``."""
        self._write(df, "overwrite")

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(
            files.read_metadata_file(self.spark, self._schema_note)
        )
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def _write(self, df: DataFrame, mode: str) -> None:
        if not self.exists():
            files.write_metadata_file(
                self.spark, self._schema_note, df.schema.jsonValue()
            )
        with scratch_scope():
            day_partitioned_writer(df, self.dated_by).option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path, mode)
