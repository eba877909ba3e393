"""Folder-based table storage for the source dump and the raw, staged and output layers.

Each table is stored as ``<name>.csv`` or ``<name>.parquet``, either a single file or a folder of files.
"""

from abc import ABC, abstractmethod
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from loamstar.schemas import AUDIT_COLUMNS, SOURCE_SCHEMAS
from loamstar.session import (
    parquet_codec,
    shuffle_partitions_configured,
    configure_shuffle_partitions,
)
from loamstar.sources import csv, files
from loamstar.sources.scratch import scratch_folder

STAGED_PREFIX = "dim_"

_EXTENSIONS = (".csv", ".parquet")


class Source(Protocol):
    """A source of named tables, such as a folder or a database."""

    spark: SparkSession

    def names(self) -> list[str]: ...

    def read(self, name: str) -> DataFrame: ...


class TableFolder(ABC):
    """Base class for a folder of tables that share one file format."""

    extension: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def names(self) -> list[str]:
        """List the table names, ignoring hidden entries and other file formats."""
        return [
            entry.removesuffix(self.extension)
            for entry in files.list_names(self.spark, self.path)
            if entry.endswith(self.extension) and not entry.startswith((".", "_"))
        ]

    def location(self, name: str) -> str:
        return files.table_path(self.path, name) + self.extension

    def _target(self, name: str) -> str:
        """Return the table's output path, raising if the table exists in another format.

        That copy would become stale and could be read instead of the new data.
        """
        for extension in _EXTENSIONS:
            other_path = files.table_path(self.path, name) + extension
            if extension != self.extension and files.exists(self.spark, other_path):
                raise ValueError(
                    f"{other_path} exists, and a table cannot have two formats"
                )
        return self.location(name)

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table with its schema."""

    @abstractmethod
    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table, preserving its columns even if it is empty."""


class ParquetFolder(TableFolder):
    extension = ".parquet"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._written: dict[str, StructType] = {}

    def read(self, name: str) -> DataFrame:
        # Reuse the schema cached on write to avoid a schema inference job.
        reader = (
            self.spark.read.schema(self._written[name])
            if name in self._written
            else self.spark.read
        )
        return reader.parquet(self.location(name))

    def write(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(
            self._target(name), compression=parquet_codec(self.spark)
        )
        self._written[name] = df.schema


class CsvFolder(TableFolder):
    extension = ".csv"

    def schema(self, name: str) -> StructType:
        """Return the sidecar schema if present. Otherwise use declared column types and infer the rest."""
        sidecar_schema = csv.read_schema_sidecar(self.spark, self.location(name))
        if sidecar_schema is not None:
            return sidecar_schema
        raw_df = self.read_as_text(name)
        declared_schema = SOURCE_SCHEMAS.get(
            name.removeprefix(STAGED_PREFIX), StructType()
        )
        undeclared_df = raw_df.drop(*declared_schema.names)
        inferred_schema = (
            csv.infer_schema(undeclared_df) if undeclared_df.columns else StructType()
        )
        fields_by_name = {
            field.name: field for field in (*declared_schema, *inferred_schema)
        }
        return StructType([fields_by_name[column] for column in raw_df.columns])

    def read(self, name: str) -> DataFrame:
        return csv.read_csv(self.spark, self.location(name), self.schema(name))

    def read_as_text(self, name: str) -> DataFrame:
        return csv.read_csv_as_text(self.spark, self.location(name))

    def write(self, name: str, df: DataFrame) -> None:
        csv.write_csv(df, self._target(name))


class GzipCsvFolder(CsvFolder):
    """A ``CsvFolder`` that writes gzipped files. Both classes read compressed and uncompressed CSV."""

    def write(self, name: str, df: DataFrame) -> None:
        csv.write_csv(df, self._target(name), compression="gzip")


class MixedFolder:
    """A reader for an existing folder that detects the file format of each table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def names(self) -> list[str]:
        return sorted(self._formats())

    def format_of(self, name: str) -> TableFolder:
        formats = self._formats()
        if name not in formats:
            raise LookupError(f"{self.path} has no table {name}")
        return formats[name]

    def read(self, name: str) -> DataFrame:
        return self.format_of(name).read(name)

    def _formats(self) -> dict[str, TableFolder]:
        folders = CsvFolder(self.spark, self.path), ParquetFolder(self.spark, self.path)
        csv_tables, parquet_tables = (
            dict.fromkeys(folder.names(), folder) for folder in folders
        )
        if duplicate_names := csv_tables.keys() & parquet_tables.keys():
            raise ValueError(
                f"{self.path} has two formats of {', '.join(sorted(duplicate_names))}"
            )
        return csv_tables | parquet_tables


def read_leniently(source: Source, name: str) -> DataFrame:
    """Read a table, tolerating malformed audit timestamps in CSV input.

    CSV audit columns are read as strings unless the schema gives them ``TimestampType``.
    """
    if isinstance(source, MixedFolder):
        source = source.format_of(name)
    if not isinstance(source, CsvFolder):
        return source.read(name)
    schema = source.schema(name)
    lenient_fields = [
        (
            StructField(field.name, StringType())
            if field.name in AUDIT_COLUMNS and field.dataType != TimestampType()
            else field
        )
        for field in schema
    ]
    return csv.read_csv(
        source.spark,
        source.location(name),
        StructType(lenient_fields),
        csv.has_string_columns(schema),
    )


def require_distinct_paths(*sources: Source) -> None:
    """Raise if two folders resolve to the same path, so a job cannot overwrite tables it still needs."""
    folders = [
        source for source in sources if isinstance(source, (TableFolder, MixedFolder))
    ]
    if len({files.qualify_path(folder.spark, folder.path) for folder in folders}) < len(
        folders
    ):
        raise ValueError(
            f"these must be different folders: {', '.join(folder.path for folder in folders)}"
        )


def publish(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite a Parquet table in ``output_dir`` (a scratch folder by default) and read it back."""
    folder = ParquetFolder(
        df.sparkSession, output_dir or scratch_folder(df.sparkSession, "output")
    )
    folder.write(name, df)
    return folder.read(name)


def open_dump(spark: SparkSession, path: str) -> ParquetFolder:
    """Open a Parquet dump and set shuffle partitions from its size, unless already configured."""
    if not shuffle_partitions_configured(spark) and files.exists(spark, path):
        configure_shuffle_partitions(spark, files.size_in_bytes(spark, path))
    return ParquetFolder(spark, path)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an application table from a Parquet dump using its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
        open_dump(spark, source_dir).location(name)
    )


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read the named application tables in the given order."""
    return [read_source(spark, source_dir, name) for name in names]


def list_application_tables(source: Source) -> list[str]:
    """List the application's tables in a shared folder or database."""
    return [name for name in source.names() if name in SOURCE_SCHEMAS]


def read_application_tables(
    spark: SparkSession, source_dir: str
) -> dict[str, DataFrame]:
    """Read all application tables in a Parquet dump, keyed by name."""
    names = list_application_tables(ParquetFolder(spark, source_dir))
    return {name: read_source(spark, source_dir, name) for name in names}
