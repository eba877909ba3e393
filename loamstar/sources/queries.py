"""Queries that show how CSV round trips and warehouse types affect a table."""

from pyspark.sql import DataFrame, SparkSession
from loamstar.sources.folders import CsvFolder, read_source
from loamstar.sources.scratch import scratch_folder


def csv_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``plants`` to CSV and read it back. The only change is that empty strings become null."""
    folder = CsvFolder(spark, output_dir or scratch_folder(spark, "csv"))
    folder.write("plants", read_source(spark, source_dir, "plants"))
    return folder.read("plants")
