"""Queries that run a feed over the available files in a Parquet dump and return its table.

Tables and checkpoints are stored in ``work_dir``, a scratch folder by default. Calling a function again
with the same ``work_dir`` processes only new files. To run a feed continuously,
use ``runner.start``.
"""

from pyspark.sql import DataFrame, SparkSession

from loamstar.incremental.upsert import CurrentTable
from loamstar.plans.inputs import ModelInputs
from loamstar.sources.folders import ParquetFolder, read_source
from loamstar.sources.scratch import scratch_folder
from loamstar.streaming import feeds, runner


def _process_available_data(
    spark: SparkSession, source_dir: str, work_dir: str, feed: runner.Feed, *tables: str
) -> DataFrame:
    input_paths = {
        table: ParquetFolder(spark, source_dir).location(table) for table in tables
    }
    runner.start(spark, feed, input_paths, f"{work_dir}/progress").awaitTermination()
    return feed.read()


def stream_dim_watering_histories(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the watering dimension incrementally instead of reloading it twice a day."""
    work_dir = work_dir or scratch_folder(spark, "feed")
    feed = feeds.WateringDimension(
        spark, work_dir, ModelInputs.from_dump(spark, source_dir)
    )
    return _process_available_data(
        spark, source_dir, work_dir, feed, "watering_histories"
    )


def stream_my_plants_upsert(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert ``user_plants``, keeping the latest version of each record regardless of arrival order."""
    work_dir = work_dir or scratch_folder(spark, "feed")
    return _process_available_data(
        spark, source_dir, work_dir, CurrentTable(spark, work_dir), "user_plants"
    )


def stream_watering_windows(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count waterings per plant category and twelve-hour window, including late arrivals."""
    work_dir = work_dir or scratch_folder(spark, "feed")
    feed = feeds.WateringWindows(
        spark, work_dir, read_source(spark, source_dir, "plants")
    )
    return _process_available_data(
        spark, source_dir, work_dir, feed, "watering_histories"
    )


def stream_watering_rounds(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's waterings into rounds."""
    work_dir = work_dir or scratch_folder(spark, "feed")
    feed = feeds.WateringRounds(spark, work_dir)
    return _process_available_data(
        spark, source_dir, work_dir, feed, "watering_histories"
    )


def stream_early_waterings(
    spark: SparkSession, source_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the waterings in the first two days after each plant was added."""
    work_dir = work_dir or scratch_folder(spark, "feed")
    feed = feeds.EarlyWaterings(spark, work_dir)
    return _process_available_data(
        spark, source_dir, work_dir, feed, "user_plants", "watering_histories"
    )
