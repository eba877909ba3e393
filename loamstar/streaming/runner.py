"""Read incoming files as a stream and apply each micro-batch to a feed."""

import re
from collections.abc import Mapping
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loamstar.operators.joins import union_all
from loamstar.schemas import SOURCE_SCHEMAS
from loamstar.sources import files
from loamstar.sources.scratch import scratch_scope

BATCH_BYTES = 64 * 2**30

# By default Spark skips files over a week older than the newest, and moved or restored files keep their old mtime.
_MAX_FILE_AGE = "3650000d"


class Feed(Protocol):
    """A sink that updates stored tables from micro-batches. ``apply`` must be idempotent."""

    def apply(self, *batches: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def read_source_stream(
    spark: SparkSession, path: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, using the source schema of ``table``."""
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file source requires a directory or glob, so convert the file name to a glob.
        path = re.sub(r"(\w)$", r"[\1]", path)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)


def start(
    spark: SparkSession,
    feed: Feed,
    inboxes: Mapping[str, str],
    progress_dir: str,
    every: timedelta | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start a streaming query that applies incoming files to ``feed``.

    ``inboxes`` maps source tables to input paths, in the argument order of ``feed.apply``. ``every`` is the
    trigger interval; without it, the query processes the available files and stops. Restarting with the
    same ``progress_dir`` (the checkpoint location) replays any unfinished batch and resumes from there.
    """
    stream_df = union_all(
        read_source_stream(spark, path, table, batch_bytes).withColumn(
            "_table", lit(table)
        )
        for table, path in inboxes.items()
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table_batches = [
            batch_df.filter(col("_table") == table).select(SOURCE_SCHEMAS[table].names)
            for table in inboxes
        ]
        with scratch_scope():
            feed.apply(*table_batches)

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", progress_dir)
        .trigger(**trigger)
        .start()
    )
