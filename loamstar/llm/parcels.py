"""Shuffle large numbers of small records into hash buckets as compressed Arrow batches.

Using one Spark row per word or byte would shuffle several times the size of the corpus. Instead, each
task sorts its records by bucket and emits one row per bucket and buffer, with the serialized records
as its payload (the ``parcel`` column). Spark shuffles only those rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod

from loamstar.llm.arrays import changes, mix64, find_runs
from loamstar.llm.frames import coalesce_batches, map_batches

Batches = Iterable[pa.RecordBatch]
Combiner = Callable[[pa.RecordBatch], pa.RecordBatch]

BUCKET_BYTES = 24 * 2**20
BUFFER_BYTES = 16 * 2**20

# Maximum number of payloads per buffer, so that they stay large. More buckets require more shuffle stages.
FAN_OUT = 1024

_PAYLOAD_SCHEMA = "route int, parcel binary"


def bucket_count(spark: SparkSession, record_bytes: float) -> int:
    """Return a bucket count high enough to use the whole cluster and to fit each bucket in a task's memory."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(record_bytes / BUCKET_BYTES)
    )


def _serialize_batch(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()


def _deserialize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for payload in batch["parcel"]:
            yield from pa.ipc.open_stream(payload.as_py(), options=options)


def _shuffle_stage(
    source: DataFrame,
    mapper: Callable,
    combiner: Combiner,
    num_buckets: int,
    stride: int,
) -> DataFrame:
    """Shuffle each record to a partition in the range of ``stride`` partitions that contains its bucket."""

    def partition_records(records: pa.RecordBatch) -> Sequence:
        routes = (mix64(records["key"].to_numpy()) % np.uint64(num_buckets)).astype(
            np.int32
        ) // stride
        order = np.argsort((routes - routes.min()).astype(np.uint16), kind="stable")
        starts, sizes = find_runs(changes(routes[order]))
        payloads = [
            _serialize_batch(records.take(order[start : start + size]))
            for start, size in zip(starts, sizes)
        ]
        return routes[order[starts]] * stride, payloads

    def build_payloads(batches: Batches) -> Iterator[Sequence]:
        return map(
            partition_records,
            map(combiner, coalesce_batches(mapper(batches), BUFFER_BYTES)),
        )

    range_size = least(lit(stride), num_buckets - col("route"))
    partition_id = (
        col("route") + pmod(F.hash("parcel"), range_size)
        if stride > 1
        else col("route")
    )
    return map_batches(source, build_payloads, _PAYLOAD_SCHEMA).repartitionById(
        num_buckets, partition_id
    )


class Exchange(NamedTuple):
    """Records hash-partitioned by their unsigned 64-bit ``key``, with one bucket per partition."""

    parcels: DataFrame
    combine: Combiner
    buckets: int

    def reduce(
        self, reducer: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Apply ``reducer`` to each complete bucket and return the resulting rows."""
        return map_batches(self.parcels, _make_reducer(self.combine, reducer), schema)

    def then(
        self, reducer: Callable[[pa.RecordBatch], Batches], combiner: Combiner
    ) -> "Exchange":
        """Reduce each complete bucket to new records and shuffle those by their own keys.

        The bucket count is reused, so the total output must be no larger than the input.
        """
        return exchange(
            self.parcels, _make_reducer(self.combine, reducer), combiner, self.buckets
        )


def _make_reducer(
    combiner: Combiner, reducer: Callable[[pa.RecordBatch], Iterable]
) -> Callable[[Batches], Iterator]:
    def reduce_partition(batches: Batches) -> Iterator:
        for bucket in map(
            combiner, coalesce_batches(_deserialize_batches(batches), math.inf)
        ):
            yield from reducer(bucket)

    return reduce_partition


def exchange(
    source: DataFrame,
    mapper: Callable[[Batches], Batches],
    combiner: Combiner,
    num_buckets: int,
) -> Exchange:
    """Apply ``mapper`` to each partition of ``source`` and shuffle the resulting records by key.

    ``combiner`` pre-aggregates a batch of records, and runs before every shuffle stage and on the reduce
    side. If it reduces a key to one record, even a hot key sends only about ``FAN_OUT`` records to its bucket.
    """
    stride = 1
    while stride * FAN_OUT < num_buckets:
        stride *= FAN_OUT
    while stride:
        source = _shuffle_stage(source, mapper, combiner, num_buckets, stride)
        mapper = _deserialize_batches
        stride //= FAN_OUT
    return Exchange(source, combiner, num_buckets)


def add_counts(records: pa.RecordBatch) -> pa.RecordBatch:
    """Combine records by summing ``count``, grouped by all other columns."""
    group_cols = [name for name in records.schema.names if name != "count"]
    totals = (
        pa.table(records)
        .group_by(group_cols, use_threads=False)
        .aggregate([("count", "sum")])
    )
    totals = totals.rename_columns({"count_sum": "count"})
    return pa.record_batch(
        [totals[name].combine_chunks() for name in records.schema.names], records.schema
    )
