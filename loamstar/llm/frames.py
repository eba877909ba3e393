"""What the operators share on Spark's side: document identity, bounded batches and stored steps."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from loamstar.llm.arrays import batch_slices
from loamstar.sources.scratch import scratch_folder, scratch_scope

# Input is handed to numpy in batches of this size, whose working arrays stay near the processor's cache.
BATCH_BYTES = 2**19

DOC_KEY_COLUMNS = ["doc", "version"]

_TRANSFER_BYTES = 2**21
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": _TRANSFER_BYTES,
    # A scan decodes this many texts into one array, however long they are. Spark's 4,096 suit narrow rows.
    "spark.sql.parquet.columnarReaderBatchSize": 128,
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_batch_sizes(spark: SparkSession) -> None:
    """Read and send Python little at a time, unless the session names its own sizes. Results never depend on them."""
    for setting, size in _BATCH_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, size)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark free each step's shuffle files once its result is written, not at some later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


@contextmanager
def returning_memory() -> Iterator[None]:
    """In a task, allocate from the system. Arrow's own pool would keep the peak for as long as the worker lives."""
    usual = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(usual)
        for pool in (usual, pa.system_memory_pool()):
            pool.release_unused()


def identity() -> list[Column]:
    """``doc`` and ``version``, which tell documents apart and order them even if ids are null or repeat."""
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc"),
        F.hash("text").alias("version"),
    ]


def text_bytes() -> Column:
    """The text as UTF-8, with null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def total_bytes(docs: DataFrame) -> int:
    """The size of all texts."""
    limit_batch_sizes(docs.sparkSession)
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def unique_column_name(table: DataFrame, name: str) -> str:
    """A name for a working column that the table doesn't use."""
    taken = {column.lower() for column in table.columns}
    while name in taken:
        name += "_"
    return name


def join_doc_attributes(docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the columns of ``facts``, which has at most one row per ``identity``. Other documents get nulls."""
    own = unique_column_name(docs, "identity")
    other = unique_column_name(docs, "facts")
    joined = docs.withColumn(own, struct(*identity())).join(
        facts.select(struct("*").alias(other)),
        [col(own)[key] == col(other)[key] for key in DOC_KEY_COLUMNS],
        "left",
    )
    added = {
        name: col(other)[name] for name in facts.columns if name not in DOC_KEY_COLUMNS
    }
    return joined.withColumns(added).drop(own, other)


def stored(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``build`` returns to the shared scratch folder, and remove the tables it made on the way."""
    path = f"{scratch_folder(spark, 'table')}/rows"
    with scratch_scope(), _eager_shuffle_cleanup(spark):
        table = build()
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Join small batches until they hold ``size`` bytes."""
    waiting, held = [], 0

    def drain() -> pa.RecordBatch:
        joined = pa.concat_batches(waiting)
        waiting.clear()
        return joined

    for batch in filter(len, batches):
        held = batch.nbytes + (held if waiting else 0)
        waiting.append(batch)
        if held >= size:
            yield drain()
    if waiting:
        yield drain()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, to about ``BATCH_BYTES`` of a column of strings."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in batch_slices(sizes, BATCH_BYTES))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))


def to_record_batch(
    values: Sequence[np.ndarray | pa.Array | list], schema: pa.Schema
) -> pa.RecordBatch:
    """A batch of these columns, in the schema's order and cast to its types."""
    typed = [
        pa.array(v, field.type) if isinstance(v, list) else pa.array(v)
        for v, field in zip(values, schema)
    ]
    return pa.record_batch(
        [column.cast(field.type) for column, field in zip(typed, schema)], schema
    )


def _split_for_transfer(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The JVM takes in each result whole, outside its heap."""
    rows = max(len(batch) * _TRANSFER_BYTES // (batch.nbytes + 1), 1)
    return (batch[first : first + rows] for first in range(0, len(batch), rows))


def map_batches(
    table: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields lists of columns."""
    limit_batch_sizes(table.sparkSession)
    target = arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for values in work(batches):
                yield from _split_for_transfer(to_record_batch(values, target))

    task.__name__ = work.__name__
    return table.mapInArrow(task, schema)


def with_computed_columns(
    table: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: str,
    block_bytes: int = 0,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` makes from Arrow arrays of the ``inputs``.

    Only the inputs travel to Python. The first is a string and decides the size of a call, which is
    about ``BATCH_BYTES``, or ``block_bytes`` if that is more.
    """
    limit_batch_sizes(table.sparkSession)
    target = arrow_schema(schema)

    def task(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = split_batches(map(pa.RecordBatch.from_struct_array, rows), "input0")
        with returning_memory():
            for batch in coalesce_batches(batches, block_bytes):
                parts = _split_for_transfer(
                    to_record_batch(compute(*batch.columns), target)
                )
                yield from (part.to_struct_array() for part in parts)

    task.__name__ = compute.__name__
    # The optimizer would run a deterministic function once more for every filter on its result.
    function = arrow_udf(task, schema).asNondeterministic()
    name = unique_column_name(table, "computed")
    arguments = struct(
        *[column.alias(f"input{number}") for number, column in enumerate(inputs)]
    )
    computed = table.withColumn(name, function(arguments))
    return computed.withColumns(
        {field: col(name)[field] for field in target.names}
    ).drop(name)
