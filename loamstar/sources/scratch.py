"""Intermediate tables, stored in the cluster's shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loamstar.sources.files import hadoop_path

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loamstar-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is no scope.
    """
    path = f"{_shared_folder(spark).rstrip('/')}/loamstar-{label}-{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    scope = _scope.get()
    if scope is None:
        fs.deleteOnExit(fs_path)
    else:
        scope.callback(fs.delete, fs_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they don't accumulate in long runs."""
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield
        finally:
            _scope.reset(token)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    This truncates the lineage, freezes the rows and their order, and gives the optimizer accurate size
    statistics for broadcast decisions. Unlike a checkpoint, the result supports column pruning.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "table"))


def make_rolling_materializer(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for loops that deletes its previous output after each write."""
    folders = []

    def materialize_step(df: DataFrame) -> DataFrame:
        folders.append(scratch_folder(spark, "step"))
        materialized_df = _write_and_reload(df, folders[-1])
        while len(folders) > 1:
            fs, fs_path = hadoop_path(spark, folders.pop(0))
            fs.delete(fs_path, True)
        return materialized_df

    return materialize_step
