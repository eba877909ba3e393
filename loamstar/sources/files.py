"""Directory listing and JSON metadata helpers for any file system that Spark supports."""

import json
import re
import uuid

from pyspark.sql import SparkSession

_TABLE_NAME_PATTERN = re.compile(r"\w[\w$ .-]*")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def table_path(folder: str, name: str) -> str:
    """Return a table's path in ``folder``. Names can come from a database, so they are checked for path traversal."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} cannot be used as a table name")
    return f"{folder.rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified form of ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.isDirectory(fs_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and folders directly in ``folder``."""
    fs, fs_path = hadoop_path(spark, folder)
    if not fs.exists(fs_path):
        raise FileNotFoundError(folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def read_metadata_file(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file written by ``write_metadata_file``."""
    fs, fs_path = hadoop_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_metadata_file(spark: SparkSession, path: str, metadata: dict) -> None:
    """Create a JSON metadata file atomically by writing a hidden temporary file and renaming it."""
    folder, name = path.rsplit("/", 1)
    fs, fs_path = hadoop_path(spark, path)
    _, temp_path = hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()
    if fs.exists(fs_path) or not fs.rename(temp_path, fs_path):
        raise FileExistsError(f"{path} was written by another process")


def list_metadata_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of the committed metadata files in ``folder``, which need not exist yet."""
    names = list_names(spark, folder) if exists(spark, folder) else []
    return [f"{folder}/{name}" for name in names if name.endswith(".json")]
