"""Test CSV I/O, table folders, the database reader and scratch folders. All test data is synthetic."""

import csv
import sqlite3
import uuid
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from loamstar.sources import files
from loamstar.sources.folders import CsvFolder
from loamstar.sources.scratch import materialize, scratch_folder, scratch_scope
from tests.dumps import TEXTS
from tests.helpers import sort_rows, collect_sorted_rows

DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 123456)


@pytest.fixture
def folder(spark, tmp_path):
    return CsvFolder(spark, str(tmp_path))


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of a new in-memory Derby database embedded in Spark's JVM, with no log file."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"


def test_csv_round_trips_edge_case_text_in_standard_format(spark, folder):
    values = [*TEXTS, None, '"', "\r", "x" * 100_000]
    rows = [(value, index, DST_GAP_TIME, value) for index, value in enumerate(values)]
    folder.write(
        "notes",
        spark.createDataFrame(
            rows, "first string, id long, at timestamp_ntz, last string"
        ),
    )
    assert collect_sorted_rows(folder.read("notes")) == sort_rows(
        (a or None, n, ts, b or None) for a, n, ts, b in rows
    )

    stdlib_values = {}
    for part_file in Path(folder.location("notes")).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            stdlib_values |= {
                int(row["id"]): row["last"] for row in csv.DictReader(csv_file)
            }
    assert stdlib_values == {index: value or "" for index, value in enumerate(values)}


def test_nested_and_binary_values_are_written_as_text(spark, folder):
    folder.write(
        "odd",
        spark.sql("SELECT array(1, 2) AS list, map('a', 1) AS pairs, X'00FF' AS bytes"),
    )
    assert collect_sorted_rows(folder.read("odd")) == [("[1,2]", '{"a":1}', "00FF")]


def test_empty_table_overwrites_rows_and_keeps_header(spark, folder):
    folder.write("things", spark.range(3))
    folder.write("things", spark.createDataFrame([], "id long, name string"))
    assert folder.read_as_text("things").columns == ["id", "name"]
    assert folder.read("things").dtypes == [("id", "bigint"), ("name", "string")]
    assert folder.read("things").count() == 0


def test_external_csv_uses_declared_types_and_falls_back_to_inference(folder, tmp_path):
    (tmp_path / "dim_users.csv").write_bytes(b"otp,id,score\r\n0123,1,1.5\r\nNA,2,\r\n")
    assert folder.read("dim_users").dtypes == [
        ("otp", "string"),
        ("id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_rows(folder.read("dim_users")) == [
        ("0123", 1, 1.5),
        ("NA", 2, None),
    ]


@pytest.mark.parametrize("name", ["../up", "a/b", "", ".", "*"])
def test_table_name_validation_prevents_path_traversal(spark, folder, name):
    with pytest.raises(ValueError, match="table name"):
        folder.write(name, spark.range(1))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "test")


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = scratch_folder(spark, "test")
        assert files.exists(spark, scoped_dir)
    assert scoped_dir.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert not files.exists(spark, scoped_dir)
    assert outer_df.count() == 3
