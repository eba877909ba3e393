"""Tests that jobs avoid unnecessary write and shuffle volume. All test data is synthetic."""

import csv
import gzip
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from loamstar.cli import main
from loamstar.operators.cleanse import cleanse_table
from loamstar.plans.inputs import ModelInputs
from loamstar.plans.stars import plan_models
from loamstar.sources.folders import ParquetFolder
from tests.dumps import write_dump
from tests.helpers import final_plan, sort_rows, collect_sorted_rows, settings

RUN_TIME = datetime(2031, 2, 3, 4, 5)


def read_gzipped_rows(path) -> list[dict]:
    rows = []
    for part_file in Path(path).glob("*.csv.gz"):
        with gzip.open(part_file, "rt", newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_parquet_codecs(folder: Path) -> set[str]:
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in folder.rglob("part-*.parquet")
    }


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "threshold, room, broadcasts", [("1", 10_000, 1), ("1", 10, 0), ("-1", 10_000, 0)]
)
def test_watering_histories_are_sorted_by_name_and_plant_names_are_broadcast_only_within_size_limit(
    spark, tmp_path, monkeypatch, threshold, room, broadcasts
):
    monkeypatch.setattr("loamstar.operators.joins.BROADCAST_BYTES", room)
    dump_path = write_dump(
        tmp_path / "dump",
        users=[{"id": 1, "name": "Ada"}],
        plants=[{"id": 0, "name": "Pea"}, {"id": 1, "name": "Bean"}],
        watering_histories=[
            {"id": i, "user_id": 1, "plant_id": i % 2} for i in range(4)
        ],
    )
    storage_spy = Mock(wraps=ParquetFolder(spark, str(tmp_path / "kept")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan_models(spark, ModelInputs.from_dump(spark, dump_path), keep_in=storage_spy)
        written_df = dict(call.args for call in storage_spy.write.call_args_list)[
            "dim_watering_histories"
        ]
        assert final_plan(written_df).count("BroadcastHashJoin") == broadcasts
        actual_order = [
            (row.watering_history_id, row.plant_name) for row in written_df.collect()
        ]
    assert actual_order == [(1, "Bean"), (3, "Bean"), (0, "Pea"), (2, "Pea")]


@pytest.mark.parametrize(
    "ids", [[1, 1, 2], [None, 0], [-(2**63), 2**63 - 1, -(2**63)], [None, None], []]
)
@pytest.mark.parametrize("unfilled", [(), ("the.id",)])
def test_removes_duplicates_when_likely_key_is_not_unique(spark, ids, unfilled):
    df = spark.createDataFrame([(value,) for value in ids], "`the.id` long")
    expected = {(value if unfilled else value or 0,) for value in ids}
    assert collect_sorted_rows(
        cleanse_table(df, RUN_TIME, unfilled, likely_key="the.id")
    ) == sort_rows(expected)


def test_stage_commands_gzip_output_unless_plain_csv_is_requested(spark, tmp_path):
    dump_path = write_dump(tmp_path / "dump", users=[{"id": 1, "name": "Ada"}])
    main(
        ["extract", "--source", dump_path, "--layers", str(tmp_path), "--format", "csv"]
    )
    main(
        [
            "transform",
            "--input",
            str(tmp_path / "staged"),
            "--output",
            str(tmp_path / "output"),
        ]
    )
    assert {path.suffix for path in (tmp_path / "raw").rglob("part-*")} == {".csv"}
    assert {path.suffix for path in (tmp_path / "output").rglob("part-*")} == {".gz"}
    assert [
        row["user_name"]
        for row in read_gzipped_rows(tmp_path / "output" / "dim_users.csv")
    ] == ["Ada"]
