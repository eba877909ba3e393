"""Test persisted tables and the incremental tables built on them."""

import itertools
import random
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from loamstar.incremental.catalogue_fact import CatalogueFact
from loamstar.incremental.rollups import DailyWaterings
from loamstar.incremental.upsert import CurrentTable
from loamstar.operators.versions import build_change_feed
from loamstar.plans.facts import CATALOGUE_KEYS
from loamstar.sources.days import DayPartitions
from tests.helpers import sort_rows, collect_sorted_rows

MAY_1 = datetime(2024, 5, 1)
MAY_2 = datetime(2024, 5, 2)
JUNE_1 = datetime(2024, 6, 1)
VERSIONS_SCHEMA = (
    "id long, created_at timestamp_ntz, updated_at timestamp_ntz, note string"
)
WATERINGS_SCHEMA = "id long, user_id long, plant_id long, created_at timestamp_ntz"


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    table = DayPartitions(spark, str(tmp_path), "at")
    schema = "id long, at timestamp_ntz"
    rows = [(1, MAY_1), (2, MAY_2), (3, JUNE_1), (4, None)]
    table.append(spark.createDataFrame(rows, schema))
    june_files = table.read_days([JUNE_1.date()]).inputFiles()
    table.replace_days(spark.createDataFrame([(5, MAY_1)], schema))
    assert collect_sorted_rows(table.read()) == [*rows[1:], (5, MAY_1)]
    assert (
        len(june_files) == 1
        and table.read_days([JUNE_1.date()]).inputFiles() == june_files
    )
    assert collect_sorted_rows(
        table.unseen(spark.createDataFrame(rows * 2, schema), "id")
    ) == [rows[0]]


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("loamstar.sources.days.ROWS_PER_TASK", 1300)
    table = DayPartitions(spark, str(tmp_path), "at")
    table.append(
        spark.range(10_000).selectExpr(
            "id", "if(id = 0, DATE '2024-06-01', DATE '2024-05-01') AS at"
        )
    )
    assert [
        len(table.read_days([day.date()]).inputFiles()) for day in (MAY_1, JUNE_1)
    ] == [8, 1]


def test_upsert_keeps_latest_version_across_partitions(spark, tmp_path):
    target = CurrentTable(spark, str(tmp_path))
    first_batch = [
        (1, MAY_1, MAY_1, "a"),
        (2, None, JUNE_1, "b"),
        (3, MAY_2, None, "c"),
    ]
    second_batch = [
        (1, JUNE_1, MAY_2, None),
        (2, MAY_1, MAY_1, "stale"),
        (4, None, None, "d"),
    ]
    target.apply(spark.createDataFrame(first_batch, VERSIONS_SCHEMA))
    changes = spark.createDataFrame(second_batch, VERSIONS_SCHEMA)
    merged = collect_sorted_rows(target.apply_and_report(changes))
    assert merged == [
        (1, JUNE_1, MAY_2, None, "updated"),
        (2, None, JUNE_1, "b", "updated"),
        (3, MAY_2, None, "c", "kept"),
        (4, None, None, "d", "inserted"),
    ]
    target.apply(changes)
    assert collect_sorted_rows(target.read()) == [row[:-1] for row in merged]


def test_change_feed_reports_change_type_and_changed_columns(spark):
    old = spark.createDataFrame(
        [(1, None, MAY_1, "a"), (2, None, None, None), (3, None, MAY_1, None)],
        VERSIONS_SCHEMA,
    )
    new = spark.createDataFrame(
        [(2, None, None, None), (3, None, MAY_2, ""), (4, None, None, None)],
        VERSIONS_SCHEMA,
    )
    assert collect_sorted_rows(build_change_feed(old, new)) == [
        (1, "delete", [], MAY_1, None),
        (3, "update", ["updated_at", "note"], MAY_1, MAY_2),
        (4, "insert", [], None, None),
    ]


def test_late_waterings_rewrite_only_affected_partitions(spark, tmp_path):
    rollup = DailyWaterings(spark, str(tmp_path))
    rollup.apply(
        spark.createDataFrame(
            [(1, 7, 1, MAY_1), (2, 7, None, MAY_2), (3, 7, 1, None)], WATERINGS_SCHEMA
        ),
        1,
    )
    unaffected_files = rollup.summary.read_days([MAY_2.date()]).inputFiles()
    late_batch = spark.createDataFrame(
        [(1, 7, 1, MAY_1), (4, 7, 1, MAY_1), (5, None, 1, MAY_1)], WATERINGS_SCHEMA
    )
    for _ in range(2):
        rollup.apply(late_batch, 2)
        assert collect_sorted_rows(rollup.read()) == [
            (date(2024, 5, 1), 1, 3, 1, 2),
            (date(2024, 5, 2), None, 1, 1, 1),
        ]
    assert rollup.summary.read_days([MAY_2.date()]).inputFiles() == unaffected_files


def test_incremental_catalogue_fact_matches_full_rebuild(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    children = {
        name: [(n, rng.choice([1, 2, 3, 9, None])) for n in range(24)]
        for name in CATALOGUE_KEYS
    }

    def make_batch(plants, start, end):
        schema = "id long, plant_id long"
        tables = {
            name: spark.createDataFrame(rows[start:end], schema)
            for name, rows in children.items()
        }
        return tables | {
            "plants": spark.createDataFrame([(plant,) for plant in plants], "id long")
        }

    def build_expected_rows(plants, end):
        return {
            (plant, *ids)
            for plant in plants
            for ids in itertools.product(
                *[
                    [n for n, p in rows[:end] if p == plant]
                    for rows in children.values()
                ]
            )
        }

    fact = CatalogueFact(spark, str(tmp_path))
    fact.apply(make_batch([1, 2], 0, 14), 1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fact.combinations, "append", Mock(side_effect=OSError))
        fact.apply(make_batch([3], 10, 20), 2)
    for _ in range(2):
        fact.apply(make_batch([], 20, 24), 3)
    with pytest.raises(ValueError, match="delivery 2 has new rows"):
        fact.apply(make_batch([9], 0, 0), 2)

    initial_rows = build_expected_rows([1, 2], 14)
    all_rows = build_expected_rows([1, 2, 3], 24)
    assert initial_rows and collect_sorted_rows(fact.read()) == sort_rows(
        (*row, 3, row not in initial_rows) for row in all_rows
    )
