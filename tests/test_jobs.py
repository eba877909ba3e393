"""Test how jobs handle failures, reruns and missing input, including through the CLI."""

import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from loamstar.cli import main
from loamstar.quality.keys import check_fact_keys
from loamstar.quality.quarantine import (
    ACCEPTED_TABLE,
    QUARANTINE_TABLE,
    quarantine_waterings,
)
from loamstar.sources.folders import MixedFolder, ParquetFolder, read_sources
from tests.dumps import make_edge_case_tables, write_dump
from tests.helpers import connect, collect_sorted_rows

RUN_TIME = datetime(2031, 2, 3, 4, 5)
RUN_SECONDS = RUN_TIME.replace(tzinfo=timezone.utc).timestamp()


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Path:
    """Run extract, transform and load on a dump that includes admins, and return the root directory."""
    root = tmp_path_factory.mktemp("refreshed")
    # The admin account and password are dummy values.
    admins = [{"id": 1, "name": "<b>Root</b>", "password": "made-up"}] * 2
    write_dump(
        root / "dump", **make_edge_case_tables(seed=11), admins=admins, fertilizers=[]
    )
    run("extract", "--source", root / "dump", "--layers", root, "--run-time", RUN_TIME)
    run(
        "transform",
        "--input",
        root / "staged",
        "--output",
        root / "output",
        "--no-credentials",
    )
    run("load", "--input", root / "output", "--warehouse", root / "warehouse")
    return root


def test_every_watering_is_accepted_or_quarantined(spark, awkward_dump, tmp_path):
    waterings, *parents = read_sources(
        spark, awkward_dump, "watering_histories", "users", "plants"
    )
    target = ParquetFolder(spark, str(tmp_path))
    quarantine_waterings(waterings, *parents, target)
    combined = target.read(ACCEPTED_TABLE).union(
        target.read(QUARANTINE_TABLE).drop("reasons")
    )
    assert collect_sorted_rows(combined) == collect_sorted_rows(waterings.distinct())
    with pytest.raises(ValueError, match="the input has 1 waterings"):
        quarantine_waterings(waterings.withColumn("id", lit(1)), *parents, target)


def test_cli_lists_queries_and_respects_run_time(spark, tmp_path, capsys):
    run("list")
    assert "watering_streaks: Each user's runs" in capsys.readouterr().out
    dump = write_dump(
        tmp_path / "dump",
        watering_histories=[{"id": 1, "user_id": 1, "created_at": RUN_TIME}],
    )
    run(
        "query",
        "watering_streaks",
        "--input",
        dump,
        "--output",
        tmp_path,
        "--run-time",
        RUN_TIME + timedelta(1),
    )
    assert (
        ParquetFolder(spark, str(tmp_path))
        .read("watering_streaks")
        .first()
        .current_days
        == 1
    )


def test_mixed_folder_extracts_all_tables_and_rejects_format_conflicts(spark, tmp_path):
    ParquetFolder(spark, str(tmp_path / "dump")).write("visits", spark.range(2))
    (tmp_path / "dump" / "notes.csv").write_text("id\n1\n")
    run("extract", "--source", tmp_path / "dump", "--layers", tmp_path)
    assert MixedFolder(spark, str(tmp_path / "staged")).names() == [
        "dim_notes",
        "dim_visits",
    ]
    with pytest.raises(ValueError, match="two formats"):
        ParquetFolder(spark, str(tmp_path / "raw")).write("notes", spark.range(1))
    (tmp_path / "dump" / "visits.csv").write_text("id\n1\n")
    with pytest.raises(ValueError, match="two formats of visits"):
        run("extract", "--source", tmp_path / "dump", "--layers", tmp_path)


def test_refreshed_warehouse_reconciles_with_source(refreshed, tmp_path, capsys):
    path_args = (
        "--source",
        refreshed / "dump",
        "--warehouse",
        refreshed / "warehouse",
        "--output",
        tmp_path,
    )
    run("reconcile", *path_args, "--refreshed-at", RUN_TIME, "--no-credentials")
    assert (
        capsys.readouterr().out.count(
            "missing_rows=0, surplus_rows=0, stale_measures=0"
        )
        == 13
    )
