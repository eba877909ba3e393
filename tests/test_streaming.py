"""The feeds give their batch result whatever the arrival order, batch sizes, failures and restarts."""

import os
import re
import time
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from loamstar.incremental.upsert import CurrentTable
from loamstar.streaming import queries, runner
from loamstar.streaming.feeds import WateringRounds
from tests.dumps import write_table
from tests.helpers import collect_sorted_rows

STREAMED_TABLES = ("user_plants", "watering_histories")

# Each query, with the number of tables that a batch writes.
WRITE_COUNTS = {
    queries.stream_dim_watering_histories: 1,
    queries.stream_my_plants_upsert: 1,
    queries.stream_watering_windows: 2,
    queries.stream_watering_rounds: 2,
    queries.stream_early_waterings: 3,
}


@pytest.mark.parametrize(
    "query",
    [q for q in WRITE_COUNTS if "watering" in q.__name__],
    ids=lambda query: query.__name__,
)
def test_a_small_batch_neither_reads_nor_rewrites_other_days(
    spark, query, tmp_path, monkeypatch
):
    rows = [
        {"id": n, "user_id": 1, "plant_id": 1, "created_at": datetime(2024, 5, n, 12)}
        for n in (5, 15, 25)
    ]
    for name in ("users", "plants", *STREAMED_TABLES):
        write_table(tmp_path / "in" / f"{name}.parquet" / "0.parquet", name, rows)
    places = str(tmp_path / "in"), str(tmp_path / "work")
    query(spark, *places)
    before = set((tmp_path / "work").rglob("*.parquet"))

    scanned = []
    scan = DataFrameReader.parquet
    start = runner.start

    def noting_files(reader, *paths):
        scanned.extend((table := scan(reader, *paths)).inputFiles())
        return table

    def watched_start(*args):
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameReader, "parquet", noting_files)
            (running := start(*args)).awaitTermination()
        return running

    monkeypatch.setattr(runner, "start", watched_start)
    write_table(
        tmp_path / "in" / "watering_histories.parquet" / "1.parquet",
        STREAMED_TABLES[1],
        [rows[1] | {"id": 99}],
    )
    query(spark, *places)
    changed = before ^ set((tmp_path / "work").rglob("*.parquet"))
    for touched in (scanned, changed):
        assert set(re.findall(r"filed_on=([\d-]+)", str(touched))) == {"2024-05-15"}


def test_a_late_watering_unites_rounds_that_span_days(spark, tmp_path):
    start = datetime(2024, 5, 30, 22)
    pause = timedelta(minutes=30)
    waterings = [(n, 1, n % 7, start + n * pause) for n in range(300)]
    apart = (999, 1, 1, start - timedelta(hours=1))
    columns = "id long, user_id long, plant_id long, created_at timestamp_ntz"
    feed = WateringRounds(spark, str(tmp_path))
    feed.apply(
        spark.createDataFrame([apart, *waterings[:150], *waterings[151:]], columns)
    )
    assert feed.read().count() == 3
    feed.apply(spark.createDataFrame([waterings[150]], columns))
    assert collect_sorted_rows(feed.read()) == [
        (1, apart[3], apart[3], 1, 1),
        (1, start, start + 299 * pause, 300, 7),
    ]


def test_empty_batches_and_placeholder_times_do_not_stop_the_rounds(spark, tmp_path):
    feed = WateringRounds(spark, str(tmp_path))
    ends = spark.range(2).selectExpr(
        "id",
        "1L AS user_id",
        "1L AS plant_id",
        "cast(if(id = 0, '0001', '9999-12-31 23:59') AS timestamp_ntz)",
    )
    for batch in (ends.limit(0), ends.limit(0), ends):
        feed.apply(batch.toDF("id", "user_id", "plant_id", "created_at"))
    assert collect_sorted_rows(feed.read().selectExpr("year(first_at)")) == [
        (1,),
        (9999,),
    ]


def test_a_running_feed_takes_files_in_batches_of_the_given_size(spark, tmp_path):
    for number in range(2):
        write_table(
            tmp_path / "in" / f"{number}.parquet", "user_plants", [{"id": number}]
        )
    feed = Mock(wraps=CurrentTable(spark, str(tmp_path / "table")))
    inboxes = {"user_plants": str(tmp_path / "in")}
    running = runner.start(
        spark,
        feed,
        inboxes,
        str(tmp_path / "progress"),
        timedelta(seconds=0.1),
        batch_bytes=1,
    )
    try:
        running.processAllAvailable()
    finally:
        running.stop()
    assert feed.apply.call_count == 2
    assert collect_sorted_rows(feed.read().select("id")) == [(0,), (1,)]
