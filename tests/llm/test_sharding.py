"""Tests for k-d tree sharding: balanced byte sizes, valid splits and contiguous slot numbers."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from loamstar.llm.sharding import kd_tree_shards, write_shards
from tests.helpers import LARGE_INPUT_SETTINGS, settings

SCHEMA = "doc_id long, x double, y double, bytes long, text string"


def shard(spark, rows, **options):
    colliding_columns = {
        name: lit("extra")
        for name in ("row", "point", "group", "weight", "shard", "slot", "odd.name")
    }
    df = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_columns)
    sharding = kd_tree_shards(df, ["x", "y"], "bytes", "text", **options)
    assert sharding.rows.columns == df.columns
    shards = defaultdict(list)
    for row in sharding.rows.collect():
        shards[row.shard].append(row)
    assert Counter(
        repr(row[:5]) for shard_rows in shards.values() for row in shard_rows
    ) == Counter(map(repr, rows))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return sharding, shards


def test_shards_match_target_size_and_respect_split_boundaries(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, rng.random(), rng.gauss(0, 1000), rng.randint(1, 99), str(n))
        for n in range(3000)
    ]
    total_bytes = sum(row[3] for row in rows)
    with settings(spark, LARGE_INPUT_SETTINGS):
        sharding, shards = shard(spark, rows, target_bytes=total_bytes // 5 + 1)
    assert [sum(row.bytes for row in shards[n]) for n in range(5)] == pytest.approx(
        [total_bytes / 5] * 5, abs=99
    )
    splits = sharding.splits.collect()
    assert {split[:3] for split in splits} == {
        (0, 3, 5),
        (0, 2, 3),
        (0, 1, 2),
        (3, 4, 5),
    }
    for start, middle, end, dimension, median in splits:
        assert all(
            row[dimension] <= median for n in range(start, middle) for row in shards[n]
        )
        assert all(
            row[dimension] >= median for n in range(middle, end) for row in shards[n]
        )
    split_dimensions = {split[:3]: split.dimension for split in splits}
    assert (
        split_dimensions[0, 3, 5],
        split_dimensions[0, 2, 3],
        split_dimensions[3, 4, 5],
    ) == ("x", "y", "y")

    write_shards(sharding.rows, str(tmp_path / "shards"))
    [shard_file] = (tmp_path / "shards" / "shard=4").glob("*.parquet")
    assert pq.ParquetFile(shard_file).read()["slot"].to_pylist() == list(
        range(len(shards[4]))
    )


def test_splits_skewed_group_and_colocates_small_groups(spark):
    skewed_rows = [(n, 1.0, 1.0, 10, "hot") for n in range(1000)]
    paired_rows = [
        (1000 + n, float(n // 2 % 3), 1.0, 10, str(n // 2)) for n in range(1000)
    ]
    edge_case_rows = [
        (None, None, None, None, None),
        (1, float("nan"), float("inf"), 0, ""),
    ]
    edge_case_rows += [(5000, -1.0, 1.0, 10, "twice")] * 2
    _, shards = shard(spark, skewed_rows + paired_rows + edge_case_rows, shards=4)
    assert [len(shards[n]) for n in range(4)] == pytest.approx([501] * 4, abs=4)
    shard_counts = Counter(
        text
        for shard_rows in shards.values()
        for text in {row.text for row in shard_rows}
    )
    assert {text for text, count in shard_counts.items() if count > 1} == {"hot"}


@pytest.mark.parametrize(
    "rows", [[], [(1, 0.0, 0.0, 10**12, "long")]], ids=["no rows", "one huge row"]
)
def test_handles_fewer_rows_than_shards(spark, rows):
    assert len(shard(spark, rows, shards=2)[1]) == len(rows)
