"""Test ordered operators against brute-force results, with a key that spans several range partitions."""

import random
import statistics
from datetime import datetime, timedelta

import pytest

from loamstar.operators import ordered
from tests.helpers import (
    LARGE_INPUT_SETTINGS,
    sort_rows,
    largest_task_share,
    collect_sorted_rows,
    settings,
)

KEYS = [1, 1, 1, 1, 1, 0, 2, 3, None]


@pytest.fixture(autouse=True)
def many_stretches(spark):
    with settings(spark, LARGE_INPUT_SETTINGS):
        yield


def test_running_aggregates_match_window_semantics(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), step, rng.choice([None] * 6 + [rng.randrange(-50, 50)]))
        for step in range(200)
    ]
    result = ordered.with_running_aggregates(
        spark.createDataFrame(rows, "k long, step long, v long"),
        ["k"],
        ["step"],
        number=ordered.row_number(),
        total=ordered.sum_preceding("v"),
        peak=ordered.max_preceding("v"),
        following=ordered.lead_order_value("step"),
    )
    expected = []
    for key, step, value in rows:
        preceding = [v for k, s, v in rows if k == key and s < step]
        non_null = [v for v in preceding if v is not None]
        next_step = min((s for k, s, _ in rows if k == key and s > step), default=None)
        expected.append(
            (
                key,
                step,
                value,
                len(preceding) + 1,
                sum(non_null),
                max(non_null, default=None),
                next_step,
            )
        )
    assert len(result.inputFiles()) == 8
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_hot_key_is_distributed_evenly_across_tasks(spark):
    df = spark.range(40_000).selectExpr("1 AS k", "id")
    numbered = ordered.with_running_aggregates(
        df, ["k"], ["id"], number=ordered.row_number()
    ).filter("number = id + 1")
    assert numbered.count() == 40_000
    assert largest_task_share(numbered) < 0.2


def test_as_of_join_picks_latest_state_and_breaks_ties_by_max_value(spark):
    rng = random.Random(2)
    events, states = (
        [
            (row_id, rng.choice(KEYS), rng.choice([None, *range(20)]))
            for row_id in range(count)
        ]
        for count in (300, 25)
    )
    dfs = [
        spark.createDataFrame(rows, "id long, k long, t long")
        for rows in (events, states)
    ]
    joined = ordered.as_of_join(*dfs, ["k"], "t", "id", "state")

    def get_latest_state(key, time):
        candidates = [
            (t, n)
            for n, k, t in states
            if None not in (k, t, time) and k == key and t <= time
        ]
        return max(candidates, default=(None, None))

    assert collect_sorted_rows(joined.select("id", "state.*")) == sort_rows(
        (n, *get_latest_state(k, t)) for n, k, t in events
    )


def test_median_is_exact(spark):
    rng = random.Random(3)
    rows = [(rng.choice(KEYS), float(rng.randrange(60))) for _ in range(301)] + [
        (8, 1.0),
        (8, 2.0),
        (9, None),
    ]
    medians = ordered.exact_median(
        spark.createDataFrame(rows, "k long, v double"), ["k"], "v", "median"
    )
    assert dict(medians.collect()) == {
        key: statistics.median(v for k, v in rows if k == key) for key in {*KEYS, 8}
    }


def test_tied_counts_share_a_rank(spark):
    counts = spark.createDataFrame([(9,), (9,), (4,), (0,), (0,)], "n long")
    assert collect_sorted_rows(ordered.rank_by_count(counts, "n", "rank")) == [
        (0, 4),
        (0, 4),
        (4, 3),
        (9, 1),
        (9, 1),
    ]


def test_session_gap_boundary_is_inclusive(spark):
    start = datetime(2024, 3, 10, 1, 45)
    gap = timedelta(minutes=30)
    next_start = start + 3 * gap + timedelta(microseconds=1)
    events = [
        (1, start),
        (1, start),
        (1, start + gap),
        (1, start + 2 * gap),
        (1, next_start),
        (2, start + gap),
    ]
    sessionized = ordered.sessionize(
        spark.createDataFrame(events, "k long, t timestamp_ntz"), "k", "t", gap
    )
    assert collect_sorted_rows(sessionized.groupBy("k", "session").count()) == [
        (1, start, 4),
        (1, next_start, 1),
        (2, start + gap, 1),
    ]
