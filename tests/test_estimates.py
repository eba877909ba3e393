"""Test that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from loamstar.analytics import queries
from loamstar.quality.queries import approx_column_cardinality
from tests.helpers import connect


@pytest.fixture(params=["large_dump", "awkward_dump", "empty_dump"])
def dump(request):
    return request.getfixturevalue(request.param)


def test_column_cardinality(spark, dump):
    estimates = approx_column_cardinality(spark, dump).collect()
    conn = connect(dump)
    assert len(estimates) == 99
    for table, column, non_null_count, estimate in estimates:
        [(count, distinct_count)] = conn.sql(
            f'SELECT count("{column}"), count(DISTINCT "{column}") FROM {table}'
        ).fetchall()
        assert non_null_count == count
        assert estimate == pytest.approx(distinct_count, rel=0.05, abs=2)
        assert min(count, 1) <= estimate <= count


def test_active_gardeners(spark, dump):
    exact = connect(dump).sql("""
        WITH active AS (
            SELECT DISTINCT created_at::DATE AS d, user_id FROM watering_histories WHERE user_id IS NOT NULL
        )
        SELECT days.d, count(DISTINCT user_id) FILTER (days.d = active.d),
            count(DISTINCT user_id) FILTER (days.d - active.d < 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT d FROM active) days JOIN active ON active.d BETWEEN days.d - 27 AND days.d
        GROUP BY days.d
    """)
    estimates = {
        day: user_counts
        for day, *user_counts in queries.approx_active_gardeners(spark, dump).collect()
    }
    assert estimates == {
        day: pytest.approx(user_counts, rel=0.05, abs=2)
        for day, *user_counts in exact.fetchall()
    }


def test_watering_gap_quantiles(spark, dump):
    exact = connect(dump).sql("""
        WITH gaps AS (
            SELECT plant_id, date_diff('microsecond', lag(created_at) OVER pair, created_at) / 3600000000 AS gap
            FROM (SELECT DISTINCT * FROM watering_histories)
            WHERE user_id IS NOT NULL AND plant_id IS NOT NULL
            WINDOW pair AS (PARTITION BY user_id, plant_id ORDER BY created_at)
        )
        SELECT plant_category_id, list(gap ORDER BY gap)
        FROM gaps LEFT JOIN plants ON id = plant_id WHERE gap IS NOT NULL GROUP BY ALL
    """)
    gaps = dict(exact.fetchall())
    estimates = queries.approx_watering_gap_quantiles(spark, dump).collect()
    assert {row.plant_category_id: row.gaps for row in estimates} == {
        key: len(values) for key, values in gaps.items()
    }
    for category, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, hours in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(gaps[category], hours) + 1
            max_rank = bisect_right(gaps[category], hours)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_hot_keys(spark, dump):
    exact = connect(dump).sql("""
        SELECT 'user_id', user_id, count(*) FROM watering_histories GROUP BY ALL
        UNION ALL SELECT 'plant_id', plant_id, count(*) FROM watering_histories GROUP BY ALL
    """)
    counts = {(column, key): count for column, key, count in exact.fetchall()}
    total_rows = sum(counts.values()) // 2
    hot_keys = queries.approx_hot_keys(spark, dump).collect()
    assert {key for key, count in counts.items() if count >= 0.004 * total_rows} <= {
        row[:2] for row in hot_keys
    }
    for column, key, estimate, table_rows in hot_keys:
        assert table_rows == total_rows
        assert counts[column, key] >= 0.002 * total_rows
        assert abs(estimate - counts[column, key]) <= 0.001 * total_rows
