"""Tests for table cleansing, type normalization, profiling and the underlying time functions."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import unix_millis, unix_seconds

from loamstar.functions import times
from loamstar.operators import cleanse, profile
from tests.helpers import collect_sorted_rows

RUN_TIME = datetime(2024, 7, 1)

# Falls in the session time zone's DST gap: clocks skipped from 02:00 to 03:00 on this date.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 250000)


def test_missing_values_are_filled_by_type(spark):
    schema = "n long, x double, s string, t timestamp_ntz, flag boolean, last_watered_at timestamp_ntz"
    df = spark.createDataFrame([(None, float("nan"), None, None, None, None)], schema)
    assert collect_sorted_rows(cleanse.cleanse_table(df, RUN_TIME)) == [
        (0, 0.0, "-", RUN_TIME, None, None)
    ]


def test_ltz_timestamps_are_filled_in_utc(spark):
    filled_df = cleanse.fill_timestamps(
        spark.sql("SELECT cast(NULL AS timestamp) AS t"), RUN_TIME
    )
    assert (
        filled_df.select(unix_seconds("t")).first()[0]
        == RUN_TIME.replace(tzinfo=timezone.utc).timestamp()
    )


def test_rows_are_deduplicated_after_stripping_markup(spark):
    df = spark.createDataFrame(
        [(1, "<b>a</b>"), (1, "a"), (2, "a"), (3, ""), (3, "<br>")], "id long, s string"
    )
    assert collect_sorted_rows(cleanse.cleanse_table(df, RUN_TIME)) == [
        (1, "a"),
        (2, "a"),
        (3, ""),
    ]


def test_preserves_other_types_and_special_characters_in_column_names(spark):
    row = (Decimal("1.50"), date(2024, 1, 2), ["<b>"], "<i>x</i>", None)
    df = spark.createDataFrame(
        [row],
        "d decimal(4,2), day date, list array<string>, `a.b` string, `c`` d` double",
    )
    normalized_df = cleanse.normalize_types(
        cleanse.cleanse_table(df, RUN_TIME), RUN_TIME
    )
    assert normalized_df.columns == df.columns
    assert collect_sorted_rows(normalized_df) == [(*row[:3], "x", 0)]
    assert [
        row.column_name for row in profile.null_audit(df).collect() if row.has_missing
    ] == ["c` d"]


def test_floats_are_truncated_toward_zero(spark):
    values = [2.9, -2.9, float("nan"), float("-inf"), 2.0**63, -(2.0**63)]
    df = spark.createDataFrame(
        [(index, v, v) for index, v in enumerate(values)],
        "place int, x double, y double",
    )
    truncated_df = cleanse.floats_to_integers(df, ["x"])
    assert dict(truncated_df.dtypes)["y"] == "double"
    assert [row[1] for row in collect_sorted_rows(truncated_df)] == [
        2,
        -2,
        None,
        None,
        None,
        -(2**63),
    ]


def test_only_audit_timestamps_are_backfilled_after_parsing(spark):
    df = spark.createDataFrame(
        [("junk", "2024-03-10 02:30:00.25", "junk")], cleanse.TIME_COLUMNS
    )
    assert collect_sorted_rows(cleanse.normalize_types(df, RUN_TIME)) == [
        (RUN_TIME, DST_GAP_TIME, None)
    ]


def test_only_complete_and_valid_timestamps_are_parsed(spark):
    invalid_values = [
        "2024-02-30 08:00",
        "2024-03-01 24:00",
        "2024-03-01 10:15:60",
        "0000-01-01 00:00",
        "2024-03-01",
    ]
    invalid_values += [
        "2024-03-01T10:15",
        "2024-03-01 10:15\n",
        " 2024-03-01 10:15",
        "2024-03-01 10:15:30.1234567",
        "0.0",
        "",
    ]
    df = spark.createDataFrame(
        [(value,) for value in [*invalid_values, "9999-12-31 23:59"]], "value string"
    )
    parsed_df = df.select(
        times.parse_timestamp("value").cast("string").alias("parsed")
    ).dropna()
    assert collect_sorted_rows(parsed_df) == [("9999-12-31 23:59:00",)]


def test_time_arithmetic_ignores_session_time_zone(spark):
    timestamp = times.timestamp_ntz_literal(DST_GAP_TIME)
    result_df = spark.range(1).select(
        times.hours_between(
            times.timestamp_ntz_literal(DST_GAP_TIME - timedelta(days=1)), timestamp
        ),
        unix_millis(times.ntz_to_utc_instant(timestamp)),
        times.time_bucket_start(timestamp, timedelta(hours=2)),
        times.time_bucket_start(
            times.timestamp_ntz_literal(datetime(1969, 12, 31, 23, 59, 59, 5)),
            timedelta(hours=12),
        ).cast("string"),
        times.month_start(timestamp),
    )
    assert tuple(result_df.first()) == (
        24.0,
        DST_GAP_TIME.replace(tzinfo=timezone.utc).timestamp() * 1000,
        datetime(2024, 3, 10, 2),
        "1969-12-31 12:00:00",
        date(2024, 3, 1),
    )


def test_duplicate_count_treats_nulls_as_equal_and_distinct_from_nan(spark):
    rows = [(1, None)] * 3 + [(1, float("nan"))] * 2 + [(2, 0.5)]
    assert collect_sorted_rows(
        profile.duplicate_count(spark.createDataFrame(rows, "id long, x double"))
    ) == [(6, 3, 2, 1)]


def test_distinct_id_count_is_exact_across_int64_range(spark):
    ids = [*range(-70, 70), 2**63 - 1, -(2**63), 2**40, 2**40 + 64]
    df = spark.createDataFrame([(value,) for value in [*ids, *ids, None]], "id long")
    assert collect_sorted_rows(profile.count_distinct_ids(df, "ids")) == [(len(ids),)]
