"""Test reports and audits on synthetic data against hand-computed results for boundaries, nulls and ties."""

from datetime import date, datetime, timedelta

import pytest

from loamstar.cli import discover_queries
from tests.dumps import write_dump
from tests.helpers import sort_rows, collect_sorted_rows

TICK = timedelta(microseconds=1)
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
ACTIVITY_COLUMNS = "id user_id plant_id created_at"


def at(month_day_time):
    return datetime.fromisoformat(f"2024-{month_day_time}")


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        discover_queries()[name](spark, write_dump(tmp_path, **tables))
    )


def test_overdue_plants(report):
    schedules = [
        (1, 1, 1, "month"),
        (2, 1, 2, " Day"),
        (3, 1, 0, "day"),
        (4, 1, 1, "year"),
    ]
    user_plants = [(user_id, user_id, 1, at("06-01")) for user_id in (1, 2)]
    user_plants += [
        (3, 3, 1, at("06-30")),
        (3, 3, 1, at("06-29")),
        (4, 4, 1, None),
        (5, 1, 2, at("01-01")),
    ]
    waterings = [
        (1, 1, 1, at("06-30 12:00")),
        (2, 2, 1, at("06-30 11:30")),
        (3, 2, 1, at("06-02")),
        (4, 3, 1, None),
    ]
    assert report(
        "overdue_plants",
        plant_reminders=table("id plant_id watering_frequency each", *schedules),
        user_plants=table(ACTIVITY_COLUMNS, *user_plants),
        watering_histories=table(ACTIVITY_COLUMNS, *waterings),
    ) == [
        (2, 1, at("06-30 11:30"), False, 12.0, 12.5),
        (3, 1, at("06-29"), True, 12.0, 48.0),
    ]


def test_monthly_water_use(report):
    amounts = [
        (1, 1, 9, "l"),
        (2, 1, 250, " ML"),
        (3, 1, 0, "l"),
        (4, 1, 5, "cups"),
        (5, 2, 2, "Litre"),
    ]
    waterings = [
        (1, 7, 1, at("06-01") - TICK),
        (2, 7, 1, at("06-01")),
        (3, 7, 2, at("06-02")),
        (3, 7, 2, at("06-02")),
    ]
    waterings += [(4, 8, None, at("06-02")), (5, None, 1, at("06-02")), (6, 7, 1, None)]
    assert report(
        "monthly_water_use",
        plant_reminders=table("id plant_id watering_amount unit", *amounts),
        watering_histories=table(ACTIVITY_COLUMNS, *waterings),
    ) == [(7, MAY, 1, 1, 0.25), (7, JUNE, 2, 2, 2.25), (8, JUNE, 1, 0, 0.0)]


def test_alarm_follow_through(report):
    alarms = [
        *[(1, 7, 1, at("06-28 08:00"), "08:00", 1, "day")] * 2,
        (2, 7, 1, at("06-22 08:00") + TICK, "08:00", 1, " Weekly"),
        (3, 7, 1, at("06-01") + TICK, "00:00", 1, "m"),
        (4, 7, 1, at("06-01"), "8:00", 1, "day"),
        (5, 7, 1, at("06-01"), "08:00", 0, "day"),
        (6, 7, 1, None, "08:00", 1, "day"),
    ]
    watering_times = [
        at("06-28 08:00"),
        at("06-28 09:00"),
        at("06-29 10:00") - TICK,
        at("06-30 10:00"),
        None,
    ]
    assert report(
        "alarm_follow_through",
        customize_watering_reminders=table(
            f"{ACTIVITY_COLUMNS} time recurring type", *alarms
        ),
        watering_histories=table(
            ACTIVITY_COLUMNS,
            *[(n, 7, 1, time) for n, time in enumerate(watering_times)],
        ),
    ) == [(1, 7, 1, 1, 3, 2), (2, 7, 1, 7, 1, 1), (3, 7, 1, 30, 0, 0)]


def test_activation_funnel(report):
    user_plants = [
        (1, 1, 1, at("05-08")),
        (2, 2, 1, at("05-08") + TICK),
        (3, 3, None, at("05-01")),
        (4, 4, 1, at("05-02")),
    ]
    waterings = [
        (1, 1, 1, at("05-15")),
        (2, 2, 1, at("05-09")),
        (3, 3, None, at("05-02")),
    ]
    waterings += [
        (4, 4, 1, at("05-02") - TICK),
        (5, 4, 2, at("05-03")),
        (6, 1, 1, at("05-15")),
    ]
    assert report(
        "activation_funnel",
        users=table(
            "id created_at",
            *[(n, at("05-01")) for n in (1, 2, 3, 4)],
            (5, None),
            (6, at("06-01")),
        ),
        user_plants=table(ACTIVITY_COLUMNS, *user_plants),
        watering_histories=table(ACTIVITY_COLUMNS, *waterings),
    ) == [(MAY, 4, 3, 1), (JUNE, 1, 0, 0)]


def test_signup_cohort_retention(report):
    waterings = [
        (1, 1, 1, at("05-01")),
        (2, 1, 1, at("06-01") - TICK),
        (3, 1, 1, at("06-01")),
        (4, 2, 1, at("06-30")),
    ]
    waterings += [
        (5, 3, 1, at("04-30")),
        (6, 3, 1, None),
        (7, 5, 1, at("06-01")),
        (8, 9, 1, at("06-01")),
    ]
    assert report(
        "signup_cohort_retention",
        users=table(
            "id created_at", *[(n, at("05-20")) for n in (1, 2, 3, 4)], (5, None)
        ),
        watering_histories=table(ACTIVITY_COLUMNS, *waterings),
    ) == [(MAY, 0, 1, 4, 0.25), (MAY, 1, 2, 4, 0.5)]


def test_watering_cube(report):
    waterings = [(1, 7, 1, at("06-01") - TICK)] * 2 + [
        (2, 7, 1, at("05-01 23:00")),
        (3, None, 9, None),
    ]
    group_keys = [
        (0, 4, MAY, 23),
        (1, 4, MAY, None),
        (2, 4, None, 23),
        (3, 4, None, None),
    ]
    group_keys += [(4, None, MAY, 23), (5, None, MAY, None), (6, None, None, 23)]
    null_key_rows = [(grouping_id, None, None, None, 1, 0) for grouping_id in range(7)]
    assert report(
        "watering_cube",
        plants=table("id plant_category_id", (1, 4)),
        watering_histories=table(ACTIVITY_COLUMNS, *waterings),
    ) == sort_rows(
        [
            *[(*key, 2, 1) for key in group_keys],
            *null_key_rows,
            (7, None, None, None, 3, 1),
        ]
    )


def test_weather_advice(report):
    reminders = [(1, 5, " Sun ,,Sun", "Pour,x, ")] * 2 + [
        (2, None, "Fog", "a,b"),
        (3, 5, "Hail", None),
        (4, 5, None, "a"),
    ]
    assert report(
        "weather_advice",
        plant_reminders=table(
            "id plant_id weather_condition condition_description", *reminders
        ),
    ) == [
        (1, 5, 1, "Sun", "Pour", True),
        (1, 5, 3, "Sun", None, True),
        (2, None, 1, "Fog", "a", False),
        (3, 5, 1, "Hail", None, False),
    ]


def test_catalog_completeness(report):
    steps = [
        (1, 1, 2),
        (2, 1, 1),
        (2, 1, 1),
        (3, 2, 1),
        (4, 2, 1),
        (5, 3, 1),
        (6, 3, None),
        (7, 4, 2),
        (8, 9, 1),
    ]
    assert report(
        "catalog_completeness",
        plants=table("id", *zip(range(1, 6))),
        plant_instructions=table("id plant_id step_number", *steps),
        plant_reminders=table("id plant_id", (1, 1), (2, 2), (3, None)),
        plant_faqs=table(
            "id plant_id answer", (1, 1, "old"), (1, 1, "new"), (2, 2, None)
        ),
        plant_characteristics=table("id plant_id", (1, 1)),
    ) == [
        (1, 1, 1, 2, 1, True, True),
        (2, 1, 1, 2, 0, False, False),
        (3, 0, 0, 2, 0, False, False),
        (4, 0, 0, 1, 0, False, False),
        (5, 0, 0, 0, 0, False, False),
    ]


def test_plant_care_sheets(report):
    steps = [
        (1, 1, None, "last"),
        (3, 1, 2, "<b>Feed</b>"),
        (2, 1, 2, None),
        (4, 1, 1, "Sow"),
        (4, 1, 1, "Sow"),
    ]
    questions = [
        (2, 1, "a"),
        (1, 1, "why"),
        (1, 1, "&lt;i&gt;why"),
        (1, 1, "Why"),
        (3, None, "lost"),
    ]
    assert report(
        "plant_care_sheets",
        plants=table("id name", (1, "bird's NEST - Fern"), (2, None)),
        plant_instructions=table("id plant_id step_number step_title", *steps),
        plant_faqs=table("id plant_id question", *questions),
        plant_reminders=table("id plant_id", (10, 1), (9, 1), (9, 1)),
    ) == [
        (1, "Bird'S Nest", ["Sow", "-", "Feed", "last"], ["Why", "why", "a"], [9, 10]),
        (2, "", [], [], []),
    ]


def test_cleansing_impact(report):
    names = [None, "", " plain ", "<br>", "&lt;b&gt;🌱", "a<b\n>"]
    impact = {
        row[:2]: row[2:]
        for row in report("cleansing_impact", users=table("id name", *enumerate(names)))
    }
    assert impact["users", "name"] == (1, 1, 2, 1, 1, 4 + 9)
    assert impact["users", "email"] == (6, 0, 0, 0, 0, 0)
    assert impact["user_plants", "last_watered_at"] == (0, 0, 0, 0, 0, 0)


def test_orphan_key_audit(report):
    alarms = table("id my_plant_id", (1, 5), (2, None), (3, 8), (3, 8), (4, 9))
    rows = report(
        "orphan_key_audit",
        user_plants=table("id", (5,), (5,)),
        customize_watering_reminders=alarms,
    )
    audit = {row[:2]: row[2:] for row in rows}
    assert len(audit) == 14
    assert audit["customize_watering_reminders", "my_plant_id"] == (
        "user_plants",
        5,
        1,
        3,
        2,
    )
    assert audit["plant_faqs", "plant_id"] == ("plants", 0, 0, 0, 0)


def test_dashboard_extracts(report):
    versions = [
        (1, 1, None, None),
        (1, 2, at("05-31 23:59"), at("06-01")),
        (3, 1, None, None),
    ]
    versions += [(2, 1, at("06-01"), at("06-02")), (2, 2, at("06-01"), at("06-02"))]
    rows = report(
        "dashboard_extracts",
        plants=table("id name", (1, "old"), (2, "new")),
        user_plants=table("id plant_id created_at updated_at", *versions),
        user_plant_histories=table("id plant_name", *[(n, str(n)) for n in range(40)]),
    )
    charts = {
        name: {label: value for chart, label, value in rows if chart == name}
        for name, *_ in rows
    }
    assert charts["most_owned_plants"] == {"New": 2, "Old": 1}
    assert charts["additions_by_month"] == {"2024-05": 1, "2024-06": 1, "(unknown)": 1}
    assert charts["most_planted_plants"] == {str(n): 1 for n in range(40)}
    assert charts["totals"] == {
        "watering_count": 0,
        "planting_count": 40,
        "user_plant_count": 3,
        "total_plants": 0,
    }
