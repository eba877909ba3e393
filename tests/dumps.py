"""Small source dumps for tests. All names, addresses, codes and malformed markup are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loamstar.plans.stars import REQUIRED_COLUMNS
from loamstar.schemas import (
    DUPLICATE_ID_TABLES,
    PARENT_TABLES,
    SOURCE_SCHEMAS,
    UNIQUE_ID_TABLES,
)

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SOURCE_SCHEMAS.items()}
SCHEMAS["pages"] = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

TEXTS = [
    *(
        "",
        " ",
        "-",
        "NA",
        "null",
        "0123",
        " edge ",
        "a b",
        "🌱 росток",
        "#first",
        "12",
        "1.5e3",
    ),
    *('say "hi", ok', "back\\slash\\", '\\"', "cr\rlf\ncrlf\r\n", "line break"),
    *(
        "<br>",
        "<p>a</p><p>b</p>",
        "1 <2 and 3> 0",
        "<a\nb>x",
        "<a\rb>x",
        "<<<",
        "<script>go()</script>",
    ),
    *(
        "&lt;br&gt;",
        "&lt;b&gt;x",
        "&amp;lt;i&amp;gt;",
        "&amp",
        "&nbsp;",
        "&#150;&#x41;",
        "&leafy;",
        "&notit;",
    ),
]
PLANT_NAMES = [
    *(
        "sweet PEA - Fabaceae",
        "Sweet pea-x",
        "sweet pe",
        "sweet peas",
        "swoet pea",
        "sweet  pea - y",
        "-",
        "",
    ),
    *(
        "bird's NEST",
        "<em>Bird's nest</em> - z",
        "3d fern",
        "Синий мох",
        "синий мол",
        "a",
        "b",
        "&lt;i&gt;",
    ),
]
PERIODS = ["day", " Daily", "WEEK", "w", "month", "\tday", "year", ""]
CHOICES = {
    "users.name": [
        "Ada Moss",
        "ada moss",
        "<b>Ada Moss</b>",
        "Ivo Reed",
        "",
        "-",
        "&lt;br&gt;",
        "Una Fern",
    ],
    "email": [
        *(f"{name}@mail.example" for name in "abcdé"),
        " A@Mail.example ",
        "É@mail.example",
        "-",
        " ",
        "t1",
    ],
    "fcm_token": ["t1", "t2", "t3", "t4", "t5", "t6", "T1", "t1 ", "", "-", "  "],
    "plants.name": PLANT_NAMES,
    "plant_name": PLANT_NAMES,
    "plant_category": ["Herbs", "herbs", "<i>Herbs</i>", "", "&lt;p&gt;"],
    "each": PERIODS,
    "type": PERIODS,
    "unit": ["L", " litre", "ml", "Millilitre", "cups", ""],
    "time": [
        "00:00",
        "01:30",
        "02:30",
        "02:00",
        "23:59",
        "22:00",
        "7:30",
        "25:00",
        "02:30\n",
    ],
    "recurring": [1, 1, 1, 0],
    "weather_condition": ["Sun,Rain", " Sun , ,Sun", "", ",", "Fog"],
    "condition_description": ["Pour,Skip", "Pour", " ,x, y,z", ""],
    "height": [
        2.9,
        -2.9,
        0.0,
        0.5,
        35.0,
        120.25,
        float("nan"),
        float("inf"),
        1e19,
        2.0**63,
        -(2.0**63),
    ],
    "wide": [1.0, 7.5, float("nan")],
    "height_unit": ["cm", " CM ", "Centimetre", "m", "Metres", "inch", "cm\n"],
    "last_watered_at": [
        *(
            "2024-03-10 02:30",
            "2024-03-10 02:30:00",
            "2024-03-10 02:30:00.25",
            "<b>2024-03-10 02:30</b>",
        ),
        *(
            "2024-02-30 08:00",
            "0000-01-01 00:00",
            "2024-03-10 24:00",
            "2024-03-10",
            " 2024-03-10 02:30",
            "0.0",
        ),
    ],
}
ROW_COUNTS = {
    "users": 14,
    "plants": 12,
    "plant_categories": 4,
    "user_plants": 60,
    "watering_histories": 400,
}

# Timestamps just before a DST transition in the test time zone, and the queries' batch cutoffs and end dates.
_BOUNDARY_TIMESTAMPS = [
    datetime(2023, 12, 31, 22),
    datetime(2024, 3, 9, 23),
    datetime(2024, 3, 31, 22),
    datetime(2024, 6, 23, 22),
]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write a source table to Parquet. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), path)


def write_dump(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dump. Required tables that are not provided are written empty."""
    for name in {*REQUIRED_COLUMNS, "pages", *tables}:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, duplicates, row versions, orphans, boundary timestamps and edge-case text."""
    rng = random.Random(seed)

    def make_ids(table: str) -> list[int]:
        return [1, 2, 0, 2**40, -7, *range(3, 1000)][: ROW_COUNTS.get(table, 30)]

    def generate_value(table: str, field: pa.Field):
        if rng.random() < 0.08:
            return None
        if choices := CHOICES.get(f"{table}.{field.name}", CHOICES.get(field.name)):
            return rng.choice(choices)
        if field.name in PARENT_TABLES:
            return (
                1
                if rng.random() < 0.3
                else rng.choice([*make_ids(PARENT_TABLES[field.name])[:7], 9999])
            )
        if pa.types.is_timestamp(field.type):
            offset = timedelta(
                rng.choice([0, 0, 0, 1, 2, 7]),
                1800 * rng.randrange(9),
                rng.choice([0, 0, 0, 1]),
            )
            return rng.choice(_BOUNDARY_TIMESTAMPS) + offset
        return (
            rng.randrange(-1, 4)
            if pa.types.is_integer(field.type)
            else rng.choice(TEXTS)
        )

    tables = {}
    for table in (*sorted(REQUIRED_COLUMNS), "pages"):
        key_field, *fields = SCHEMAS[table]
        rows = [
            {key_field.name: row_id}
            | {field.name: generate_value(table, field) for field in fields}
            for row_id in make_ids(table)
        ]
        if table not in (*UNIQUE_ID_TABLES, *DUPLICATE_ID_TABLES, "pages"):
            updates = [
                (rng.choice(rows[:12]), rng.choice(fields))
                for _ in range(len(rows) // 2)
            ]
            rows += [
                row | {field.name: generate_value(table, field)}
                for row, field in updates
            ]
        if table not in (*UNIQUE_ID_TABLES, "pages"):
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        tables[table] = rows
    return tables
