"""Test text functions against their Python equivalents. All markup is synthetic and often deliberately malformed."""

import html
import html.entities
import random
import re
import time

from pyspark.sql.functions import col, length, lit, repeat

from loamstar.functions import text


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(list(enumerate(values)), "place int, value string")
    return [
        value for _, value in sorted(df.select("place", function("value")).collect())
    ]


def random_texts(tokens, count=3000):
    rng = random.Random(1)
    return ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]


def strip_markup(value):
    return html.unescape(re.sub(text.TAG_PATTERN, "", value))


MARKUP = random_texts(
    [
        *"<<>>&;#\n\r  a1$\\é🌱",
        "<b>",
        "&lt;",
        "&gt;",
        "&amp;",
        "lt",
        "gt",
        "&#60",
        "&#x3e;",
    ]
)
NAMES = random_texts([*"abZ  --'/3.éÑøЖжßǆ青🌱\n "])


def test_strip_tags_is_non_greedy_and_single_line(spark):
    expected = {
        "<p>a</p><p>b</p>": "ab",
        "1 <2 and 3> 0": "1  0",
        "<a\nb>x": "<a\nb>x",
        "<a\rb>x": "x",
        None: None,
    }
    assert apply_column_function(spark, text.strip_tags, expected) == list(
        expected.values()
    )


def test_unclosed_tags_take_linear_time(spark):
    start_time = time.monotonic()
    brackets = spark.range(1).select(
        repeat(lit("<"), col("id").cast("int") + 2_000_000).alias("value")
    )
    assert brackets.select(length(text.strip_tags("value"))).first()[0] == 2_000_000
    assert time.monotonic() - start_time < 60


def test_entities_are_decoded_only_once(spark):
    expected = {
        "&amp;lt;": "&lt;",
        "&amp": "&",
        "&#150;": "–",
        "&#x41;": "A",
        "&leafy;<b>": "&leafy;<b>",
        "": "",
    }
    assert apply_column_function(spark, text.decode_entities, expected) == list(
        expected.values()
    )


def test_all_html5_entities_are_decoded(spark):
    entities = html.entities.html5
    assert apply_column_function(
        spark, text.decode_entities, [f"&{name}" for name in entities]
    ) == list(entities.values())


def test_numeric_entities_of_any_length_are_decoded(spark):
    values = ["&#" + "9" * 5000 + ";", "&#" + "0" * 5000 + "65;x", "&#" + "0" * 5000]
    assert apply_column_function(spark, text.decode_entities, values) == [
        "�",
        "Ax",
        "�",
    ]


def test_plain_text_matches_python(spark):
    assert apply_column_function(spark, text.plain_text, MARKUP) == [
        strip_markup(value) for value in MARKUP
    ]
    two_pass_result = apply_column_function(
        spark, lambda value: text.plain_text(value, passes=2), MARKUP
    )
    assert two_pass_result == [strip_markup(strip_markup(value)) for value in MARKUP]


def test_warehouse_text_fills_missing_values_before_each_pass(spark):
    values = [None, "", "<br>", "&lt;br&gt;", *MARKUP]
    result = apply_column_function(spark, text.warehouse_text, values)
    assert result[:4] == ["-", "-", "-", ""]
    assert result == [
        strip_markup(strip_markup(value or "-") or "-") for value in values
    ]


def test_title_case_matches_python(spark):
    assert apply_column_function(spark, text.title_case, NAMES) == [
        name.title() for name in NAMES
    ]


def test_canonical_name_truncates_at_first_hyphen(spark):
    assert apply_column_function(
        spark, text.canonical_name, ["bird's NEST  - x", "forget-me-not - y", "-", None]
    ) == [
        "Bird'S Nest ",
        "Forget",
        "",
        None,
    ]
    assert apply_column_function(spark, text.canonical_name, NAMES) == [
        re.split(" ?-", name)[0].title() for name in NAMES
    ]


def test_units_are_mapped_by_first_letter(spark):
    values = ["  Weekly", "d", "\tday", "year", "", None]
    result = apply_column_function(
        spark, lambda value: text.map_by_first_letter(value, {"d": 1, "w": 7}), values
    )
    assert result == [7, 1, None, None, None, None]
