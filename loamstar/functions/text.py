"""Column expressions that convert web-editor HTML to plain text and normalize plant names.

Everything here is a built-in expression except entity decoding, because the JVM has no HTML5 entity
table. Decoding uses an Arrow UDF, and only values containing an ampersand are sent to Python.
"""

import html
import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    contains,
    initcap,
    lit,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType

MISSING_TEXT = "-"

# Text is cleaned once during extract and again during transform.
WAREHOUSE_PASSES = 2

# Matches from "<" to the next ">" on the same line.
TAG_PATTERN = r"<[^>\n]*>"

# The JVM regex engine backtracks. Consuming an unclosed "<..." in one match keeps matching linear-time.
_TAG_OR_UNCLOSED_PATTERN = r"<[^>\n]*+>|(<[^>\n]*+)"
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Python refuses to parse very long integers. Truncating is safe: eight digits exceed the maximum code point.
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _make_entity_decoder(
    passes: int, remove_tags: bool, placeholder: str | None
) -> Callable[[Column], Column]:
    """Build a function that decodes values containing an ampersand and returns null for all others."""

    # Nested functions are pickled by value, so executors don't need this package installed.
    def decode(values: pa.Array) -> pa.Array:
        if values.null_count == len(values):
            return values
        dict_encoded = values.dictionary_encode()
        values = dict_encoded.dictionary
        for _ in range(passes):
            if placeholder is not None:
                values = pc.if_else(pc.equal(values, ""), placeholder, values)
            if remove_tags:
                values = pc.replace_substring_regex(values, TAG_PATTERN, "")
            decoded = [
                html.unescape(_OVERLONG_ENTITY_PATTERN.sub(r"&#\1", value))
                for value in values.to_pylist()
            ]
            values = pa.array(decoded, values.type)
        return values.take(dict_encoded.indices)

    decode_udf = arrow_udf(decode, StringType())
    return lambda text: decode_udf(when(contains(text, lit("&")), text))


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_tags(text: Column | str) -> Column:
    """Remove HTML tags without inserting whitespace. Script bodies are preserved."""
    text = _to_column(text)
    return when(
        contains(text, lit("<")), regexp_replace(text, _TAG_OR_UNCLOSED_PATTERN, "$1")
    ).otherwise(text)


def decode_entities(text: Column | str) -> Column:
    """Decode one level of HTML5 named and numeric entities, leaving unknown entities unchanged."""
    return coalesce(_make_entity_decoder(1, False, None)(_to_column(text)), text)


def make_text_cleaner(
    passes: int = 1, placeholder: str | None = None
) -> Callable[[Column | str], Column]:
    """Build a function that strips tags and then decodes entities, repeated ``passes`` times.

    If ``placeholder`` is given, it replaces null or empty strings before each pass.
    """
    decode = _make_entity_decoder(passes, True, placeholder)

    def fill_missing(text: Column) -> Column:
        return (
            text
            if placeholder is None
            else coalesce(empty_to_null(text), lit(placeholder))
        )

    def clean(text: Column | str) -> Column:
        text = _to_column(text)
        # Only decoding can produce new tags, so without entities later passes only fill missing values.
        without_entities = (
            strip_tags(fill_missing(text))
            if passes == 1
            else fill_missing(strip_tags(text))
        )
        return coalesce(decode(text), without_entities)

    return clean


def plain_text(text: Column | str, passes: int = 1) -> Column:
    """Strip tags and decode entities, preserving nulls and empty strings."""
    return make_text_cleaner(passes)(text)


def warehouse_text(text: Column | str) -> Column:
    """Clean source text for the warehouse in two passes, filling missing values with a dash."""
    return make_text_cleaner(WAREHOUSE_PASSES, MISSING_TEXT)(text)


def prefix_before(text: Column | str, delimiter: str) -> Column:
    """Return the substring before the first ``delimiter``, or the whole string if there is none."""
    return substring_index(text, delimiter, 1)


def title_case(text: Column | str) -> Column:
    """Capitalize each run of cased letters: "bird's NEST" becomes "Bird'S Nest".

    ``initcap`` alone treats only spaces as word boundaries.
    """
    runs = regexp_extract_all(text, lit(f"[{_CASED_CHARS} ]+|[^{_CASED_CHARS} ]+"), 0)
    return array_join(transform(runs, initcap), "")


def canonical_name(name: Column | str) -> Column:
    """Extract the common name from "common name - Family" and title-case it, with no further trimming."""
    return title_case(prefix_before(prefix_before(name, " -"), "-"))


def warehouse_plant_name(name: Column | str) -> Column:
    """Clean and normalize a source plant name for the warehouse. Missing names become empty strings."""
    return canonical_name(warehouse_text(name))


def map_by_first_letter(text: Column | str, mapping: dict[str, int]) -> Column:
    """Map a free-text unit or period to a number by its first letter, ignoring ASCII case and leading spaces."""
    first_letter = substring(ltrim(text), 1, 1)
    cases = [
        when(first_letter.isin(letter, letter.upper()), value)
        for letter, value in mapping.items()
    ]
    return coalesce(*cases).cast("long")
