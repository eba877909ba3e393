"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein

# Strings up to this length are masked one character at a time; longer ones are split into this many segments.
_MAX_SEGMENTS = 64


def _masked_segment_hashes(df: DataFrame, column: str) -> DataFrame:
    """Generate blocking keys for each string by hashing the prefix and suffix around each masked segment.

    A single edit falls within one segment of the longer string, so both strings match before and after it.
    ``span`` is the length of the longer string: either this string's length or that plus one.
    """
    spans = df.selectExpr(
        column, f"explode(array(length({column}), length({column}) + 1)) AS span"
    )
    segments = spans.filter("span > 0").selectExpr(
        "*", f"least(span, {_MAX_SEGMENTS}L) AS segments"
    )
    return segments.selectExpr(
        "*", "explode(sequence(0L, segments - 1)) AS segment"
    ).selectExpr(
        column,
        f"""xxhash64(
            span,
            segment,
            left({column}, int(span * segment div segments)),
            right({column}, int(span - span * (segment + 1) div segments))
        ) AS mask""",
    )


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the pairs at Levenshtein distance 1 from two single-column DataFrames of distinct strings.

    An edit inserts, deletes or substitutes one code point. Only strings that match outside one segment are compared.
    """
    (left_column,), (right_column,) = left.columns, right.columns
    return (
        _masked_segment_hashes(left, left_column)
        # Force a sort-merge join: Spark's size estimate ignores rows added by explode and could trigger a broadcast.
        .join(_masked_segment_hashes(right, right_column).hint("merge"), "mask")
        .filter(levenshtein(left_column, right_column, 1) == 1)
        .select(left_column, right_column)
        .distinct()
    )
