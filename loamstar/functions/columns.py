"""Helpers that select and transform columns by name or type, for schema-driven operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, FloatType

FLOAT_TYPES = (FloatType, DoubleType)


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns matching any of ``types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def map_columns(
    df: DataFrame, column_names: Iterable[str], func: Callable[[str], Column]
) -> DataFrame:
    """Replace each listed column with ``func`` applied to its quoted name, in a single projection."""
    exprs = {name: func(quoted(name)) for name in column_names}
    return df.withColumns(exprs) if exprs else df
