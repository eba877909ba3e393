"""CSV reading and writing for the data layers, and type inference for CSV without a schema.

Files are UTF-8 with a header. Quotes are escaped by doubling, backslashes are literal, leading and
trailing whitespace is preserved, and both nulls and empty strings are written as empty fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, nanvl, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from loamstar.functions.columns import FLOAT_TYPES, columns_of_type, map_columns
from loamstar.operators.profile import column_statistics
from loamstar.sources import files

_DIALECT = {"header": True, "escape": '"'}
_WRITE_OPTIONS = _DIALECT | {
    "lineSep": "\n",
    # Cap file size, since files with string columns are read in multiline mode and are not splittable.
    "maxRecordsPerFile": 1_000_000,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_READ_OPTIONS = _DIALECT | {"mode": "FAILFAST", "enforceSchema": False}

# Spark's readers ignore files whose names start with an underscore.
_SCHEMA_SIDECAR = "_schema.json"

# Ordered from narrowest to widest.
_INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
_TYPE_RANK_SQL = r"""CASE
    WHEN {0} IS NULL THEN NULL
    WHEN {0} RLIKE r'\A[+-]?\d++\z' AND try_cast({0} AS bigint) IS NOT NULL THEN 0
    WHEN {0} RLIKE r'\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z' THEN 1
    ELSE 2
END"""


def write_csv(
    df: DataFrame, path: str, write_schema: bool = True, compression: str | None = None
) -> None:
    """Overwrite a folder of CSV files, including a schema sidecar by default.

    NaN is written as null, nested values as JSON strings and binary values as hex strings.
    """
    df = map_columns(
        df, columns_of_type(df, *FLOAT_TYPES), lambda column: nanvl(column, lit(None))
    )
    df = map_columns(df, columns_of_type(df, ArrayType, MapType, StructType), to_json)
    df = map_columns(df, columns_of_type(df, BinaryType), F.hex)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(
        path, compression=compression
    )
    if write_schema:
        files.write_metadata_file(
            df.sparkSession, f"{path}/{_SCHEMA_SIDECAR}", df.schema.jsonValue()
        )


def read_schema_sidecar(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema saved by ``write_csv``, or ``None`` if the dataset has no sidecar."""
    sidecar_path = f"{path}/{_SCHEMA_SIDECAR}"
    if files.is_folder(spark, path) and files.exists(spark, sidecar_path):
        return StructType.fromJson(files.read_metadata_file(spark, sidecar_path))
    return None


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool | None = None
) -> DataFrame:
    """Read a CSV file or folder, failing on any header or value that doesn't match ``schema``.

    ``multiline`` allows line breaks in fields but makes files unsplittable, so each is read by one task.
    It is enabled by default for any schema with a string column.
    """
    if multiline is None:
        multiline = has_string_columns(schema)
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, multiLine=multiline)
        .csv(path)
    )


def has_string_columns(schema: StructType) -> bool:
    return any(isinstance(field.dataType, StringType) for field in schema)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, taking column names from the header."""
    return spark.read.options(**_READ_OPTIONS, multiLine=True).csv(path)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of an all-string DataFrame.

    Dates and times remain strings. An all-null column is inferred as double, the type of NaN.
    """
    statistics = column_statistics(
        df,
        empty_fields=lambda column, _: f"count(*) - count({column})",
        width=lambda column, _: f"max({_TYPE_RANK_SQL.format(column)})",
    )
    return statistics.select(
        "column_name",
        (col("column_number") + 1).alias("column_number"),
        "empty_fields",
        coalesce(get(lit(list(_INFERRED_TYPES)), "width"), lit("double")).alias(
            "inferred_type"
        ),
    )


def infer_schema(df: DataFrame) -> StructType:
    """Build a schema from ``infer_column_types``. Codes like 0123 become numeric, so prefer an explicit schema."""
    types = dict(
        infer_column_types(df).select("column_name", "inferred_type").collect()
    )
    return StructType(
        [StructField(name, _INFERRED_TYPES[types[name]]) for name in df.columns]
    )
