"""Application tables prepared as model inputs: cleansed, typed and deduplicated."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.types import StringType

from loamstar.functions.columns import columns_of_type, map_columns
from loamstar.functions.text import (
    MISSING_TEXT,
    WAREHOUSE_PASSES,
    canonical_name,
    plain_text,
)
from loamstar.operators import cleanse
from loamstar.operators.ids import split_repeated_ids
from loamstar.schemas import (
    DUPLICATE_ID_TABLES,
    DEFAULT_RUN_TIME,
    TIME_COLUMNS,
    UNIQUE_ID_TABLES,
)
from loamstar.sources.folders import read_source

# In staged tables, these columns are null only where the source value overflowed the integer cast.
_STAGING_FILL_EXCLUSIONS = ("height", "wide")


@dataclass(frozen=True)
class ModelInputs:
    """On-demand access to cleansed tables, plus the options shared by all models.

    Every table is cleansed twice before a model uses it. ``staged`` tables have already had the first
    pass; source tables get both in one projection, with the same result.
    """

    read: Callable[[str], DataFrame]
    run_time: datetime
    staged: bool = False
    canonical_names: bool = True
    credentials: bool = True
    broadcast_plant_names: bool = False

    @classmethod
    def from_dump(
        cls,
        spark: SparkSession,
        source_dir: str,
        run_time: datetime = DEFAULT_RUN_TIME,
        **options: bool
    ) -> "ModelInputs":
        """Create inputs that read directly from a Parquet dump of the application tables."""
        return cls(
            lambda name: read_source(spark, source_dir, name), run_time, **options
        )

    def table(self, name: str, *columns: str) -> DataFrame:
        """Return ``id`` and ``columns`` (all by default) from the cleansed, deduplicated table.

        A full-row distinct prevents column pruning, so it is only used for tables
        that can have multiple versions per id.
        """
        df = self.read(name)
        selected_cols = ["id", *columns] if columns else df.columns
        if name in UNIQUE_ID_TABLES or (name in DUPLICATE_ID_TABLES and self.staged):
            return self._clean(df.select(*selected_cols))
        if name in DUPLICATE_ID_TABLES:
            return self._clean(df.select(*selected_cols).distinct())
        if not self.staged:
            return self._versions(df, selected_cols)
        unique_rows, candidate_duplicates = split_repeated_ids(df)
        return self._clean(unique_rows.select(*selected_cols)).union(
            self._versions(candidate_duplicates, selected_cols)
        )

    def table_with_copies(self, name: str, *columns: str) -> DataFrame:
        """Return ``id`` and ``columns`` of all cleansed rows, for callers that deduplicate in their own shuffle."""
        return self._clean(self.read(name).select("id", *columns))

    def plant_name(self, column: str) -> Column:
        """Return a cleansed name column as ``plant_name``, canonicalized if ``canonical_names`` is set."""
        return (canonical_name(column) if self.canonical_names else col(column)).alias(
            "plant_name"
        )

    def _versions(self, df: DataFrame, selected_cols: list[str]) -> DataFrame:
        cleaned = self._clean(df)
        # Hash string columns that are only needed to distinguish versions, to reduce shuffle size.
        cols_to_hash = [
            column
            for column in columns_of_type(cleaned, StringType)
            if column not in selected_cols
        ]
        return (
            map_columns(cleaned, cols_to_hash, lambda text: unhex(sha2(text, 256)))
            .distinct()
            .select(*selected_cols)
        )

    def _clean(self, df: DataFrame) -> DataFrame:
        if self.staged:
            df, passes = (
                cleanse.fill_numeric(df, _STAGING_FILL_EXCLUSIONS),
                WAREHOUSE_PASSES - 1,
            )
        else:
            # Timestamp strings are parsed after the first cleansing pass, so they skip the second.
            time_cols = [
                column
                for column in columns_of_type(df, StringType)
                if column in TIME_COLUMNS
            ]
            df, passes = (
                map_columns(cleanse.fill_numeric(df), time_cols, plain_text),
                WAREHOUSE_PASSES,
            )
        return cleanse.clean_text_columns(
            cleanse.normalize_types(df, self.run_time), passes, MISSING_TEXT
        )
