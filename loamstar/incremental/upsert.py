"""Upserts into a current-state table that holds the latest version of each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from loamstar.operators.joins import lookup
from loamstar.operators.versions import get_latest_versions
from loamstar.sources.days import collect_partition_dates
from loamstar.sources.stored import StoredTable


class CurrentTable:
    """Table with one row per ``id``, partitioned by ``created_at`` date.

    Most changes affect recent rows, so an upsert rewrites few partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path)

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, changes: DataFrame) -> None:
        """Upsert ``changes``. The operation is atomic, idempotent and independent of arrival order."""
        if not self.table.exists():
            self.table.replace_days(get_latest_versions(changes), "created_at")
            return
        dates = collect_partition_dates(changes, "created_at")
        dates |= self._other_days(
            lookup(
                changes.select("id").distinct(),
                self.table.read_days(dates),
                "id",
                "anti",
            )
        )
        self.table.replace_days(
            get_latest_versions(self.table.read_days(dates).unionByName(changes)),
            "created_at",
            dates,
        )

    def _other_days(self, ids: DataFrame) -> set:
        """Return the existing partition dates of ids whose creation date has changed.

        Nearly all ids missing from their expected partition are new, and so greater than the stored ids.
        Filtering on their range lets Parquet min/max statistics skip the other partitions' rows.
        """
        min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
        if min_id is None:
            return set()
        return collect_partition_dates(
            lookup(
                self.read().filter(col("id").between(min_id, max_id)), ids, "id", "semi"
            ),
            "created_at",
        )

    def apply_and_report(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes`` and return the table with each id's ``outcome``: "kept", "inserted" or "updated"."""
        previous_df = self.read() if self.table.exists() else changes.limit(0)
        self.apply(changes)
        return (
            self.read()
            .join(previous_df.selectExpr("id", "true AS stored"), "id", "left")
            .join(changes.selectExpr("id", "true AS changed").distinct(), "id", "left")
            .withColumn(
                "outcome",
                expr("if(changed, if(stored, 'updated', 'inserted'), 'kept')"),
            )
            .drop("stored", "changed")
        )
