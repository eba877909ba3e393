"""Daily watering rollup that handles late-arriving and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, to_date

from loamstar.sources.days import DayPartitions, collect_partition_dates


class DailyWaterings:
    """Counts of waterings and distinct users per day and plant, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = DayPartitions(spark, f"{path}/waterings", "created_at")
        self.summary = DayPartitions(spark, f"{path}/summary", "watered_on")

    def read(self) -> DataFrame:
        return self.summary.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append new waterings and recompute the affected partitions, setting ``written_by`` to ``batch_id``.

        Recomputing instead of incrementing keeps distinct counts exact and makes retries idempotent, even
        after a failure between the two writes. Rows with a null ``created_at`` are dropped.
        """
        batch_df = batch_df.select("id", "user_id", "plant_id", "created_at").dropna(
            subset="created_at"
        )
        partition_dates = collect_partition_dates(batch_df, "created_at")
        self.log.append(self.log.unseen(batch_df, "id", partition_dates))
        counts = (
            self.log.read_days(partition_dates)
            .groupBy(to_date("created_at").alias("watered_on"), "plant_id")
            .agg(
                count("*").alias("waterings"),
                count_distinct("user_id").alias("gardeners"),
            )
        )
        self.summary.replace_days(
            counts.withColumn("written_by", lit(batch_id).cast("long"))
        )
