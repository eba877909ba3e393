"""Streaming feeds whose results are independent of arrival order, batch size and restarts.

Rows and their duplicates can arrive months late and late data must not be dropped, so a watermark
could never evict Spark's streaming state. The feeds instead store their state in tables partitioned
by event date, and each batch reads and rewrites only the affected partitions.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    unix_date,
)

from loamstar.analytics.common import with_category_id
from loamstar.analytics.watering import MAX_SESSION_GAP, watering_rounds
from loamstar.functions.times import time_bucket_start
from loamstar.operators.cleanse import backfill_audit_timestamps, fill_numeric
from loamstar.operators.joins import lookup, union_all
from loamstar.operators.products import fanout_join
from loamstar.plans.dimensions import with_plant_name, with_user_name
from loamstar.plans.inputs import ModelInputs
from loamstar.schemas import AUDIT_COLUMNS
from loamstar.sources.days import DayPartitions, collect_partition_dates
from loamstar.sources.scratch import materialize
from loamstar.sources.stored import StoredTable

REFRESH_WINDOW = timedelta(hours=12)
EARLY_WATERING_DAYS = 2

_USER_PLANT_KEYS = ["user_id", "plant_id"]
_EPOCH_DAY = date(1970, 1, 1).toordinal()


class WateringDimension:
    """Append-only feed for ``dim_watering_histories``. ``inputs`` supplies users and plants."""

    def __init__(self, spark: SparkSession, path: str, inputs: ModelInputs):
        self.table = DayPartitions(spark, f"{path}/dimension", "watered_on")
        self.inputs = inputs

    def read(self) -> DataFrame:
        return self.table.read().drop("watered_on")

    def apply(self, waterings: DataFrame) -> None:
        """Append waterings not yet in the dimension, enriched with the current user and plant names."""
        key = "watering_history_id"
        # Derive the partition date before backfilling timestamps, so deduplication doesn't depend on the run time.
        dated_waterings = waterings.withColumn(
            "watered_on", to_date("created_at")
        ).withColumnRenamed("id", key)
        new_rows = materialize(
            backfill_audit_timestamps(
                fill_numeric(self.table.unseen(dated_waterings, key)),
                self.inputs.run_time,
            )
        )

        def read_referenced_rows(name: str) -> DataFrame:
            """Read only the users or plants that the batch references, to avoid cleaning unused names."""
            ids = new_rows.select(
                col({"users": "user_id", "plants": "plant_id"}[name]).alias("id")
            ).distinct()
            return lookup(self.inputs.read(name), ids, "id", "semi")

        inputs = replace(self.inputs, read=read_referenced_rows)
        enriched_rows = with_user_name(with_plant_name(new_rows, inputs), inputs)
        self.table.append(
            enriched_rows.select(
                key, "user_name", "plant_name", *AUDIT_COLUMNS, "watered_on"
            )
        )


class WateringWindows:
    """Total and late watering counts per plant category and twelve-hour refresh window."""

    def __init__(self, spark: SparkSession, path: str, plants: DataFrame):
        self.log = DayPartitions(spark, f"{path}/waterings", "created_at")
        self.counts = DayPartitions(spark, f"{path}/counts", "window_start")
        self.plants = plants

    def read(self) -> DataFrame:
        return self.counts.read()

    def apply(self, waterings: DataFrame) -> None:
        """Log new waterings and recompute counts for the affected dates. Idempotent and safe to retry after a crash."""
        waterings = waterings.drop("user_id").dropna(subset="created_at")
        affected_dates = collect_partition_dates(waterings, "created_at")
        self.log.append(self.log.unseen(waterings, "id", affected_dates))
        self.counts.replace_days(
            with_category_id(self.log.read_days(affected_dates), self.plants)
            .withColumn(
                "window_start", time_bucket_start(col("created_at"), REFRESH_WINDOW)
            )
            .withColumn("window_end", col("window_start") + lit(REFRESH_WINDOW))
            .groupBy("window_start", "window_end", "plant_category_id")
            .agg(
                expr("count(*) AS waterings"),
                expr("count_if(updated_at >= window_end) AS late_waterings"),
            )
        )


def _to_day_ordinal(timestamp: Column | str) -> Column:
    """Convert a timestamp to a day ordinal matching ``date.toordinal``."""
    return unix_date(to_date(timestamp)) + _EPOCH_DAY


def _ordinals_to_dates(ordinals: Iterable[int]) -> set[date]:
    """Convert day ordinals to dates, skipping out-of-range values.

    Offsets from a sentinel date such as 0001-01-01 can fall outside the supported range.
    """
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _collect_dates(df: DataFrame) -> set[date]:
    return _ordinals_to_dates(
        ordinal for (ordinal,) in df.select("day").distinct().collect()
    )


def _explode_days(df: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    """Explode each row into one row per ``day`` ordinal from ``start`` to ``end``, inclusive."""
    return df.withColumn(
        "day", explode(sequence(_to_day_ordinal(start), _to_day_ordinal(end)))
    )


def _explode_rounds_by_date(rounds: DataFrame) -> DataFrame:
    """Emit a row per date (``reaches``) that a round spans, so each partition holds all rounds overlapping it."""
    partition_date = date_from_unix_date(col("day") - _EPOCH_DAY)
    return (
        _explode_days(rounds, "first_at", "last_at")
        .withColumn("reaches", partition_date)
        .drop("day")
    )


def _filter_rounds_by_user_days(
    rounds_by_date: DataFrame, user_days: DataFrame
) -> DataFrame:
    """Return the distinct rounds that overlap any (user, day) pair in ``user_days``."""
    matching_rounds = lookup(
        rounds_by_date.withColumn("day", _to_day_ordinal("reaches")),
        user_days,
        ["user_id", "day"],
        "semi",
    )
    return materialize(matching_rounds.drop("day", "reaches").distinct())


class WateringRounds:
    """Sessionizes each user's waterings into rounds. A late watering can extend a round or merge two.

    The rounds table is both input and output of an update, so its partitions must be replaced atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = DayPartitions(spark, f"{path}/waterings", "created_at")
        self.rounds = StoredTable(spark, f"{path}/rounds")

    def read(self) -> DataFrame:
        return self.rounds.read().filter("reaches = date(last_at)").drop("reaches")

    def apply(self, waterings: DataFrame) -> None:
        """Log new waterings, then recompute the affected rounds from the log."""
        waterings = waterings.drop("updated_at").dropna(
            subset=["user_id", "created_at"]
        )
        self.log.append(self.log.unseen(waterings, "id"))
        if not self.rounds.exists():
            self.rounds.replace_days(
                _explode_rounds_by_date(watering_rounds(self.log.read())), "reaches"
            )
        else:
            self._regroup(waterings)

    def _regroup(self, waterings: DataFrame) -> None:
        """Recompute each user's rounds on dates within ``MAX_SESSION_GAP`` of their incoming waterings."""
        join_keys = ["user_id", "day"]
        session_gap = lit(MAX_SESSION_GAP)
        event_time = col("created_at")
        affected_keys = materialize(
            _explode_days(waterings, event_time - session_gap, event_time + session_gap)
            .select(join_keys)
            .distinct()
        )
        stale_rounds = _filter_rounds_by_user_days(
            self.rounds.read_days(_collect_dates(affected_keys)), affected_keys
        )

        # Stale rounds can span additional dates, which must also be read to recompute them in full.
        required_keys = affected_keys.union(
            _explode_days(stale_rounds, "first_at", "last_at").select(join_keys)
        ).distinct()
        logged_waterings = self.log.read_days(_collect_dates(required_keys))
        relevant_waterings = lookup(
            logged_waterings.withColumn("day", _to_day_ordinal(event_time)),
            required_keys,
            join_keys,
            "semi",
        )
        recomputed_rounds = _filter_rounds_by_user_days(
            _explode_rounds_by_date(watering_rounds(relevant_waterings)), affected_keys
        )

        affected_dates = collect_partition_dates(
            _explode_rounds_by_date(stale_rounds.union(recomputed_rounds)), "reaches"
        )
        unchanged_rounds = lookup(
            self.rounds.read_days(affected_dates),
            stale_rounds,
            ["user_id", "first_at"],
            "anti",
        )
        self.rounds.replace_days(
            unchanged_rounds.union(_explode_rounds_by_date(recomputed_rounds)),
            "reaches",
            affected_dates,
        )


def _expand_days(days: Iterable[date], direction: int) -> set[date]:
    """Return ``days`` plus the ``EARLY_WATERING_DAYS`` days after (``direction`` 1) or before (-1) each."""
    return _ordinals_to_dates(
        day.toordinal() + direction * offset
        for day in days
        for offset in range(EARLY_WATERING_DAYS + 1)
    )


class EarlyWaterings:
    """Joins newly added plants to the waterings in their first two days. Either side may arrive first."""

    def __init__(self, spark: SparkSession, path: str):
        self.additions = DayPartitions(spark, f"{path}/additions", "added_at")
        self.waterings = DayPartitions(spark, f"{path}/waterings", "watered_at")
        self.matches = DayPartitions(spark, f"{path}/matches", "watered_at")

    def read(self) -> DataFrame:
        return self.matches.read()

    def apply(self, user_plants: DataFrame, waterings: DataFrame) -> None:
        """Log both inputs, join them for the affected users, plants and dates, and append new matches."""
        columns = ["id", "created_at", *_USER_PLANT_KEYS]
        batch_additions = (
            user_plants.select(columns)
            .dropna()
            .toDF("my_plant_id", "added_at", *_USER_PLANT_KEYS)
        )
        batch_waterings = (
            waterings.select(columns)
            .dropna()
            .toDF("watering_history_id", "watered_at", *_USER_PLANT_KEYS)
        )
        addition_dates = collect_partition_dates(batch_additions, "added_at")
        watering_dates = collect_partition_dates(batch_waterings, "watered_at")
        self.additions.append(
            self.additions.unseen(
                batch_additions, batch_additions.columns, addition_dates
            )
        )
        self.waterings.append(
            self.waterings.unseen(
                batch_waterings, "watering_history_id", watering_dates
            )
        )

        affected_dates = watering_dates | _expand_days(addition_dates, 1)
        candidates = self.additions.read_days(_expand_days(affected_dates, -1))
        if self.matches.exists():
            affected_keys = (
                union_all([batch_additions, batch_waterings])
                .select(_USER_PLANT_KEYS)
                .distinct()
            )
            candidates = lookup(candidates, affected_keys, _USER_PLANT_KEYS, "semi")
        matches = _join_early_waterings(
            candidates, self.waterings.read_days(affected_dates)
        )
        self.matches.append(
            self.matches.unseen(
                matches,
                ["my_plant_id", "added_at", "watering_history_id"],
                affected_dates,
            )
        )


def _join_early_waterings(additions: DataFrame, waterings: DataFrame) -> DataFrame:
    """Join each plant addition to its waterings within the next ``EARLY_WATERING_DAYS`` days.

    Including the day in the join key avoids pairing a hot key's additions with its entire watering history.
    """
    join_keys = [*_USER_PLANT_KEYS, "day"]
    window_end = col("added_at") + lit(timedelta(days=EARLY_WATERING_DAYS))
    additions = _explode_days(additions, "added_at", window_end)
    waterings = waterings.withColumn("day", _to_day_ordinal("watered_at"))
    waterings = lookup(
        waterings, additions.select(join_keys).distinct(), join_keys, "semi"
    )
    return (
        fanout_join([additions, waterings], join_keys)
        .filter(col("watered_at").between(col("added_at"), window_end))
        .select(
            "my_plant_id",
            "added_at",
            "watering_history_id",
            "watered_at",
            *_USER_PLANT_KEYS,
        )
    )
