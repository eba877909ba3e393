"""Quarantine watering records whose errors cleansing would mask with a default of 0 or the run time."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from loamstar.operators.joins import lookup
from loamstar.operators.profile import count_distinct_ids
from loamstar.session import run_in_parallel
from loamstar.sources.folders import ParquetFolder
from loamstar.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

ACCEPTED_TABLE = "accepted_waterings"
QUARANTINE_TABLE = "quarantined_waterings"

QUARANTINE_RULES = {
    "missing_user": "user_id IS NULL",
    "unknown_user": "user_id IS NOT NULL AND known_user IS NULL",
    "missing_plant": "plant_id IS NULL",
    "unknown_plant": "plant_id IS NOT NULL AND known_plant IS NULL",
    "missing_time": "created_at IS NULL",
    "stored_before_event": "updated_at < created_at",
}


def with_quarantine_reasons(
    waterings: DataFrame, users: DataFrame, plants: DataFrame
) -> DataFrame:
    """Deduplicate waterings and add ``reasons``, an array of the ``QUARANTINE_RULES`` each row violates."""
    joined_df = lookup(
        waterings.distinct(),
        users.selectExpr("id AS user_id", "true AS known_user"),
        "user_id",
    )
    joined_df = lookup(
        joined_df,
        plants.selectExpr("id AS plant_id", "true AS known_plant"),
        "plant_id",
    )
    reasons_sql = ", ".join(
        f"if({condition}, array('{rule}'), array())"
        for rule, condition in QUARANTINE_RULES.items()
    )
    return joined_df.selectExpr(*waterings.columns, f"concat({reasons_sql}) AS reasons")


def quarantine_waterings(
    waterings: DataFrame, users: DataFrame, plants: DataFrame, target: ParquetFolder
) -> dict[str, int]:
    """Overwrite ``ACCEPTED_TABLE`` and ``QUARANTINE_TABLE``, and return their row counts.

    Raises ``ValueError`` unless the counts add up to the number of distinct watering ids in the input.
    """

    def write_and_count(name: str) -> int:
        observation = Observation()
        target.write(name, outputs[name].observe(observation, count("*").alias("rows")))
        return observation.get["rows"]

    with scratch_scope():
        checked_df = materialize(with_quarantine_reasons(waterings, users, plants))
        outputs = {
            ACCEPTED_TABLE: checked_df.filter("size(reasons) = 0").drop("reasons"),
            QUARANTINE_TABLE: checked_df.filter("size(reasons) > 0"),
        }
        row_counts = run_in_parallel(target.spark, write_and_count, outputs)
    expected_count = count_distinct_ids(waterings, "ids").first().ids
    if sum(row_counts.values()) != expected_count:
        raise ValueError(
            f"the input has {expected_count} waterings, but these rows were written: {row_counts}"
        )
    log.info(
        "accepted %d waterings and set %d aside",
        row_counts[ACCEPTED_TABLE],
        row_counts[QUARANTINE_TABLE],
    )
    return row_counts
