"""Test that the models' query plans prune unused columns and avoid unnecessary shuffles."""

import re
from unittest.mock import Mock

from loamstar.plans import dimensions, facts
from loamstar.plans.inputs import ModelInputs
from loamstar.session import configure_shuffle_partitions
from loamstar.sources.folders import read_source
from tests.dumps import write_dump
from tests.helpers import (
    LARGE_INPUT_SETTINGS,
    final_plan,
    collect_sorted_rows,
    settings,
)


def test_dim_users_uses_one_arrow_udf_stage_and_no_shuffle(spark, sample_dump):
    plan = final_plan(dimensions.dim_users(ModelInputs.from_dump(spark, sample_dump)))
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_union_activities_prunes_columns_except_when_comparing_versions(
    spark, sample_dump
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            facts.union_activities(ModelInputs.from_dump(spark, sample_dump))
        )
    scans = {
        columns
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
        if "customize_name" not in columns
    }
    assert scans == {
        "id:bigint,name:string",
        "id:bigint,user_id:bigint,plant_name:string",
        "id:bigint,plant_id:bigint,user_id:bigint",
    }


def test_union_activities_shuffles_only_user_plants(spark, sample_dump):
    plan = final_plan(facts.union_activities(ModelInputs.from_dump(spark, sample_dump)))
    (shuffle,) = re.findall(r"Exchange hashpartitioning.*", plan)
    assert "customize_name" in shuffle


def test_large_parent_table_is_not_broadcast(spark, sample_dump):
    with settings(spark, LARGE_INPUT_SETTINGS):
        plan = final_plan(
            dimensions.dim_watering_histories(ModelInputs.from_dump(spark, sample_dump))
        )
    assert "Broadcast" not in plan


def test_shuffle_partitions_scale_with_input_unless_already_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configure_shuffle_partitions(session, 2**20)
    assert session.conf.get(conf_key, None) is None
    for terabytes in (1, 2):
        configure_shuffle_partitions(session, terabytes * 2**40)
        assert session.conf.get(conf_key) == "8192"


def test_read_source_configures_shuffle_partitions(spark, tmp_path, monkeypatch):
    dump = write_dump(tmp_path)
    input_bytes = sum(
        path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
    )
    monkeypatch.setattr("loamstar.session.PARTITION_BYTES", 100)
    session = spark.newSession()
    read_source(session, dump, "users")
    assert session.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    ) == str(input_bytes // 100)


def test_orphan_rows_match_each_other_and_measures_are_computed_before_null_fill(
    spark, tmp_path
):
    dump = write_dump(
        tmp_path,
        user_plants=[{"id": 1, "user_id": 7}, {"id": 2, "user_id": 8}],
        watering_histories=[{"id": watering_id} for watering_id in (3, 4, 5, 5)],
    )
    fact = facts.fact_user_activities(ModelInputs.from_dump(spark, dump))
    assert collect_sorted_rows(fact) == [
        (user_plant_id, -1, watering_id, 3, 0, 2)
        for user_plant_id in (1, 2)
        for watering_id in (3, 4, 5)
    ]
    assert "Join" not in final_plan(fact)


def test_heavily_duplicated_rows_are_deduplicated_before_cogroup(
    spark, tmp_path, monkeypatch
):
    dump = write_dump(
        tmp_path,
        user_plants=[{"id": 1, "customize_name": name} for name in ("old", "new")],
        watering_histories=[{"id": 3}] * (facts.CELL_ROWS + 1) + [{"id": 400}],
    )
    monkeypatch.setattr(facts, "Cogroup", cogroup_spy := Mock(wraps=facts.Cogroup))
    fact = facts.fact_user_activities(ModelInputs.from_dump(spark, dump))
    assert collect_sorted_rows(fact) == [
        (1, -1, watering_id, 2, 0, 1) for watering_id in (3, 3, 400, 400)
    ]
    assert cogroup_spy.call_args.args[0].count() == 4
