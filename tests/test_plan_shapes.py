"""Check physical plans for performance problems that run times on small data would not reveal."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from sensorlens import session
from sensorlens.operators.features import model_features, store_features
from sensorlens.operators.labels import join_labels, assign_device_splits
from sensorlens.operators.shards import MIN_SHARD_ROWS_SETTING
from sensorlens.plans import monitoring
from sensorlens.sources.landed import Landed
from sensorlens.workspace import Workspace
from tests.comparison import assert_same_rows
from tests.rows import make_readings_df
from tests.settings import sql_settings


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_shuffle_partitions(plan: str) -> int:
    return max(
        map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\), [A-Z]", plan))
    )


def test_window_shuffle_partitions_scale_with_history_size(spark):
    small_task_session = spark.newSession()
    small_task_session.conf.set(session.ROWS_PER_TASK_SETTING, "10")
    small_task_session.conf.set(MIN_SHARD_ROWS_SETTING, "16")
    for num_rows in (100, 200):
        rows = [("ABC"[i % 3], 7 * i, i % 5) for i in range(num_rows)]
        features_df = store_features(make_readings_df(small_task_session, *rows))
        assert (
            get_max_shuffle_partitions(get_executed_plan(features_df))
            >= 3 * num_rows / 10
        )
    assert_same_rows(features_df, store_features(make_readings_df(spark, *rows)))
    device_a_df = small_task_session.sql("SELECT 'A' AS device_id")
    expected_df = model_features(make_readings_df(spark, *rows)).where(
        "device_id = 'A'"
    )
    assert_same_rows(
        model_features(make_readings_df(small_task_session, *rows), groups=device_a_df),
        expected_df,
    )


def test_non_broadcast_device_join_reuses_feature_shuffle(
    spark, tiny_shards, small_data
):
    landing_zone = Landed(spark, small_data)
    with sql_settings(spark, {"autoBroadcastJoinThreshold": -1}):
        baseline_plan = get_executed_plan(model_features(landing_zone.readings))
        join_plan = get_executed_plan(
            model_features(
                landing_zone.readings, groups=assign_device_splits(landing_zone.devices)
            )
        )
    assert (
        join_plan.count("Exchange hashpartitioning")
        == baseline_plan.count("Exchange hashpartitioning") + 1
    )


def test_broadcast_device_join_filters_readings_before_shuffle(
    spark, tiny_shards, small_data
):
    landing_zone = Landed(spark, small_data)
    with sql_settings(spark, {"autoBroadcastJoinThreshold": "20k"}):
        assert "SortMergeJoin" not in get_executed_plan(
            model_features(
                landing_zone.readings, groups=assign_device_splits(landing_zone.devices)
            )
        )


def test_device_semi_join_is_pushed_down_to_scans_even_without_broadcast(
    spark, small_data
):
    with sql_settings(
        spark, {"autoBroadcastJoinThreshold": -1, "maxMetadataStringLength": 1000}
    ):
        plan = get_executed_plan(Workspace(spark, small_data).labelled("test"))
    for table in ("readings", "anomaly_labels"):
        operators_above_scan = re.findall(
            r"Generate|Exchange|LeftSemi", plan[: plan.index(f"{table}.parquet")]
        )
        assert operators_above_scan[-1] == "LeftSemi"


def test_filtering_on_risk_evaluates_scoring_udf_once(spark, small_data):
    assert (
        get_executed_plan(monitoring.profile_verdict_flips(spark, small_data)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_label_join_splits_skewed_partitions(spark):
    join_key_exprs = ("'A' AS device_id", "if(id % 3 = 0, 0, id) AS timestamp")
    readings = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS row_id", *join_key_exprs
    )
    labels = spark.range(100).selectExpr(
        "id AS label_id", "'A' AS device_id", "id AS timestamp", "1 AS is_anomaly"
    )
    skew_join_settings = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with sql_settings(spark, skew_join_settings):
        labelled_df = join_labels(readings, labels)
        assert labelled_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(labelled_df)


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_folder = session.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path
        for path in session.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_materialized_in_scope(spark):
    outer_df = session.materialize(spark.range(3))
    with session.scratch_scope():
        scoped_files = session.materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(path).path).exists() for path in scoped_files
    )
    assert outer_df.count() == 3


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(fake_spark)
