"""Tests for windows over large tables, where non-skewed groups are computed in buckets. The readings are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from sensorlens.operators.features import model_features
from sensorlens.operators.rolling import WEIGHT_COLUMN, TrailingWindow
from sensorlens.operators.shards import MIN_SHARD_ROWS_SETTING
from sensorlens.session import ROWS_PER_TASK_SETTING
from tests.comparison import assert_same_rows
from tests.rows import make_readings_df, collect_sorted_tuples


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    session.conf.set(MIN_SHARD_ROWS_SETTING, "200")
    return session


def compute_skewed_windows(session, method: str):
    """Compute windows over one hot key and many small groups, with ties, rows exactly an hour apart, gaps and a null key."""
    history_df = session.range(0, 900, 1, 2).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, 'heavy', nullif(string(id % 26), '1')) AS device_id",
        "TIMESTAMP_NTZ '1969-12-31 22:00' + make_dt_interval(0, 0, 10 * pmod(hash(id), 30), id % 3 / 2) AS timestamp",
        "double(pmod(hash(id, 1), 100)) / 7 AS value",
        "if(id % 5 = 0, NULL, double(id)) AS heat",
        f"id % 4 + 1 AS {WEIGHT_COLUMN}",
    )
    window = TrailingWindow(whole_seconds=method == "with_peers", also=("heat",))
    if method == "at":
        requested_keys_df = session.sql(
            "SELECT explode(array('heavy', '3', '5', 'absent', NULL)) AS device_id, 4 AS place"
        )
        probes_df = history_df.selectExpr(
            "row_id AS probe_id",
            "device_id",
            "timestamp - INTERVAL 10 MINUTES AS timestamp",
        )
        result_df = window.at(probes_df, "probe_id", history_df, requested_keys_df)
    else:
        result_df = getattr(window, method)(history_df)
    struct_columns = ("window", "window_heat")
    fields = ("count", "mean", "variance")
    return result_df.withColumns(
        {
            f"{name}_{field}": F.col(name)[field]
            for name in struct_columns
            for field in fields
        }
    ).drop(*struct_columns)


@pytest.mark.parametrize("method", ["in_sequence", "with_peers", "at"])
def test_bucketed_windows_match_running_aggregates(spark, small_tasks, method):
    bucketed_df = compute_skewed_windows(small_tasks, method)
    assert (
        "GroupsInArrow" in bucketed_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(bucketed_df, compute_skewed_windows(spark, method))


def test_large_fleet_is_not_replicated_and_outliers_do_not_affect_later_windows(
    small_tasks,
):
    rows = [
        (f"D{device}", 10 * i, 0.1 if i or device % 2 else 1e200)
        for device in range(50)
        for i in range(12)
    ]
    features_df = model_features(make_readings_df(small_tasks, *rows))
    assert "Generate" not in features_df._jdf.queryExecution().executedPlan().toString()
    assert (
        collect_sorted_tuples(
            features_df.where("seen_rows > 6"), "rolling_mean_1h", "rolling_std_1h"
        )
        == [(0.1, 0.0)] * 300
    )
    assert (
        features_df.where(
            "seen_rows = 12 AND abs(deviation_from_baseline) < 1e-15"
        ).count()
        == 25
    )


def test_hot_key_does_not_add_a_full_table_scan(small_tasks):
    plan = (
        compute_skewed_windows(small_tasks, "in_sequence")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Window" in plan and plan.count("Range (0, 900") == 1


def test_readings_are_shuffled_without_duplicate_columns(small_tasks):
    rows = [(f"D{device}", 10 * i, i) for device in range(50) for i in range(12)]
    plan = (
        model_features(make_readings_df(small_tasks, *rows))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "GroupsInArrow" in plan and not re.search(r"\b_(at|id|value)#", plan)
