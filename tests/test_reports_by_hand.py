"""Test reports and audits against hand-computed results on small inputs."""

import math
from datetime import date

import pytest

from sensorlens.models.baselines import build_calibration_table
from sensorlens.models.diagnostics import compute_ablation_effects
from sensorlens.models.explanation import add_shapley_values
from sensorlens.models.trees import Node, TreeModel
from sensorlens.operators import alerts, metrics, quality
from sensorlens.operators.labels import assign_device_splits, summarize_split_balance
from sensorlens.schema import DEVICES_SCHEMA, FEATURES, to_ddl
from sensorlens.session import create_small_df
from tests.rows import (
    at,
    make_labels_df,
    make_readings_df,
    make_decision_stump,
    collect_sorted_tuples,
)


@pytest.fixture
def scored(spark):
    """Five scored rows with two anomalies, one of which has the same risk as a normal row."""
    rows = [(1, 0.9, 0), (2, 0.8, 1), (3, 0.5, 0), (4, 0.5, 1), (5, 0.1, 0)]
    return create_small_df(spark, rows, "row_id int, risk double, is_anomaly int")


@pytest.fixture
def fleet(spark):
    """Fleet tables with duplicate, late, future-dated and negative readings, plus conflicting and orphan labels."""
    readings = make_readings_df(
        spark,
        ("A", 10, 1),
        ("A", 10, 2),
        ("A", 0, 1, 61),
        ("A", 90, 1, 85),
        ("B", 10, -1),
    )
    labels = make_labels_df(
        spark, ("A", 10, 1, 99), ("A", 10, 0, 99), ("C", 10, 0, 99), ("A", 11, 0, 99)
    )
    return (
        readings,
        labels,
        create_small_df(spark, [("A", 1, 4), ("D", 1, 1)], to_ddl(DEVICES_SCHEMA)),
    )


def test_ranking_quality(scored):
    (actual,) = collect_sorted_tuples(metrics.whole_ranking_quality(scored, []))
    assert actual == pytest.approx(((2 + 1.5) / 6, (1 / 2 + 2 / 4) / 2))


def test_calibration_pools_bins_that_violate_monotonicity(scored):
    assert collect_sorted_tuples(build_calibration_table(scored)) == [
        (1000, 1, 0, 0),
        (5000, 2, 1, 0.5),
        (8000, 1, 1, 0.5),
        (9000, 1, 0, 0.5),
    ]


def test_budget_curve_and_confusion_by_threshold(scored):
    assert collect_sorted_tuples(metrics.budget_curve(scored, [1, 60], ["row_id"])) == [
        (1, 1, 0, 0, 0, 0.9),
        (60, 3, 1, 0.5, 1 / 3, 0.5),
    ]
    assert collect_sorted_tuples(metrics.confusion_by_threshold(scored, [50, 95])) == [
        (50, 2, 2, 0, 1, 0.5, 1),
        (95, 0, 0, 2, 3, None, 0),
    ]


def test_landing_zone_data_quality_audits(fleet):
    readings, labels, devices = fleet
    assert collect_sorted_tuples(quality.find_duplicate_keys(readings, labels)) == [
        ("A", at(10), 2, 2, 2, True, 4)
    ]
    assert collect_sorted_tuples(quality.arrival_summary(readings)) == [
        ("A", 4, 1, 1, 1, 3660)
    ]
    orphans = collect_sorted_tuples(
        quality.find_orphan_labels(readings, labels), "label_id", "reason"
    )
    assert orphans == [(3, "unmatched_key"), (4, "unknown_timestamp")]
    summary = collect_sorted_tuples(
        quality.device_summary(*fleet),
        "device_id",
        "registered",
        "reading_rows",
        "bad_values",
        "label_rows",
    )
    assert summary == [
        ("A", True, 4, 0, 3),
        ("B", False, 1, 1, 0),
        ("C", False, 0, 0, 1),
        ("D", True, 0, 0, 0),
    ]
    balance_df = summarize_split_balance(
        readings, labels, assign_device_splits(devices)
    ).where("split = 'test'")
    assert collect_sorted_tuples(balance_df) == [("test", 1, 4, 2, 6, 2, 1 / 3)]


def test_daily_rig_summary_weights_readings_equally_and_breaks_max_risk_ties_by_device(
    spark,
):
    risks = [
        ("B", 0, 0.75),
        ("A", 1, 0.75),
        ("A", 2, 0.25),
        ("A", 3, 0.25),
        ("B", 1440, 0.125),
    ]
    scored_df = make_readings_df(
        spark, *risks, ("no rig", 0, 1), ("unregistered", 0, 1)
    ).selectExpr(
        "*", "value AS risk", "if(value >= 0.5, 'anomaly', 'normal') AS verdict"
    )
    devices = create_small_df(
        spark, [("A", 7, 1), ("B", 7, 2), ("no rig", None, 1)], to_ddl(DEVICES_SCHEMA)
    )
    assert collect_sorted_tuples(alerts.summarize_rig_days(scored_df, devices)) == [
        (7, date(2024, 1, 1), 2, 4, 2, 0.5, 0.75, "A"),
        (7, date(2024, 1, 2), 1, 1, 0, 0.125, 0.125, "B"),
    ]


def test_ablating_only_used_feature_drops_recall_to_zero(spark):
    rows = [
        ("train", 0, 0.25),
        *(("test", minute, 0.25) for minute in range(9)),
        ("test", 9, 8),
    ]
    labelled_df = make_readings_df(spark, *rows).selectExpr(
        "*", "device_id AS split", "int(value > 1) AS is_anomaly", "row_id AS label_id"
    )
    features_df = labelled_df.selectExpr(
        "*", *(f"value AS {name}" for name in FEATURES)
    )
    actual = collect_sorted_tuples(
        compute_ablation_effects(features_df, make_decision_stump(0.5)),
        "blanked",
        "recall",
        "flagged_rows",
        "changed_verdicts",
    )
    expected = dict.fromkeys(("none", *FEATURES), (1, 1, 0)) | {"rms_value": (0, 0, 1)}
    assert {row[0]: row[1:] for row in actual} == expected


def test_shapley_values_split_interaction_effect_equally(spark):
    splits = [
        Node(0, 0, FEATURES[0], 0.5, 2, 1, None),
        Node(0, 1, FEATURES[1], 0.5, 3, 4, None),
    ]
    leaves = [
        Node(0, node_id, None, None, None, None, value)
        for node_id, value in ((2, -1.0), (3, -1.0), (4, 5.0))
    ]
    features_df = spark.range(1).selectExpr(*(f"1D AS {name}" for name in FEATURES))
    shapley_cols = dict(zip(FEATURES, "abcd"))
    shapley_df = add_shapley_values(
        features_df,
        TreeModel.from_rows(splits + leaves),
        dict.fromkeys(FEATURES, 0.0),
        shapley_cols,
    )
    assert collect_sorted_tuples(shapley_df, "base_margin", *"abcd") == [
        (-1, 3, 3, 0, 0)
    ]
