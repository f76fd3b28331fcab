"""Tests that approximate jobs match exact results within their stated error bounds."""

import numpy as np
import pytest

from sensorlens.plans import (
    evaluation,
    evaluation_sql,
    labels,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
)
from sensorlens.plans.common_sql import USABLE_CTE
from tests.comparison import run_sql
from tests.rows import collect_sorted_tuples


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_results(sql: str, data_dir: str) -> dict:
    return {
        key: values
        for key, *values in (row.values() for row in run_sql(sql, data_dir).to_pylist())
    }


def assert_is_quantile(
    estimate: float, values: list[float], probability: float, rank_error: float
) -> None:
    diffs = np.array(values) - estimate
    assert np.abs(diffs).min() < 1e-12
    assert np.sum(diffs < -1e-12) <= (probability + rank_error) * len(values) + 1
    assert np.sum(diffs < 1e-12) >= (probability - rank_error) * len(values) - 1


def test_vibration_quantiles(spark, data):
    values_by_device = compute_exact_results(
        f"WITH {USABLE_CTE} SELECT device_id, list(value) FROM usable GROUP BY ALL",
        data,
    )
    for device, row_count, *estimates in labels.approx_vibration_quantiles(
        spark, data
    ).collect():
        (values,) = values_by_device.pop(device)
        assert row_count == len(values)
        for estimate, probability in zip(estimates, (0.5, 0.9, 0.99)):
            assert_is_quantile(estimate, values, probability, 0.002)
    assert not values_by_device


def test_risk_cutoffs(spark, data):
    risks_by_version = compute_exact_results(monitoring_sql.RISKS_BY_VERSION, data)
    cutoffs = monitoring.approx_risk_cutoff(spark, data).collect()
    for version, row_count, cutoff in cutoffs:
        (risks,) = risks_by_version.pop(version, [[]])
        assert (row_count, cutoff is None) == (len(risks), not risks)
        if risks:
            assert_is_quantile(cutoff, risks, 0.9, 0.001)
    assert cutoffs and not risks_by_version


def test_key_cardinality(spark, data):
    expected_by_day = compute_exact_results(quality_sql.EXACT_KEY_CARDINALITY, data)
    for day, row_count, *estimates in quality.approx_key_cardinality(
        spark, data
    ).collect():
        expected_row_count, *exact_counts = expected_by_day.pop(day)
        assert row_count == expected_row_count
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not expected_by_day


def test_bootstrap_interval_matches_reference_resampling(spark, data):
    counts = np.array(
        list(compute_exact_results(evaluation_sql.CAUGHT_BY_DEVICE, data).values())
    ).reshape(-1, 2)
    interval = collect_sorted_tuples(evaluation.recall_bootstrap_interval(spark, data))
    ((num_devices, recall, ci_lower, ci_upper),) = interval
    assert (num_devices, recall) == (
        len(counts),
        counts[:, 1].sum() / max(1, counts[:, 0].sum()),
    )
    anomalies, true_positives = (
        counts[
            np.random.default_rng(0).integers(
                max(1, num_devices), size=(50_000, num_devices)
            )
        ]
        .sum(axis=1)
        .T
    )
    bounds = np.quantile(
        true_positives / np.maximum(anomalies, 1), [0.005, 0.05, 0.95, 0.995]
    )
    assert bounds[0] <= ci_lower <= bounds[1] and bounds[2] <= ci_upper <= bounds[3]
    assert (
        collect_sorted_tuples(evaluation.recall_bootstrap_interval(spark, data))
        == interval
    )
