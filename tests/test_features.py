import math
from dataclasses import replace
from datetime import timedelta
from statistics import fmean, stdev

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sensorlens.operators.features import (
    model_features,
    add_request_features,
    store_features,
)
from sensorlens.operators.rolling import compact_history
from sensorlens.operators.series import (
    ExponentialSmoothing,
    Windowed,
    WithRunningMean,
    apply_to_series,
)
from sensorlens.operators.transformers import VibrationFeatures
from sensorlens.schema import FEATURES
from sensorlens.session import create_small_df
from sensorlens.sources.landed import MissingColumns
from sensorlens.specs import VIBRATION_FEATURES, FeatureSetSpec, SpecViolation
from tests.comparison import assert_same_rows
from tests.rows import at, make_readings_df, collect_sorted_tuples

ROOT_2 = math.sqrt(2)
SPREAD_OF_FOUR = math.sqrt(20 / 3)


@pytest.fixture
def history(spark):
    """Readings with tied timestamps on the window boundary at minute 60 and a gap before minute 180."""
    return make_readings_df(
        spark, ("A", 0, 1), ("A", 30, 3), ("A", 60, 5), ("A", 60, 7), ("A", 180, 9)
    )


def assert_features(df, sort_key: str, expected: list[tuple]) -> None:
    """Assert that each row's rolling mean, rolling standard deviation and baseline deviation match ``expected``."""
    assert [row[1:] for row in collect_sorted_tuples(df, sort_key, *FEATURES[1:])] == [
        pytest.approx(row, abs=1e-10) for row in expected
    ]


def test_model_profile(history):
    expected = [(1, 0, 0), (2, ROOT_2, 1), (4, ROOT_2, 2), (5, 2, 3), (9, 0, 4)]
    assert_features(model_features(history), "row_id", expected)


def test_store_profile(history):
    expected = [
        (1, None, 0),
        (2, ROOT_2, 1),
        (4, SPREAD_OF_FOUR, 1),
        (4, SPREAD_OF_FOUR, 3),
        (9, None, 4),
    ]
    assert_features(store_features(history), "row_id", expected)


def test_request_features_use_history_and_own_value_but_not_other_requests(
    spark, history
):
    request_rows = [
        (1, "A", at(60), 9.0),
        (2, "A", at(90), 3.0),
        (3, "Z", at(60), 2.0),
        (4, "A", at(-60), 4.0),
    ]
    requests = create_small_df(
        spark,
        request_rows,
        "request_id bigint, device_id string, timestamp timestamp_ntz, value double",
    )
    expected = [(6, SPREAD_OF_FOUR, 4), (5, 2, -0.8), (2, 0, 0), (4, 0, 0)]
    assert_features(add_request_features(requests, history), "request_id", expected)
    assert_features(
        add_request_features(requests.where("request_id = 2"), history),
        "request_id",
        expected[1:2],
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("AAAB"),
            st.integers(0, 12).map(lambda i: 15 * i),
            st.floats(0, 10),
        ),
        min_size=50,
    )
)
def test_model_profile_matches_brute_force(spark, tiny_shards, rows):
    expected = []
    for index, (device, minute, value) in enumerate(rows):
        device_history = [
            (m, v)
            for i, (d, m, v) in enumerate(rows)
            if d == device and (m, i) <= (minute, index)
        ]
        window = [v for m, v in device_history if m > minute - 60]
        expected.append(
            (
                fmean(window),
                stdev(window) if window[1:] else 0,
                value - fmean(v for _, v in device_history),
            )
        )
    assert_features(model_features(make_readings_df(spark, *rows)), "row_id", expected)


def test_rolling_std_of_constant_values_is_zero_after_outlier_leaves_window(
    spark, any_shards
):
    readings = make_readings_df(
        spark, ("A", 0, 1e12), *(("A", minute, 0.1) for minute in range(1, 200))
    )
    assert (
        model_features(readings)
        .where("row_id > 60")
        .agg(F.max("rolling_std_1h"))
        .first()[0]
        < 1e-14
    )


def test_dense_window_avoids_quadratic_runtime(spark):
    """A sliding window frame would need 45 billion operations for this input."""
    readings = spark.range(300_000).selectExpr(
        "id AS row_id",
        "'A' AS device_id",
        "TIMESTAMP_NTZ '2024-01-01 00:40:00' + INTERVAL '0.01' SECOND * id AS timestamp",
        "double(id) AS value",
    )
    mismatch_condition = (
        "window_rows != row_id + 1 OR abs(rolling_mean_1h - row_id / 2) > 1e-6"
    )
    counts_df = model_features(readings).selectExpr(
        "count(*) AS rows", f"count_if({mismatch_condition}) AS wrong"
    )
    assert collect_sorted_tuples(counts_df) == [(300_000, 0)]


def test_compacting_history_preserves_later_features(history):
    compacted_df = compact_history(history, F.col("row_id") <= 4)
    assert compacted_df.count() == 2
    assert_features(
        model_features(compacted_df).where("row_id = 5"), "row_id", [(9, 0, 4)]
    )


def test_transformer_round_trips_through_saved_ml_pipeline(history, tmp_path):
    stages = [
        VibrationFeatures(profile="model"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="vector"),
    ]
    Pipeline(stages=stages).fit(history).save(str(tmp_path / "saved"))
    output_df = (
        PipelineModel.load(str(tmp_path / "saved")).transform(history).drop("vector")
    )
    assert_same_rows(output_df, model_features(history).select(*output_df.columns))


@pytest.mark.parametrize(
    "change",
    [
        {"features": dict.fromkeys(FEATURES[:3], "double")},
        {"features": dict.fromkeys([*FEATURES, "other"], "double")},
        {"features": dict.fromkeys(FEATURES, "float")},
        {"keys": {"machine": "string"}},
        {"transformer": "pathlib:Path"},
    ],
)
def test_compute_rejects_transformer_that_violates_spec(history, change):
    with pytest.raises(SpecViolation):
        replace(FeatureSetSpec.load(VIBRATION_FEATURES), **change).compute(history)


def test_compute_rejects_source_with_missing_columns(history):
    with pytest.raises(MissingColumns, match="value"):
        FeatureSetSpec.load(VIBRATION_FEATURES).compute(history.drop("value"))


def test_exponential_smoothing_propagates_state_across_shards(spark, any_shards):
    values = [float(i * 7 % 11) for i in range(3, 150)]
    expected = values[:1]
    for value in values[1:]:
        expected.append(0.01 * value + 0.99 * expected[-1])
    readings = make_readings_df(
        spark, *(("A", i // 3, value) for i, value in enumerate(values))
    )
    smoothed_df = apply_to_series(readings, ExponentialSmoothing(0.01), "level")
    assert [
        level for _, level in collect_sorted_tuples(smoothed_df, "row_id", "level")
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("plain", "declared"),
    [
        (lambda series: series.rolling("1h").mean(), None),
        (lambda series: series.rolling("1h", closed="both").std().fillna(0), None),
        (lambda series: series - series.expanding().mean(), WithRunningMean()),
    ],
)
def test_series_functions_match_pandas_across_shards(
    spark, any_shards, plain, declared
):
    rows = [("A", 5 * (i // 3) + 200 * (i > 150), i * 7 % 11) for i in range(300)]
    expected = plain(
        pd.Series([float(row[2]) for row in rows], [at(row[1]) for row in rows])
    )
    actual_df = apply_to_series(
        make_readings_df(spark, *rows, ("B", 0, 1)),
        declared or Windowed(plain, timedelta(hours=1)),
        "out",
    )
    assert [out for _, out in collect_sorted_tuples(actual_df, "row_id", "out")][
        :-1
    ] == pytest.approx(expected.tolist())


def test_function_without_lookback_is_rejected_even_on_empty_input(history):
    with pytest.raises(TypeError, match="look-back"):
        apply_to_series(history.limit(0), lambda series: series, "same")
