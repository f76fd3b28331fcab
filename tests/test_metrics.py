import pytest
from pyspark.sql import functions as F

from sensorlens.operators import alerts, metrics
from sensorlens.operators.labels import assign_device_splits, with_life_stage
from sensorlens.plans.evaluation import evaluation_report, recall_by_device
from sensorlens.plans.monitoring import score_readings
from sensorlens.session import create_small_df
from tests.comparison import assert_same_rows
from tests.rows import at, make_readings_df, make_decision_stump, collect_sorted_tuples


@pytest.mark.parametrize(
    ("rows", "tied", "anomalous_ranks", "inspected", "recall"),
    [(20, False, {1, 3}, 2, 0.5), (19, False, {2}, 1, 0), (5, False, {1}, 1, 1)]
    + [(10, True, {1}, 1, 1), (10, True, {2}, 1, 0), (10, False, set(), 1, 0)],
)
def test_recall_in_top_decile(spark, rows, tied, anomalous_ranks, inspected, recall):
    ranked_rows = [
        (rank, 0.5 if tied else 1 / rank, int(rank in anomalous_ranks))
        for rank in range(1, rows + 1)
    ]
    scored_df = create_small_df(
        spark, ranked_rows, "row_id int, risk double, is_anomaly int"
    )
    assert collect_sorted_tuples(
        metrics.recall_at_fraction(scored_df, ties=["row_id"]), "inspected", "recall"
    ) == [(inspected, recall)]


def test_life_stage_sizes(spark, any_shards):
    expected_sizes = {
        1: (1, 0, 0),
        2: (1, 0, 1),
        4: (2, 1, 1),
        5: (2, 1, 2),
        8: (3, 2, 3),
        2156: (719, 718, 719),
    }
    life_stage_df = with_life_stage(
        make_readings_df(
            spark, *((str(n), i, 1) for n in expected_sizes for i in range(n))
        )
    )
    counts_df = (
        life_stage_df.groupBy("device_id")
        .pivot("stage", ["early", "mid", "late"])
        .count()
        .fillna(0)
    )
    assert {
        int(device): tuple(stage_counts)
        for device, *stage_counts in counts_df.collect()
    } == expected_sizes


def test_promotion_gate_outcomes(spark):
    cases = [
        (0.80, 0.95, "below_floor"),
        (0.89, None, "below_floor"),
        (0.90, None, "passed"),
        (0.92, 0.50, "passed"),
        (0.95, 0.95, "passed"),
        (0.95, 1.00, "regressed"),
    ]
    recalls = create_small_df(
        spark, (case[:2] for case in cases), "latest double, previous double"
    )
    assert (
        collect_sorted_tuples(
            recalls.withColumn(
                "outcome",
                metrics.promotion_gate_outcome(F.col("latest"), F.col("previous")),
            )
        )
        == cases
    )


def test_histogram_bin_edges(spark):
    scored_df = create_small_df(
        spark,
        [(0, 0.0), (0, 0.25), (0, 1.0), (1, 0.1), (1, 0.1)],
        "is_anomaly int, risk double",
    )
    non_empty_bins = collect_sorted_tuples(
        metrics.class_histograms(scored_df).where("row_count > 0"),
        "is_anomaly",
        "bin_no",
        "row_count",
    )
    assert non_empty_bins == [(0, 1, 1), (0, 11, 1), (0, 40, 1), (1, 21, 2)]


def test_episodes_end_on_normal_reading_or_gap_over_one_hour(spark):
    series = [(0, 9), (30, -1), (60, 9), (121, 9), (122, 0), (123, 9)]
    readings = make_readings_df(spark, *(("A", *row) for row in series), ("B", 123, 9))
    episodes = alerts.build_episodes(
        alerts.scored_readings(readings, make_decision_stump(1.0))
    )
    expected = [(1, at(60), 2), (4, at(121), 1), (6, at(123), 1), (7, at(123), 1)]
    assert (
        collect_sorted_tuples(episodes, "first_row_id", "end_time", "reading_rows")
        == expected
    )


def test_overlapping_train_and_test_splits_are_rejected(spark):
    with pytest.raises(ValueError, match="both"):
        assign_device_splits(spark.range(0), train_places=(1, 2), test_places=(2,))


def test_recall_by_device_accepts_precomputed_scores(spark, odd_data, tmp_path):
    scores_path = str(tmp_path / "scores")
    score_readings(spark, odd_data).write.parquet(scores_path)
    assert_same_rows(
        recall_by_device(spark, odd_data, scores=scores_path),
        recall_by_device(spark, odd_data),
    )
