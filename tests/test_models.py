import math

import numpy as np
import pytest
from sensorlens.models.registry import MAIN_MODEL
from sensorlens.models.trees import Node, TreeModel
from sensorlens.plans import evaluation, labels, labels_sql
from sensorlens.schema import FEATURES, TIE_BREAK
from sensorlens.session import materialize
from sensorlens.workspace import Workspace
from tests.comparison import run_sql
from tests.odd_fleet import DEVICES
from tests.rows import make_decision_stump, collect_sorted_tuples

COUNT_COLUMNS = ("train_rows", "train_anomalies", "test_rows", "test_anomaly_count")


def query_labelled_rows(data_dir: str):
    sql = (
        f"SELECT * FROM ({labels_sql.LABELLED_FEATURES}) JOIN devices USING (device_id)"
    )
    return run_sql(sql, data_dir).to_pandas()


def recall(pdf, score_col: str) -> float:
    ranked_pdf = pdf.sort_values(
        [score_col, *TIE_BREAK], ascending=[False, True, True, True, True]
    )
    return ranked_pdf.is_anomaly[: max(1, len(pdf) // 10)].sum() / pdf.is_anomaly.sum()


def counts(train_pdf, test_pdf) -> tuple:
    return (
        len(train_pdf),
        train_pdf.is_anomaly.sum(),
        len(test_pdf),
        test_pdf.is_anomaly.sum(),
    )


def make_separable_df(spark, num_rows: int = 100):
    """Build a DataFrame where every feature equals the row index and the last ten rows are anomalies."""
    column_exprs = [f"double(id) AS {name}" for name in (*FEATURES, *TIE_BREAK)]
    return spark.range(num_rows).selectExpr(
        *column_exprs, f"int(id >= {num_rows - 10}) AS is_anomaly"
    )


def test_value_equal_to_threshold_takes_left_branch(spark):
    risks = collect_sorted_tuples(
        make_separable_df(spark, 3).select(
            make_decision_stump(1.0).risk().alias("risk")
        )
    )
    assert [risk for (risk,) in risks] == pytest.approx(
        [1 / (1 + math.exp(margin)) for margin in (2, 2, -2)]
    )


def test_scoring_handles_very_deep_tree(spark):
    depth = 3000
    splits = [
        Node(0, i, "rms_value", float(i), depth + i + 1, i + 1, None)
        for i in range(depth)
    ]
    leaves = [
        Node(0, depth + i, None, None, None, None, float(i == 2501))
        for i in range(depth + 1)
    ]
    flagged_df = make_separable_df(spark, depth).where(
        TreeModel.from_rows(splits + leaves).risk() > 0.5
    )
    assert collect_sorted_tuples(flagged_df, "rms_value") == [(2500,)]


def test_rescoring_does_not_log_duplicate_runs(spark, odd_data, tmp_path):
    for _ in range(2):
        evaluation.recall_by_version(spark, odd_data, str(tmp_path))
    workspace = Workspace(spark, odd_data, str(tmp_path))
    assert workspace.run_log.table.read().count() == 4
    workspace.registry.register(MAIN_MODEL, make_decision_stump(1.0), "newer")
    assert evaluation.recall_by_version(spark, odd_data, str(tmp_path)).count() == 5
