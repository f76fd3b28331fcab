"""Helpers for building small test inputs and collecting results."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from sensorlens.models.trees import Node, TreeModel
from sensorlens.schema import LABELS_SCHEMA, READINGS_SCHEMA, to_ddl
from sensorlens.session import create_small_df

MINUTES_PER_DAY = 24 * 60


def at(minutes: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def make_readings_df(spark, *rows: tuple, first_id: int = 1) -> DataFrame:
    """Build a readings DataFrame from (device, event minute, value[, arrival minute]) tuples."""
    records = [
        (
            row_id,
            at(minute),
            device,
            "vibration",
            float(value),
            at(arrival[0] if arrival else minute),
        )
        for row_id, (device, minute, value, *arrival) in enumerate(rows, first_id)
    ]
    return create_small_df(spark, records, to_ddl(READINGS_SCHEMA))


def make_labels_df(spark, *rows: tuple, first_id: int = 1) -> DataFrame:
    """Build a labels DataFrame from (device, event minute, is_anomaly, arrival minute) tuples."""
    records = [
        (label_id, at(minute), device, is_anomaly, at(arrival))
        for label_id, (device, minute, is_anomaly, arrival) in enumerate(rows, first_id)
    ]
    return create_small_df(spark, records, to_ddl(LABELS_SCHEMA))


def make_decision_stump(
    threshold: float,
    left_value: float = -2.0,
    right_value: float = 2.0,
    feature: str = "rms_value",
) -> TreeModel:
    leaves = Node(0, 1, None, None, None, None, left_value), Node(
        0, 2, None, None, None, None, right_value
    )
    return TreeModel((Node(0, 0, feature, threshold, 1, 2, None), *leaves))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
