import numpy as np
import pytest
from pyspark.sql import functions as F
from sensorlens.models.trees import Node, to_postorder, sum_leaf_values
from sensorlens.schema import FEATURES


def make_noisy_df(spark):
    features_df = spark.range(0, 6000, 1, 1).select(
        "id", *(F.rand(seed).alias(name) for seed, name in enumerate(FEATURES))
    )
    signal_expr = "rms_value * rolling_std_1h + deviation_from_baseline / 4"
    return features_df.withColumn(
        "is_anomaly", F.expr(f"int(rand(9) * 2 < {signal_expr})")
    )


def test_sum_leaf_values_includes_single_leaf_trees_and_routes_nan_right():
    nodes = [Node(0, 0, None, None, None, None, 0.5), Node(1, 0, "x", 1.0, 1, 2, None)]
    nodes += [
        Node(1, 1, None, None, None, None, -2.0),
        Node(1, 2, None, None, None, None, 2.0),
    ]
    assert sum_leaf_values(
        to_postorder(nodes), {"x": np.array([1.0, 1.5, np.nan])}, 3
    ).tolist() == [-1.5, 2.5, 2.5]
