"""Feature attribution with Shapley values."""

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.models.trees import TreeModel


def add_shapley_values(
    df: DataFrame,
    model: TreeModel,
    baseline: Mapping[str, float],
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Add ``base_margin`` and each feature's exact Shapley value, using the column names in ``output_cols``.

    The value of a feature subset is the model's margin with all other features set to their ``baseline``
    values. All subsets are scored in one pass, and the Shapley values sum to the margin minus ``base_margin``.
    """
    names = model.features
    n_features = len(model.features)
    subsets = [
        frozenset(subset)
        for size in range(n_features + 1)
        for subset in combinations(names, size)
    ]
    margins = (
        model.margin(
            {name: F.lit(baseline[name]) for name in names if name not in subset}
        )
        for subset in subsets
    )
    subset_values = {subset: F.col("_worths")[i] for i, subset in enumerate(subsets)}
    shapley_values = {
        output_cols[name]: sum(
            (subset_values[subset | {name}] - subset_values[subset])
            / (n_features * math.comb(n_features - 1, len(subset)))
            for subset in subsets
            if name not in subset
        )
        for name in names
    }
    scored = df.withColumn("_worths", F.array(*margins))
    return scored.withColumns(
        {"base_margin": subset_values[frozenset()], **shapley_values}
    ).drop("_worths")
