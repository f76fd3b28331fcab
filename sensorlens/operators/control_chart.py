"""Model-free control limits for device vibration: sigma rules, iterative sigma clipping and quantiles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.features import usable
from sensorlens.operators.labels import mark_anomalies
from sensorlens.operators.shards import Shards, salted_join
from sensorlens.schema import LABELS_SCHEMA, READING_ID
from sensorlens.session import materialize, create_small_df

SIGMA_THRESHOLD = 3.0

_LIMITS_SCHEMA = "device_id string, reading_rows bigint, kept_rows bigint, rounds int, healthy_mean double, healthy_std double"


def flag_outliers(readings: DataFrame, sigmas: float = SIGMA_THRESHOLD) -> DataFrame:
    """Add ``flagged`` to usable readings, true if over ``sigmas`` standard deviations from the device mean.

    The mean covers the device's full history, including later readings. This is acceptable for labels
    but would cause data leakage in features.
    """
    usable_df = usable(readings)
    std = F.when(F.min("value") < F.max("value"), F.stddev_samp("value"))
    stats = usable_df.groupBy("device_id").agg(
        F.avg("value").alias("_mean"), std.alias("_spread")
    )
    is_outlier = F.coalesce(
        F.abs(F.col("value") - F.col("_mean")) > sigmas * F.col("_spread"), F.lit(False)
    )
    return salted_join(usable_df, stats, ["device_id"], "row_id", "left").select(
        *usable_df.columns, is_outlier.alias("flagged")
    )


def build_chart_labels(
    readings: DataFrame, sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Build one label per usable reading, including normal ones, reusing the reading's ID and arrival time."""
    label_cols = {
        "label_id": F.col("row_id"),
        "is_anomaly": F.col("flagged").cast("int"),
    }
    return (
        flag_outliers(readings, sigmas).withColumns(label_cols).select(*LABELS_SCHEMA)
    )


def compute_label_agreement(
    readings: DataFrame, labels: DataFrame, sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Count each device's readings marked anomalous by the control chart, the labels, both or neither."""
    marked = materialize(
        mark_anomalies(usable(readings).select(*READING_ID, "value"), labels)
    )
    flagged = F.col("flagged")
    labelled = F.col("labelled")
    return (
        flag_outliers(marked, sigmas)
        .groupBy("device_id")
        .agg(
            F.count_if(flagged & labelled).alias("both_rows"),
            F.count_if(flagged & ~labelled).alias("chart_only"),
            F.count_if(~flagged & labelled).alias("label_only"),
            F.count_if(~flagged & ~labelled).alias("neither_rows"),
        )
    )


def estimate_value_quantiles(
    readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each device's median, 90th and 99th percentiles using mergeable quantile sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        usable(readings)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_rows"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles))
        )
    )


def compute_trimmed_limits(
    readings: DataFrame, sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Compute each device's healthy baseline and upper limit by sigma clipping until no outliers remain.

    Devices that fit in one shard are trimmed to convergence within a task, so they are shuffled once
    regardless of the iteration count. The few oversized devices need one distributed aggregation per iteration.
    """
    shards = Shards.of(
        usable(readings).select("device_id", "row_id", "value"),
        ["device_id"],
        ["row_id"],
    )

    def trim_device(key: tuple, table: pa.Table) -> pa.Table:
        return _trim_in_memory(key[0].as_py(), table["value"].to_numpy(), sigmas)

    limits = (
        shards.whole_rows()
        .select("device_id", "value")
        .groupBy("device_id")
        .applyInArrow(trim_device, _LIMITS_SCHEMA)
    )
    if shards.is_split:
        limits = limits.union(
            _trim_distributed(
                materialize(shards.split_rows().select("device_id", "value")), sigmas
            )
        )
    return limits.withColumn(
        "upper_limit", F.col("healthy_mean") + sigmas * F.col("healthy_std")
    )


def _trim_in_memory(device_id: str, values: np.ndarray, sigmas: float) -> pa.Table:
    inliers, iterations = np.sort(values), 0
    while True:
        mean = inliers.mean()
        std = inliers.std(ddof=1) if inliers[0] < inliers[-1] else 0.0
        is_outlier = np.abs(inliers - mean) > sigmas * std
        if std == 0 or not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return pa.table(
        {
            "device_id": [device_id],
            "reading_rows": [len(values)],
            "kept_rows": [len(inliers)],
            "rounds": pa.array([iterations], pa.int32()),
            "healthy_mean": [mean],
            "healthy_std": [std],
        }
    )


def _trim_distributed(skewed_df: DataFrame, sigmas: float) -> DataFrame:
    """Iteratively narrow the value bounds of each oversized device. There are fewer than ``MAX_SHARDS`` such devices."""
    spark = skewed_df.sparkSession
    remaining = skewed_df
    initial_counts = {}
    converged = []
    iterations = 0
    while True:
        stats = remaining.groupBy("device_id").agg(
            F.count("*"),
            F.avg("value"),
            F.stddev_samp("value"),
            F.min("value"),
            F.max("value"),
        )
        unconverged = []
        for device_id, row_count, mean, std, low, high in stats.collect():
            initial_counts.setdefault(device_id, row_count)
            std = std if low < high else 0.0
            if std > 0 and max(mean - low, high - mean) > sigmas * std:
                unconverged.append((device_id, low, high, mean, sigmas * std))
            else:
                converged.append(
                    (
                        device_id,
                        initial_counts[device_id],
                        row_count,
                        iterations,
                        mean,
                        std,
                    )
                )
        if not unconverged:
            return create_small_df(spark, converged, _LIMITS_SCHEMA)
        bounds = create_small_df(
            spark,
            unconverged,
            "device_id string, low double, high double, mean double, reach double",
        )
        remaining = skewed_df.join(F.broadcast(bounds), "device_id").where(
            "value BETWEEN low AND high AND abs(value - mean) <= reach"
        )
        iterations += 1
