"""The four point-in-time vibration features, computed under two profiles.

============================  ==============================  ==========================
                              model profile                   store profile
============================  ==============================  ==========================
used by                       training, gating and serving    the offline feature store
a reading exactly 1 hour old  outside the window              inside the window
timestamp precision           microseconds                    whole seconds
readings tied on timestamp    each includes lower IDs         each includes all ties
stddev of a single value      0                               null
============================  ==============================  ==========================
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.moments import Moments
from sensorlens.functions.predicates import is_usable
from sensorlens.operators.rolling import TrailingWindow
from sensorlens.schema import FEATURES, READING_ID


def usable(readings: DataFrame) -> DataFrame:
    """Filter to readings with a device ID, a timestamp and a finite, non-negative value."""
    return readings.where(is_usable())


def model_features(
    readings: DataFrame,
    keys: Sequence[str] = ("device_id",),
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add the model profile's features to every usable reading.

    ``window_rows`` and ``seen_rows`` count the readings used for the rolling features and the baseline.
    ``groups``, with one row per key, limits the result to those keys and adds its columns.
    """
    stats = TrailingWindow(tuple(keys)).in_sequence(usable(readings), groups)
    return _with_features(
        stats, Moments.unpack("window"), F.expr("seen_total / seen_rows"), lone_std=0.0
    )


def store_features(
    readings: DataFrame, keys: Sequence[str] = ("device_id",)
) -> DataFrame:
    """Add the store profile's features to every usable reading."""
    stats = TrailingWindow(tuple(keys), whole_seconds=True).with_peers(usable(readings))
    return _with_features(
        stats, Moments.unpack("window"), F.expr("seen_total / seen_rows"), lone_std=None
    )


def add_request_features(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Add model features to each valid request, treating it as its device's next reading.

    Features use the request itself and the device's history up to the request timestamp. Other
    requests are excluded, so the result does not depend on how requests are batched.
    """
    request_devices = requests.select("device_id").distinct()
    stats = TrailingWindow().at(
        requests, "request_id", usable(history), groups=request_devices
    )
    window_moments = Moments.unpack("window").merge(Moments.single(F.col("value")))
    return _with_features(
        stats,
        window_moments,
        F.expr("(seen_total + value) / (seen_rows + 1)"),
        lone_std=0.0,
    )


def compute_model_and_store_features(readings: DataFrame) -> DataFrame:
    """Return every usable reading with its model features and its store features (prefixed ``store_``).

    The store profile uses a superset of the model profile's rows. When both use the same rows, non-null
    store features are copied from the model to avoid floating-point differences due to summation order.
    """
    readings = readings.select(*READING_ID, "value")
    count_cols = {
        "rolling_mean_1h": "window_rows",
        "rolling_std_1h": "window_rows",
        "deviation_from_baseline": "seen_rows",
    }
    aligned_cols = {
        f"store_{name}": F.expr(
            f"if({count_col} = store_{count_col} AND store_{name} IS NOT NULL, {name}, store_{name})"
        )
        for name, count_col in count_cols.items()
    }
    compared_cols = (*FEATURES, "window_rows", "seen_rows")
    store_df = store_features(readings).select(
        "row_id", *(F.col(name).alias(f"store_{name}") for name in compared_cols)
    )
    return model_features(readings).join(store_df, "row_id").withColumns(aligned_cols)


def compute_feature_skew(readings: DataFrame) -> DataFrame:
    """Measure per-device skew between the offline store features and the features served to the model."""

    def max_abs_diff(feature: str) -> Column:
        return F.max(F.abs(F.coalesce(f"store_{feature}", F.lit(0.0)) - F.col(feature)))

    return (
        compute_model_and_store_features(readings)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("reading_rows"),
            F.count_if(F.col("window_rows") != F.col("store_window_rows")).alias(
                "window_differs"
            ),
            F.count_if(F.col("store_rolling_std_1h").isNull()).alias("null_std_rows"),
            max_abs_diff("rolling_mean_1h").alias("max_mean_gap"),
            max_abs_diff("rolling_std_1h").alias("max_std_gap"),
            max_abs_diff("deviation_from_baseline").alias("max_deviation_gap"),
        )
    )


def _with_features(
    stats: DataFrame, window_moments: Moments, baseline: Column, lone_std: float | None
) -> DataFrame:
    return stats.withColumns(
        {
            "rms_value": F.col("value"),
            "rolling_mean_1h": window_moments.mean,
            "rolling_std_1h": F.coalesce(window_moments.std, F.lit(lone_std)),
            "deviation_from_baseline": F.col("value") - baseline,
            "window_rows": window_moments.count,
        }
    ).drop("window", "seen_total")
