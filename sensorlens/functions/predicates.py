"""Validation and classification expressions for readings, features and risk scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Readings with a risk score at or above this threshold are classified as anomalies.
RISK_THRESHOLD = 0.5
# Differences between computed features below this tolerance are treated as rounding error.
FEATURE_TOLERANCE = 1e-10


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_bad_value(value: Column) -> Column:
    """Check for values that violate the data contract: null, NaN or negative. Positive infinity is allowed."""
    return value.isNull() | F.isnan(value) | (value < 0)


def is_usable() -> Column:
    """Check for a device ID, a timestamp and a finite, non-negative value. Fully supports Parquet filter pushdown."""
    value = F.col("value")
    return (
        F.col("device_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & (value >= 0)
        & (value < math.inf)
    )


def unusable_reason() -> Column:
    """Return the reason a reading cannot be used to compute features, or null if it is usable."""
    value = F.col("value")
    return (
        F.when(value.isNull() | F.isnan(value), "missing_value")
        .when(value < 0, "negative_value")
        .when(value == math.inf, "infinite_value")
        .when(F.col("device_id").isNull(), "missing_device")
        .when(F.col("timestamp").isNull(), "missing_timestamp")
    )


def is_in_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Check whether a value is within the inclusive bounds. False for null."""
    return F.coalesce(value.between(*bounds), F.lit(False))


def has_variance(feature: Column | str) -> Column:
    """Return an aggregate that checks whether a computed feature varies by more than ``FEATURE_TOLERANCE``."""
    return F.max(feature) - F.min(feature) > FEATURE_TOLERANCE


def verdict(risk: Column, threshold: float = RISK_THRESHOLD) -> Column:
    return F.when(risk >= threshold, "anomaly").otherwise("normal")
