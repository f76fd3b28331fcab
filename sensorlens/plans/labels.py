"""Jobs that build labelled data and profile labels and control limits before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators import control_chart, labels
from sensorlens.operators.control_chart import SIGMA_THRESHOLD
from sensorlens.operators.features import usable
from sensorlens.schema import FEATURES, READING_ID, READING_KEY
from sensorlens.sources.landed import DataLocation, Landed
from sensorlens.workspace import Workspace


def labelled_features(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write the training and holdout sets, partitioned by split so each can be read independently."""
    ws = Workspace(spark, data, out_dir)
    labelled_df = ws.labelled().select(
        "row_id", "label_id", *READING_KEY, *FEATURES, "is_anomaly", "split"
    )
    return (
        ws.output("labelled_features", partition_by="split").replace(labelled_df).read()
    )


def split_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize the size and class balance of both splits and of the rows dropped when splitting by device."""
    landing = Landed(spark, data)
    return labels.summarize_split_balance(
        landing.readings, landing.labels, labels.assign_device_splits(landing.devices)
    )


def life_stages(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Assign each usable reading an early, mid or late life stage by its position in the device's time series."""
    return labels.with_life_stage(
        usable(Landed(spark, data).readings).select(*READING_ID)
    )


def anomalies_over_life(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count anomalies per decile of bearing life, to show how few a time-based split would leave for training."""
    landing = Landed(spark, data)
    return labels.anomalies_by_life_decile(landing.readings, landing.labels)


def label_feature_affinity(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each feature's correlation with the label to check for target leakage."""
    return labels.feature_label_correlation(Workspace(spark, data).labelled())


def control_chart_labels(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Write a labels table that flags readings more than ``sigmas`` standard deviations from their device's mean."""
    ws = Workspace(spark, data, out_dir)
    table = ws.output("control_chart_labels").replace(
        control_chart.build_chart_labels(ws.readings, sigmas)
    )
    return table.read().select(
        F.col("label_id").alias("row_id"), *READING_KEY, "is_anomaly"
    )


def label_agreement(
    spark: SparkSession, data: DataLocation, *, sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Compare the delivered labels with control-chart flags for each device."""
    landing = Landed(spark, data)
    return control_chart.compute_label_agreement(
        landing.readings, landing.labels, sigmas
    )


def trimmed_control_limits(
    spark: SparkSession, data: DataLocation, *, sigmas: float = SIGMA_THRESHOLD
) -> DataFrame:
    """Compute each device's healthy baseline and upper control limit by trimming outliers until none remain."""
    return control_chart.compute_trimmed_limits(Landed(spark, data).readings, sigmas)


def approx_vibration_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate each device's vibration quantiles, for control limits that do not assume a normal distribution."""
    return control_chart.estimate_value_quantiles(Landed(spark, data).readings)
