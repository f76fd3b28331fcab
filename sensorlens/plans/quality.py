"""Data quality jobs that audit and clean the landed readings and labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sensorlens.functions.predicates import unusable_reason
from sensorlens.operators import quality
from sensorlens.operators.contracts import (
    ANOMALY_RATE_RANGE,
    ROW_COUNT_RANGE,
    check_tables,
)
from sensorlens.operators.features import usable
from sensorlens.schema import LABELS_SCHEMA, READING_ID
from sensorlens.sources.landed import DataLocation, Landed
from sensorlens.stores.merged import CurrentReadings, LabelHistory
from sensorlens.workspace import Workspace


def table_contract_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    row_band: tuple[int, int] = ROW_COUNT_RANGE,
    rate_band: tuple[float, float] = ANOMALY_RATE_RANGE,
) -> DataFrame:
    """Evaluate all six data contracts on the landed tables and report the observed value for each."""
    landing = Landed(spark, data)
    report = check_tables(
        landing.as_landed("readings"),
        landing.as_landed("anomaly_labels"),
        row_band,
        rate_band,
    )
    return report.drop("detail")


def device_contract_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count rows, invalid values and anomalies per device to trace the source of a contract violation."""
    landing = Landed(spark, data)
    return quality.device_summary(landing.readings, landing.labels, landing.devices)


def quarantine_readings(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Write usable readings to a clean table and the rest to a quarantine table with a rejection reason."""
    ws = Workspace(spark, data, out_dir)
    ws.output("clean_readings").replace(usable(ws.readings))
    rejected_df = ws.readings.withColumn("reason", unusable_reason()).dropna(
        subset="reason"
    )
    return (
        ws.output("quarantine")
        .replace(rejected_df)
        .read()
        .select(*READING_ID, "reason")
    )


def orphan_labels(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return labels with no matching reading, including those the contract check does not detect."""
    landing = Landed(spark, data)
    return quality.find_orphan_labels(landing.readings, landing.labels)


def repeated_keys_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find duplicate ``(device_id, timestamp)`` keys, which cause fan-out in the label join."""
    landing = Landed(spark, data)
    return quality.find_duplicate_keys(landing.readings, landing.labels)


def late_arrival_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Summarize late and out-of-order readings per device to help choose a streaming watermark delay."""
    return quality.arrival_summary(Landed(spark, data).readings)


def approx_key_cardinality(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate distinct device and key counts per arrival day to detect duplicate loads."""
    return quality.key_cardinality(Landed(spark, data).readings)


def upsert_readings(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    loads: int = 2,
) -> DataFrame:
    """Upsert resent, late and corrected readings into a table with one row per device and timestamp."""
    ws = Workspace(spark, data, out_dir)
    return CurrentReadings(spark, ws.path("current_readings")).catch_up(
        ws.readings, loads
    )


def merge_label_revisions(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    loads: int = 2,
) -> DataFrame:
    """Merge labels into an SCD Type 2 history table that supports point-in-time queries."""
    ws = Workspace(spark, data, out_dir)
    return LabelHistory(spark, ws.path("label_history")).catch_up(ws.labels, loads)


def labels_known_at(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    moment: datetime = datetime(2025, 3, 24),
) -> DataFrame:
    """Update the label history, then return a snapshot of the labels table as of ``moment``."""
    ws = Workspace(spark, data, out_dir)
    history = LabelHistory(spark, ws.path("label_history"))
    history.catch_up(ws.labels)
    return (
        history.as_known_at(moment)
        .withColumnRenamed("valid_from", "received_at")
        .select(*LABELS_SCHEMA)
    )
